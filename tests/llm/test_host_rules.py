"""Document statistics against a direct reading of the rules, and verdicts on hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from editscope.llm.host_rules import judge_hosts, prior_weight


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {p for k, w in enumerate(windows) if seen[w] > 1 for p in range(k, k + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed)


def made_up_texts():
    rng = random.Random(4)
    out = [None, "", " \n", "a", "a b c d e", "a a a a a a", "a b c d e a b c d e f g", "x\r\nx\n\nx\n", "日本 é\x1c😀 # | <b>", "ab c d e f a bc d e f"]
    for n in range(60):
        out.append("".join(rng.choice(["a", "b", "c#", "é", "d.", "ff"]) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(rng.randrange(n + 1))))
    return out


def test_statistics(spark):
    texts = made_up_texts()
    rows = [(i, t, None, "x", 0) for i, t in enumerate(texts)]
    got = judge_hosts(spark.createDataFrame(rows, "doc_id long, text string, source string, host string, n_words int")).collect()
    for r in sorted(got):
        assert tuple(r)[1:7] == expected(texts[r.doc_id])
        assert r.kept == (not r.base_failed)
    assert len(got) == len(texts)


def test_hosts(spark):
    good = " ".join(f"w{k}" for k in range(20))
    rows = [("bad", "short")] * 30 + [("bad", good)] * 5 + [("fine", good)] * 40 + [("fine", "short")] * 2 + [("new", "short"), ("new", good)] + [(None, good), (None, "x")]
    rows += [(f"other{k}", good) for k in range(10) for _ in range(5)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    kept = {r.doc_id: r.kept for r in judge_hosts(df).collect()}
    assert {kept[i] for i, r in enumerate(rows) if r[0] == "bad"} == {False}
    assert all(kept[i] == (r[1] == good) for i, r in enumerate(rows) if r[0] != "bad")


def test_prior_weight():
    rng = random.Random(5)

    def weight(rates, n):
        shares = [sum(rng.random() < p for _ in range(n)) / n for p in rates]
        mean = sum(shares) / len(shares)
        return prior_weight(mean, sum((s - mean) ** 2 for s in shares) / (len(shares) - 1), 1 / n)

    assert weight([0.4] * 20000, 3) > 50
    # Rates drawn from a beta distribution count for the sum of its parameters.
    assert 4 < weight([rng.betavariate(2, 3) for _ in range(20000)], 4) < 6
    assert prior_weight(0.5, 0.25, 1.0) == prior_weight(0.0, 0.0, 0.2) == 1e9


def test_alike_hosts_keep_their_good_documents(spark):
    good = " ".join(f"w{k}" for k in range(20))
    # Of each host's three documents, one or two fail, or all or none, as often as chance has it at a rate of 0.4.
    failures = [0] * 22 + [1] * 43 + [2] * 29 + [3] * 6
    rows = [(f"h{k}", "short" if j < n else good) for k, n in enumerate(failures) for j in range(3)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    assert {r.doc_id for r in judge_hosts(df).collect() if r.kept} == {i for i, r in enumerate(rows) if r[1] == good}


def test_empty_table(spark):
    assert judge_hosts(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
