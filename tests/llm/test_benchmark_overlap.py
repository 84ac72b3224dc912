"""Benchmark matches against a direct reading of the rule."""

from __future__ import annotations

import random
import re

from editscope.llm.benchmark_overlap import benchmark_matches, longest_matches


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items, window):
    wanted = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            wanted.setdefault(tuple(w[k:k + window]), set()).add(item or "")
    out = []
    for i, text in documents:
        w, hit, found = words(text), set(), set()
        for passage, names in wanted.items():
            for k in range(len(w) - len(passage) + 1):
                if tuple(w[k:k + len(passage)]) == passage:
                    hit.update(range(k, k + len(passage)))
                    found |= names
        runs = [[k, next(e for e in range(k, len(w) + 2) if e not in hit)] for k in sorted(hit) if k - 1 not in hit]
        out.append((str(i), len(w), len(hit), runs, sorted(found)))
    return sorted(out)


def made_up_tables(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "Bb", "ç", "日本", "7", "d"]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(f"i{k}", " ".join(text(rng.choice([0, 1, 3, 5, 9, 14])))) for k in range(12)] + [(None, "ç ç 7"), ("null", None), ("i1", "7 7 7 d d d")]
    documents = []
    for i in range(50):
        w = text(rng.randrange(25))
        w[len(w) // 2:len(w) // 2] = (rng.choice(items)[1] or "").split() if i % 2 else []
        documents.append((i, "".join(x + rng.choice([" ", "-", "\n", ", "]) for x in w)))
    return documents + [(60, None), (61, ""), (62, "..."), (62, documents[3][1]), (None, documents[4][1])], items


def test_matches_the_rule(spark):
    for seed, window, block_words in ((1, 4, 1 << 20), (2, 5, 20), (3, 13, 1 << 20)):
        documents, items = made_up_tables(seed)
        df = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, n_hit string")
        bench = spark.createDataFrame(items, "item_id string, text string")
        got = benchmark_matches(df, bench, window=window, block_words=block_words).collect()
        found = sorted((str(r.doc_id), r.n_words, r.n_hit, [list(x) for x in r.matches], r["items"]) for r in got)
        assert found == expected(documents, items, window)


def longest(document, item, window):
    """The longest common run of words, if it is a whole window or a whole shorter item."""
    d, t = words(document), words(item)
    found = []
    for a in range(len(d)):
        for b in range(len(t)):
            n = 0
            while a + n < len(d) and b + n < len(t) and d[a + n] == t[b + n]:
                n += 1
            found += [(-n, a, b)] if n >= min(window, len(t)) else []
    return min(found, default=None)


def test_longest_matches(spark, monkeypatch):
    monkeypatch.setattr("editscope.llm.benchmark_overlap._PAIRS", 7)
    for seed, window, block_words in ((1, 4, 1 << 20), (2, 1, 20), (3, 3, 1 << 20)):
        documents, items = made_up_tables(seed)
        df = spark.createDataFrame(documents, "doc_id long, text string")
        bench = spark.createDataFrame(items, "item_id string, text string")
        got = [(str(r.doc_id), r.item, -r.length, r.start, r.item_start) for r in longest_matches(df, bench, window, block_words=block_words).collect()]
        assert sorted(got) == sorted((str(i), item or "", *match) for i, text in documents for item, passage in items if (match := longest(text, passage, window)))


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in benchmark_matches(documents, nothing).collect()] == [(2, 0, [])]
    assert benchmark_matches(documents.limit(0), nothing).collect() == []
    assert longest_matches(documents, nothing).collect() == longest_matches(documents.limit(0), nothing).collect() == []
