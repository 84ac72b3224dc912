"""Removal of repeated passages against a direct reading of the rule."""

from __future__ import annotations

import random
import re

from editscope.llm.repeated_passages import remove_repeated_passages


def expected(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in sorted(words, key=lambda x: (x[0] is not None, x[0])):
        for p in range(len(w) - window + 1):
            first.setdefault(tuple(w[p:p + window]), i if i is not None else float("-inf"))
    out = []
    for i, w in words:
        own = i if i is not None else float("-inf")
        gone = set()
        for p in range(len(w) - window + 1):
            if first[tuple(w[p:p + window])] < own:
                gone.update(range(p, p + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def made_up_rows(seed, n=60):
    rng = random.Random(seed)
    vocabulary = ["a", "Bb", "ç", "日本", "x y", "d.", "\x1c"]
    passage = [rng.choice(vocabulary) for _ in range(30)]
    rows = []
    for i in range(n):
        w = [rng.choice(vocabulary) + str(rng.randrange(4)) for _ in range(rng.randrange(40))]
        if rng.random() < 0.5:
            at, cut = rng.randrange(len(w) + 1), rng.randrange(12)
            w[at:at] = passage[cut:cut + rng.randrange(18)]
        rows.append((i * 7 % 61, "".join(x + rng.choice([" ", "\n", " \t ", "\r\n"]) for x in w)))
    return rows + [(100, None), (101, ""), (102, " \n"), (103, rows[0][1]), (103, rows[0][1]), (None, rows[1][1])]


def test_matches_the_rule(spark):
    for seed, chunk_bytes in ((1, 200), (2, 1 << 20)):
        rows = made_up_rows(seed)
        got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=5, chunk_bytes=chunk_bytes)
        found = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()]
        key = lambda r: tuple(map(str, r))
        assert sorted(found, key=key) == sorted(expected(rows, 5), key=key)


def test_intervals_are_maximal_and_columns_are_carried(spark):
    passage = "one two three four five six"
    rows = [(1, passage, "a", 9), (2, f"start {passage} middle {passage}", "b", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, __keys string, n_words long")
    got = {r.doc_id: r for r in remove_repeated_passages(df, window=4, keep=("__keys", "text")).collect()}
    assert [tuple(x) for x in got[2].removed] == [(1, 7), (8, 14)]
    assert (got[2].kept_text, got[2].n_words, got[2]["__keys"], got[2].text) == ("start middle", 14, "b", rows[1][1])
    assert got[1].removed == []


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).collect() == []
