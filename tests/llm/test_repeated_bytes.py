"""Removal of repeated byte strings against a direct reading of the rule."""

from __future__ import annotations

import random

from editscope.llm.repeated_bytes import remove_repeated_bytes


def expected(rows, window):
    data = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, b in sorted(data, key=lambda x: -1 if x[0] is None else x[0]):
        for p in range(len(b) - window + 1):
            first.setdefault(b[p:p + window], -1 if i is None else i)
    out = []
    for i, b in data:
        gone = [False] * len(b)
        for p in range(len(b) - window + 1):
            if first[b[p:p + window]] < (-1 if i is None else i):
                gone[p:p + window] = [True] * window
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((str(i), len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out)


def made_up_rows(seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choice("abcdé ") for _ in range(60)) for _ in range(3)] + ["a" * 70, "ab" * 30]
    rows = []
    for i in range(70):
        parts = []
        for _ in range(rng.randrange(5)):
            p = rng.choice(passages)
            cut = rng.randrange(30)
            parts += ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(30))), p[cut:cut + rng.randrange(60)]]
        rows.append((i * 11 % 71, "".join(parts)))
    return rows + [(200, None), (201, ""), (202, rows[0][1]), (202, rows[0][1]), (None, rows[1][1])]


def test_matches_the_rule(spark):
    for seed, chunk_bytes, window in ((1, 300, 12), (2, 1 << 20, 7), (3, 300, 1)):
        rows = made_up_rows(seed)
        got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), window=window, chunk_bytes=chunk_bytes)
        found = sorted((str(r.doc_id), r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in got.collect())
        assert found == expected(rows, window)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
