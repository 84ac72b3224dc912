"""Near-duplicate groups against links found by comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from editscope.llm import near_duplicates as nd
from editscope.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    out = []
    for (i, _), s, g in zip(rows, sets, group):
        low = min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
        out.append((i, len(s), low, i == low))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Random texts with copies that differ in zero to ten words."""
    rng = random.Random(seed)
    vocabulary = [a + b for a in "abcdefgh" for b in "éxyz日"]
    rows = []
    for base in range(6):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([30, 90, 200]))]
        for _ in range(30 if base == 0 else 6):
            copy = list(text)
            for _ in range(rng.randrange(11)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(rng.choice([" ", "\n"]).join(copy))
    rows += [rows[0]] * 5 + [rows[0].upper(), None, None, "", " \n", "one", "One", "one two", "a b c d e", "a b c d e f"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_same_groups_as_all_pairs(spark):
    for seed, percent, block in ((1, 85, 1 << 20), (2, 80, 700)):
        rows = made_up_rows(seed)
        df = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, node string, n int")
        got = nd.near_duplicates(df, similarity=percent / 100, block_shingles=block).collect()
        assert sorted(map(tuple, got), key=str) == expected(rows, percent)


def test_repeated_and_missing_ids(spark):
    long = " ".join(map(str, range(40)))
    rows = [(3, long), (3, long), (3, "other words"), (None, long), (None, "only here"), (1, "other words")]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (3, 36, 3, True), (3, 36, 3, True), (3, 1, 1, False), (None, 36, 3, False), (None, 1, None, True), (1, 1, 1, True)], key=str)


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_estimate_is_close():
    rng = np.random.default_rng(3)
    shared, a, b = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (3000, 500, 500))
    bits = nd.pack_bits(np.array([nd.minima(np.r_[shared, x]) for x in (a, b)]))
    assert abs(nd.estimate(bits[0], bits[1:])[0] - 0.75) < 0.12


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 200), (139, 150)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "x long, y long")).collect()))
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys([*range(100, 140), 150], 100)}
