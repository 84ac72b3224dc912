"""Hard negatives against sorting all scores."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from editscope.llm import hard_negatives as hn


def expected(rows, positives, negatives):
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (q, own) in usable.items():
        if anchor % 5:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(q, v)), i, label) for i, (v, label) in usable.items() if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == own][:positives]:
            fits = [(i, -n) for n, i, label in ranked if label != own and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(anchor, positive, rank, i, -p, n) for rank, (i, n) in enumerate(fits[:negatives], 1)}
    return out


def made_up_rows(dimensions):
    rng = random.Random(dimensions)
    centres = [[rng.gauss(0, 0.3) for _ in range(dimensions)] for _ in range(4)]
    rows = [(k, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], rng.randrange(5)) for k in range(300)]
    # Many copies of one vector, whose scores tie.
    rows += [(k, rows[5][1], k % 2) for k in range(300, 360)]
    nan, inf = float("nan"), float("inf")
    odd = [[], [0.0] * dimensions, [1.0], None, [nan] * dimensions, [inf] + [0.1] * (dimensions - 1), [None] + [0.1] * (dimensions - 1)]
    return rows + [(k, v, 1) for k, v in enumerate(odd, 360)] + [(370, rows[0][1], None), (None, rows[0][1], 1)]


@pytest.mark.parametrize("dimensions, tile, slab", [(20, 1 << 13, 1 << 13), (9, 37, 11)])
def test_negatives(spark, monkeypatch, dimensions, tile, slab):
    monkeypatch.setattr(hn, "TILE_ROWS", tile)
    monkeypatch.setattr(hn, "SLAB_ROWS", slab)
    rows = made_up_rows(dimensions)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, id int, score string")
    got = [tuple(r) for r in hn.mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, 5, 3) != set()


def test_candidates_drop_out_early():
    values = hn.np.array([[100, 1, -100, 2], [1, 1, 1, 1], [0, 2, 1, 0]] + [[0] * 4] * 20)
    looked = []

    def keep(low, high):
        looked.append(len(low))
        return high >= 5000

    at, scores = hn.Tile(values).scan(hn.np.array([100, 3, 2] + [1] * 20), keep)
    assert at.tolist() == [0] and scores.tolist() == [10003]
    assert looked == [4, 1, 1]


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hn.mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect() == []
