"""Numbers and totals by buckets, comparison of neighbouring documents, and paging, against plain loops."""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import functions as F

from editscope.operators import diff, report, stats
from editscope.operators.ranking import bucketed_total


def test_bucketed_total(spark):
    rng = random.Random(1)
    rows = [(g, v, rng.randrange(5)) for g in ("a", "b") for v in rng.sample(range(-500, 500), 80)]
    df = spark.createDataFrame(rows, "g string, v int, w int")
    bucket = F.floor(F.col("v") / 7)
    for falling in (False, True):
        order = [F.desc("v") if falling else F.asc("v")]
        got = bucketed_total(df, bucket, order, ["g"], descending=falling).withColumnRenamed("row_no", "n")
        got = bucketed_total(got, bucket, order, ["g"], weight="w", name="total", base=10, descending=falling).collect()
        for g in ("a", "b"):
            own = sorted((r for r in rows if r[0] == g), key=lambda r: r[1], reverse=falling)
            want = list(zip([r[1] for r in own], range(1, len(own) + 1), accumulate((r[2] for r in own), initial=10)))
            totals = dict(zip([r[1] for r in own], accumulate(r[2] for r in own)))
            assert {(r.v, r.n, r.total) for r in got if r.g == g} == {(v, n, totals[v] + 10) for v, n, _ in want}


def test_neighbour_counts(spark):
    rng = random.Random(2)
    documents = {f"d{k}": [str(rng.randrange(6)) for _ in range(rng.randrange(8))] for k in range(12)}
    documents["d0"] = []
    versions = [(m, o, rng.choice(sorted(documents))) for m in ("m1", "m2", "m3") for o in range(1, 15)]
    versions += [("m4", 1, "d1"), ("m4", 2, "d1"), ("m4", 3, "d0"), ("m4", 4, "d0"), ("m4", 5, "d1")]
    triples = spark.createDataFrame([(d, s, "p", "o") for d, subjects in documents.items() for s in subjects], "blob_oid string, subject string, predicate string, object string")
    table = spark.createDataFrame(versions, "model_id string, ord long, blob_oid string")
    got = diff.neighbour_counts(table, diff.triple_sets(triples)).collect()
    assert len(got) == len(versions)
    held = {(m, o): documents[d] for m, o, d in versions}
    for r in got:
        now, then = held[r.model_id, r.ord], held.get((r.model_id, r.ord - 1), [])
        assert (r.n_set, r.n_rows, r.n_added, r.n_removed, r.prev_set, r.prev_rows) == \
            (len(set(now)), len(now), len(set(now) - set(then)), len(set(then) - set(now)), len(set(then)), len(then))


def test_medians(spark):
    rng = random.Random(3)
    rows = [(g, "m", rng.choice([rng.uniform(-9, 9), rng.uniform(0, 1e6), 0.0, 5.0])) for g, n in (("a", 101), ("b", 60), ("c", 1)) for _ in range(n)]
    got = {r.g: r for r in stats.median_and_mean(spark.createDataFrame(rows, "g string, metric string, value double"), "g").collect()}
    for g in "abc":
        own = sorted(v for name, _, v in rows if name == g)
        assert got[g].n == len(own)
        assert got[g].median == (own[(len(own) - 1) // 2] + own[len(own) // 2]) / 2


def test_pages_follow_each_other(spark):
    churns = [5, 5, 5, 9, None, 1, None, 3, 3, 0, 7]
    rows = spark.createDataFrame([(f"m{k:02}", c) for k, c in enumerate(churns)], "model_id string, total_churn long")
    filtered = rows.select("*", *[F.lit(None).cast("string").alias(c) for c in report.EXPLORER_COLUMNS if c not in rows.columns])
    last = report.explorer_page(filtered, 1, 3).orderBy("row_no").collect()[-1]
    for page in range(2, 6):
        want = report.explorer_page(filtered, page, 3).orderBy("row_no").collect()
        got = report.explorer_page_after(filtered, last, 3).orderBy("row_no").collect()
        assert got == want
        last = got[-1] if got else last
