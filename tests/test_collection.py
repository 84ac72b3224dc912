"""Lifespans, session yield, releases, growth, audits and deliveries against plain loops over the versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from editscope.operators import report
from editscope.operators.collection import evidence_audit
from editscope.plans import deliveries, jobs
from editscope.plans.deliveries import current_rows, deliver
from editscope.plans.history import EditHistory
from editscope.session import work_path
from tests import model as M
from tests.builders import BASE, EX, STATE, History, annotated, triple
from tests.test_pipeline_against_model import same

SECOND_DELIVERY = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    rows = lambda name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    model = M.Model([r["record"] for r in rows("commit_log")], [(r["blob_oid"], r["content"]) for r in rows("blobs")],
                    [r["entry"] for r in rows("catalog_entries")])
    return spark, folder, model


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _sets(model, versions):
    return [set(model.bag.get(v["version_id"], ())) for v in versions]


def _stays(sets):
    """(triple, first index, index of the version that drops it or None)"""
    for k, held in enumerate(sets):
        for t in held - (sets[k - 1] if k else set()):
            yield t, k, next((j for j in range(k + 1, len(sets)) if t not in sets[j]), None)


def _value(model, versions, predicate):
    """The latest title or state among some versions of one model."""
    for v in sorted(versions, key=lambda v: -v["ord"]):
        found = [o for s, p, o in model.bag.get(v["version_id"], ()) if p == predicate and s == BASE + v["model_id"]]
        if found:
            return max((o.removeprefix('"').removesuffix('"') for o in found), key=str.encode)
    return None


def test_triple_lifespans(case):
    spark, folder, m = case
    expected = []
    for model_id, vs in m.by_model.items():
        times = [M.naive(v["commit_time"]) for v in vs]
        for t, a, b in _stays(_sets(m, vs)):
            expected.append((model_id, *t, t[2].startswith('"'), a + 1, b or len(vs), times[a], times[b] if b else None))
    same(_rows(jobs.triple_lifespans(spark, folder)), expected)


def test_session_yield(case):
    spark, folder, m = case
    expected = []
    for model_id, vs in m.by_model.items():
        times = [M.naive(v["commit_time"]) for v in vs]
        spans = M.sessions(times, 60)
        of = [next(k for k, (a, b) in enumerate(spans) if a <= t <= b) for t in times]
        fates = [Counter() for _ in spans]
        for _, a, b in _stays(_sets(m, vs)):
            fates[of[a]]["last" if b is None else "corrected" if of[b] == of[a] else "reworked"] += 1
        expected += [(model_id, k + 1, *span, of.count(k), fates[k].total(), *(fates[k][f] for f in ("last", "corrected", "reworked")))
                     for k, span in enumerate(spans)]
    same(_rows(jobs.session_yield(spark, folder)), expected)


def test_corpus_growth(case):
    spark, folder, m = case
    month = lambda v: M.naive(v["commit_time"]).date().replace(day=1)
    expected, at = [], min(map(month, m.versions))
    while at <= max(map(month, m.versions)):
        so_far = {k: [v for v in vs if month(v) <= at] for k, vs in m.by_model.items()}
        so_far = {k: vs for k, vs in so_far.items() if vs}
        now = [v for v in m.versions if month(v) == at]
        moves = [m.metrics[v["version_id"]] for v in now]
        expected.append((at, len(so_far), sum(_value(m, vs, STATE) == "production" for vs in so_far.values()),
                         sum(m.metrics[vs[-1]["version_id"]][0] for vs in so_far.values()), sum(v["ord"] == 1 for v in now),
                         len({v["model_id"] for v in now}), len(now), sum(x[1] for x in moves), sum(x[2] for x in moves)))
        at = (at + dt.timedelta(days=31)).replace(day=1)
    same(_rows(jobs.corpus_growth(spark, folder)), expected)


def test_release_notes(case):
    spark, folder, m = case
    old, new = dt.datetime(2025, 7, 1), dt.datetime(2026, 1, 1)
    expected = []
    for model_id, vs in m.by_model.items():
        before, until = ([v for v in vs if M.naive(v["commit_time"]) <= when] for when in (old, new))
        a, b = (_sets(m, part[-1:])[0] if part else set() for part in (before, until))
        if until and (not before or a != b):
            expected.append((model_id, "changed" if before else "new", len(until) - len(before), len(b - a), len(a - b),
                             *(_value(m, part, p) for p in (M.TITLE, STATE) for part in (before, until))))
    same(_rows(jobs.release_notes(spark, folder)), expected)


def test_evidence_audit(case):
    spark, folder, m = case
    expected = []
    for model_id, vs in m.by_model.items():
        rows = m.parsed[vs[-1]["blob_oid"]]
        held = {(s, p, o) for s, _, p, o, _ in rows}
        proven, noted = set(), set()
        for (version, node), (*edge, _) in m.skolem.items():
            if version == vs[-1]["version_id"] and None not in edge:
                noted.add(tuple(edge))
                if any(s == node and blank and p == "http://vocab.example.org/terms/evidence" for s, blank, p, _, _ in rows):
                    proven.add(tuple(edge))
        own = f"{BASE}{model_id}/"
        relations = {(s, p, o) for s, blank, p, o, _ in rows if not blank and s.startswith(own) and o.startswith(own)}
        expected += [(model_id, *t, "no_evidence") for t in relations - proven]
        expected += [(model_id, *t, "orphan_annotation") for t in noted - held]
    same(_rows(jobs.evidence_audit(spark, folder)), expected)


def test_catalog_audit(case):
    spark, folder, m = case
    expected = []
    for model_id in m.by_model.keys() | m.catalog.keys():
        vs, listed = m.by_model.get(model_id, []), m.catalog.get(model_id)
        state, date = _value(m, vs, STATE), listed and listed["date_modified"]
        last = M.naive(vs[-1]["commit_time"]) if vs else None
        if not vs:
            finding = "no_saves"
        elif not listed:
            finding = "unpublished" if state == "production" else "draft"
        elif state != "production":
            finding = "not_production"
        else:
            finding = "outdated" if date and last.date().isoformat() > date else "current"
        expected.append((model_id, bool(listed), bool(vs), state, last, date, finding))
    same(_rows(jobs.catalog_audit(spark, folder)), expected)


def test_update_equals_full_build(case):
    spark, folder, m = case
    expected = [(v["model_id"], v["ord"], v["sha"], M.naive(v["commit_time"]), v["blob_oid"], *m.metrics[v["version_id"]],
                 M.naive(v["commit_time"]) >= SECOND_DELIVERY) for v in m.versions]
    same(_rows(jobs.incremental_store_update(spark, folder)), expected)


def test_deliveries_in_any_order(spark):
    m1, m2 = "0123456789abcdef", "fedcba9876543210"
    line = lambda k: triple(f"{EX}{k}", EX + "p", '"x"')
    h = History()
    h.save(m1, "2025-01-01T10:00:00Z", line(1) + line(2))
    h.save(m1, "2025-01-03T10:00:00Z", line(2) + line(3) + triple(BASE + m1, STATE, '"production"'))
    h.save(m2, "2025-01-03T10:00:00Z", line(1))
    h.save(m1, "2025-01-02T10:00:00Z", line(4))
    root = work_path(spark, "deliveries")
    full = h.build(spark)

    def part(*which):
        return EditHistory(spark.createDataFrame([(h.records[k],) for k in which], "record string"), full.blobs)

    deliver(spark, root, 0, part(1, 2))
    deliver(spark, root, 1, part(0, 1, 3))  # earlier saves come later, and one comes twice
    got = deliver(spark, root, 2, part(0, 1, 2, 3))
    columns = ["model_id", "ord", "sha", "n_triples", "triples_added", "triples_removed"]
    same(_rows(got.select(columns)), _rows(full.version_metrics().select(columns)))
    assert {r.came_with for r in got.collect()} == {0, 1}
    assert got.select("version_id").distinct().count() == 4
    same(_rows(current_rows(spark, root, "models", 2)), _rows(full.model_rollup()))
    triples = spark.read.parquet(f"{root}/triples").join(got.select("version_id", "sha", "model_id"), "version_id")
    columns = ["model_id", "sha", "subject", "predicate", "object"]
    same(_rows(triples.select(columns)), _rows(full.triples.join(full.versions, "version_id").select(columns)))


def _one_by_one(h, spark):
    blobs = h.build(spark).blobs
    return [EditHistory(spark.createDataFrame([(record,)], "record string"), blobs) for record in h.records]


def test_merged_deliveries(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "MERGED", 2)
    h = History()
    for day in range(1, 6):
        h.save(f"{day % 3:016x}", f"2025-01-0{day}T10:00:00Z", triple(f"{EX}{day}", EX + "p", '"x"') + triple(EX + "s", EX + "p", '"y"'))
    root = work_path(spark, "deliveries")
    for k, part in enumerate(_one_by_one(h, spark)):
        got = deliver(spark, root, k, part)
    full = h.build(spark)
    columns = ["model_id", "ord", "sha", "n_triples", "triples_added", "triples_removed"]
    same(_rows(got.select(columns)), _rows(full.version_metrics().select(columns)))
    same(_rows(current_rows(spark, root, "models", 4)), _rows(full.model_rollup()))
    assert deliveries.stored_rows(spark, root, "triples", 4).count() == full.triples.count()
    parts = {f.split("part=")[1].split("/")[0] for f in deliveries.stored_rows(spark, root, "versions", 4).inputFiles()}
    assert parts == {"0_3", "4_4"}


def test_delivery_leaves_other_buckets_alone(spark):
    ids = [f"{k:016x}" for k in range(9)]
    bucket = {r.model_id: r.b for r in spark.createDataFrame([(i,) for i in ids], "model_id string").select("model_id", deliveries.model_bucket().alias("b")).collect()}
    m1, m2 = ids[0], next(i for i in ids if bucket[i] != bucket[ids[0]])
    h = History()
    h.save(m1, "2025-01-01T10:00:00Z", triple(EX + "s", EX + "p", '"x"'))
    h.save(m2, "2025-01-02T10:00:00Z", triple(EX + "s", EX + "p", '"x"'))
    h.save(m1, "2025-01-03T10:00:00Z", triple(EX + "s", EX + "p", '"y"'))
    root = work_path(spark, "deliveries")
    parts = _one_by_one(h, spark)
    for k in range(2):
        deliver(spark, root, k, parts[k])
    # Files damaged on purpose: reading one of them would fail.
    stored = list(Path(root.removeprefix("file:")).glob(f"*/part=*/bucket={bucket[m2]}/*.parquet"))
    assert len(stored) == 3
    for file in stored:
        file.write_bytes(b"damaged for this test")
    deliver(spark, root, 2, parts[2])
    got = current_rows(spark, root, "versions", 2, [bucket[m1]]).orderBy("ord").collect()
    assert [(r.ord, r.n_triples, r.triples_added, r.triples_removed, r.came_with) for r in got] == [(1, 1, 1, 0, 0), (2, 1, 1, 1, 2)]


def test_reports_from_written_tables(case):
    spark, folder, m = case
    got = defaultdict(dict)
    for r in jobs.store_queries_from_written_tables(spark, folder).collect():
        assert (r.item, r.measure) not in got[r.report]
        got[r.report][r.item, r.measure] = r.value
    sizes = {"versions": len(m.versions), "triples": len(m.triples), "models": len(m.by_model), "catalog": len(m.catalog)}
    assert got["tables"] == {(name, "rows"): n for name, n in sizes.items()}
    assert got["predicates"] == {(p, "rows"): n for p, n in Counter(t[2] for t in m.triples).items()}
    h = jobs.load_history(spark, folder)
    cohorts = [r.asDict() for r in report.cohort_summary(h.curation_metrics).collect()]
    assert got["cohorts"] == {(r["cohort"], k): v for r in cohorts for k, v in r.items() if k != "cohort"}
    assert got["coverage"] == {("all", k): v for k, v in report.coverage_counts(h.report).first().asDict().items()}


def test_evidence_findings(spark):
    model_id = "0123456789abcdef"
    a, b, c = (f"{BASE}{model_id}/{k}" for k in "abc")
    relations = triple(a, EX + "p", f"<{b}>") + triple(b, EX + "p", f"<{c}>")
    h = History()
    h.save(model_id, "2025-01-01T10:00:00Z", relations + annotated("x", (a, EX + "p", b)) + annotated("y", (a, EX + "q", c)))
    built = h.build(spark)
    got = evidence_audit(built.latest_versions.join(built.statements, "blob_oid"), evidence="http://purl.org/dc/elements/1.1/none")
    same(_rows(got), [(model_id, a, EX + "p", b, "no_evidence"), (model_id, b, EX + "p", c, "no_evidence"),
                      (model_id, a, EX + "q", c, "orphan_annotation")])
