"""Every history query compared with a brute-force model of the same rules.

Inputs are the shared test tables at the smallest scale and the copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pyarrow.parquet as pq
import pytest

from editscope.operators import diff, effort, report
from editscope.plans import jobs
from editscope.sources import blobs as blob_src
from tests import model as M

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _key(t):
    return tuple((x is None, x.encode() if isinstance(x, str) else x) for x in t)


def same(actual, expected):
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e)
    for x, y in zip(a, e):
        assert x == y, (x, y)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    records = pq.read_table(os.path.join(d, "commit_log.parquet")).column("record").to_pylist()
    bl = pq.read_table(os.path.join(d, "blobs.parquet")).to_pylist()
    cat = pq.read_table(os.path.join(d, "catalog_entries.parquet")).column("entry").to_pylist()
    model = M.Model(records, [(r["blob_oid"], r["content"]) for r in bl], cat)
    h = jobs.load_history(spark, d)
    return d, h, model


def ts(x):
    return M.naive(x) if isinstance(x, dt.datetime) and x.tzinfo else x


def test_commit_log_scan(case):
    _, h, m = case
    exp = [(c["sha"], M.naive(c["commit_time"]), c["old_oid"], c["new_oid"], c["status"], c["path"])
           for c in m.changes]
    same(_rows(h.changes), exp)


def test_native_saves_both_ways(case):
    _, h, m = case
    exp = [(s["model_id"], s["sha"], M.naive(s["commit_time"]), s["blob_oid"]) for s in m.saves]
    same(_rows(h.saves), exp)
    from editscope.operators import timeline as tl
    rowwise = tl.native_saves(tl.drop_bulk_commits(tl.drop_deletions(tl.changes_in_window(h.changes))).withColumnRenamed(
        "new_oid", "new_oid"))
    same(_rows(rowwise), exp)


def test_available_and_versions(case):
    _, h, m = case
    same(_rows(h.available), [(s["model_id"], s["sha"], M.naive(s["commit_time"]), s["blob_oid"])
                              for s in m.available])
    same(_rows(h.versions.select("version_id", "model_id", "sha", "commit_time", "blob_oid", "ord")),
         [(v["version_id"], v["model_id"], v["sha"], M.naive(v["commit_time"]), v["blob_oid"], v["ord"])
          for v in m.versions])
    same(_rows(h.model_index), list({(v["model_id"], v["model_idx"]) for v in m.versions}))


def test_rejected_documents(case):
    _, h, m = case
    uses = {}
    for s in m.available:
        uses[s["blob_oid"]] = uses.get(s["blob_oid"], 0) + 1
    exp = [(oid, uses[oid]) for oid, p in m.parsed.items() if p is None]
    same(_rows(h.rejected_documents.select("blob_oid", "n_saves")), exp)


def test_raw_and_triples(case):
    _, h, m = case
    same(_rows(h.raw), m.raw)
    same(_rows(h.triples), m.triples)
    exp_sk = [(vid, b, a, p, t) for (vid, b), (a, p, t, _) in m.skolem.items()]
    same(_rows(h.axiom_pivot), exp_sk)
    same(_rows(h.skolem_map), [(vid, b, s) for (vid, b), (_, _, _, s) in m.skolem.items()])


def test_version_metrics_both_semantics(case):
    _, h, m = case
    got = {r.version_id: (r.n_triples, r.triples_added, r.triples_removed) for r in h.version_metrics().collect()}
    assert got == m.metrics
    got_c = {r.version_id: (r.n_triples, r.triples_added, r.triples_removed)
             for r in h.version_metrics(compat=True).collect()}
    assert got_c == m.compat


def test_diff_rows(case):
    _, h, m = case
    d = diff.triple_diff(h.steps, h.versions).select(
        "version_id", "model_id", "ord", "change", "subject", "predicate", "object")
    same(_rows(d), m.diff_rows)
    s = diff.successor_rows(h.steps, h.versions).select(
        "version_id", "prev_version_id", "subject", "predicate", "object")
    same(_rows(s), m.successor)


def test_curation_metrics(case):
    _, h, m = case
    exp = m.curation()
    cols = effort.CURATION_COLUMNS
    same(_rows(h.curation_metrics.select(*cols)), [tuple(r[c] for c in cols) for r in exp.values()])


def test_patterns_and_report(case):
    _, h, m = case
    exp = m.curation()
    same(_rows(report.edit_pattern(h.curation_metrics)), [(k, M.pattern(r)) for k, r in exp.items()])
    members = [r for r in exp.values() if r["in_catalog"]]
    cov = _rows(report.coverage_counts(h.report))
    assert cov == [(len(members), sum(r["n_saves"] >= 2 for r in members), sum(r["n_saves"] == 1 for r in members),
                    max((r["n_saves"] for r in members), default=None))]


def test_cohort_summary(case):
    _, h, m = case
    exp = m.curation()
    members = [r for r in exp.values() if r["in_catalog"]]
    got = {r.cohort: r for r in report.cohort_summary(h.curation_metrics).collect()}
    for name, k in report.COHORTS:
        rows = [r for r in members if k is None or r["n_saves"] >= k]
        assert got[name].n_models == len(rows)
        for metric in report.SUMMARY_METRICS:
            med, mean = M.summary([r[metric] for r in rows], lambda x: round(float(x), 1))
            assert got[name][f"{metric}_median"] == med, (name, metric)
            assert got[name][f"{metric}_mean"] == mean, (name, metric)


def test_catalog_scan(case):
    d, h, m = case
    cols = ["model_id", "title", "status", "taxon", "n_activities", "longest_path", "n_scc", "date_modified"]
    same(_rows(h.catalog.select(*cols)), [tuple(r[c] for c in cols) for r in m.catalog.values()])


def test_blob_scan_ids(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    b = blob_src.blob_scan(blob_src.read_blobs(spark, os.path.join(d, "blobs.parquet")))
    rows = b.select("blob_oid", "n_bytes", "oid_ok").collect()
    assert len(rows) == len({r.blob_oid for r in rows})
    assert all(r.oid_ok for r in rows)


def test_predicate_churn_reconciles(case):
    d, h, m = case
    churn = diff.predicate_churn(diff.triple_diff(h.steps, h.versions))
    per = {}
    for r in churn.collect():
        a, b = per.get(r.version_id, (0, 0))
        per[r.version_id] = (a + r.triples_added, b + r.triples_removed)
    for vid, (n, added, removed) in m.metrics.items():
        assert per.get(vid, (0, 0)) == (added, removed)


def test_report_summary(case):
    _, h, m = case
    members = [r for r in m.curation().values() if r["in_catalog"]]
    got = {r.cohort: r for r in report.report_summary(h.report).collect()}

    def tenths(x):
        return None if x is None else round(x * 10) / 10

    def med(vals):
        vals = [v for v in vals if v is not None]
        return tenths(float(statistics.median(vals))) if vals else None

    for name, k in report.REPORT_COHORTS:
        rows = [r for r in members if k is None or r["n_saves"] >= k]
        g = got[name]
        assert g.models == len(rows)
        act = [r["active_min_60m"] for r in rows]
        assert g.active_min_median == med(act)
        assert g.active_min_mean == (tenths(sum(act) / len(act)) if act else None)
        assert g.sessions_median == med([r["sessions_60m"] for r in rows])
        assert g.active_days_median == med([r["n_active_days"] for r in rows])
        assert g.span_days_median == med([r["calendar_span_days"] for r in rows])
        assert g.activities_median == med([r["n_activities"] for r in rows])
