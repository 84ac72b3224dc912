"""Row by row: presence, sizes, sessions, catalog joins, report tables and sketches against the brute-force model."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from editscope.operators import approx, catalog, diff, effort, report
from editscope.sources.commit_log import rejected_records
from tests import model as M
from tests.test_pipeline_against_model import _rows, case, same


@pytest.fixture(scope="module")
def members(case):
    return {k: r | {"pattern": M.pattern(r)} for k, r in case[2].curation().items() if r["in_catalog"]}


def test_presence_and_sizes(case):
    _, h, m = case
    held, sizes = [], []
    for model_id, vs in m.by_model.items():
        places = defaultdict(list)
        for v in vs:
            bag = m.bag.get(v["version_id"], {})
            sizes.append((v["version_id"], len(bag), sum(bag.values())))
            for t, n in bag.items():
                places[t].append((v["ord"], n))
        for t, seen in places.items():
            ords = [None, *(o for o, _ in seen), None]
            held += [(model_id, *t, o, n, ords[k], ords[k + 2]) for k, (o, n) in enumerate(seen)]
    columns = ["model_id", "subject", "predicate", "object", "ord", "copies", "prev_ord", "next_ord"]
    same(_rows(h.presence.select(columns)), held)
    same(_rows(diff.version_size(h.versions, h.counts)), sizes)


def test_rewritten_blank_subjects(case):
    _, h, m = case
    expected = [(vid, m.skolem[vid, s][3], p, o, literal) for vid, s, blank, p, o, literal in m.raw if blank]
    same(_rows(h.skolem_rewrite), expected)


def test_sessions(case):
    _, h, m = case
    expected = []
    for model_id, vs in m.by_model.items():
        times = [M.naive(v["commit_time"]) for v in vs]
        for gap in (30, 60):
            expected += [(model_id, gap, k, a, b, sum(a <= t <= b for t in times)) for k, (a, b) in enumerate(M.sessions(times, gap), 1)]
    same(_rows(effort.sessionize(h.versions)), expected)


def test_catalog_joins(case):
    _, h, m = case
    same(_rows(catalog.catalog_flag(h.usable, h.catalog)), [(k, k in m.catalog) for k in m.by_model])
    fields = ("n_activities", "taxon", "longest_path")
    same(_rows(catalog.catalog_enrich(h.usable, h.catalog)), [(k, *(m.catalog.get(k, {}).get(f) for f in fields)) for k in m.by_model])


def test_report_versions_and_timeline(case, members):
    _, h, m = case
    rows = [(v, m.metrics[v["version_id"]]) for v in m.versions if v["model_id"] in members]
    same(_rows(h.report_versions.select("model_id", "commit_time", "triples_added", "triples_removed", "n_triples")),
         [(v["model_id"], M.naive(v["commit_time"]), added, removed, n) for v, (n, added, removed) in rows])
    same(_rows(report.edit_timeline(h.version_metrics(), h.report)),
         [(v["model_id"], v["ord"], M.naive(v["commit_time"]), added, -removed, n) for v, (n, added, removed) in rows])


def test_exemplars(case, members):
    _, h, _ = case
    expected = []
    for name in {r["pattern"] for r in members.values()}:
        peak = lambda r: r["max_triples"] if name == "stub" else 0
        best = sorted((r for r in members.values() if r["pattern"] == name),
                      key=lambda r: (-peak(r), -r["total_churn"], -r["n_saves"], r["model_id"]))[:2]
        expected += [(name, k, r["model_id"], r["n_saves"], r["total_churn"], r["active_min_60m"], r["max_triples"], (r["title"] or "")[:48])
                     for k, r in enumerate(best, 1)]
    same(_rows(report.pattern_exemplars(h.report)), expected)


def test_ingest_counts_and_rejects(case):
    _, h, m = case
    usable = len(m.versions)
    assert _rows(h.ingest_counts()) == [(len(m.saves), len(m.saves) - len(m.available), len(m.available) - usable, usable,
                                         len(m.by_model), len(m.raw))]
    same(_rows(rejected_records(h.commits).select("record")), [(r,) for r in m.rejected_records])


def test_sketches_keep_their_bounds(case, members):
    _, h, m = case
    exact = {k: len({t for v in vs for t in m.bag.get(v["version_id"], ())}) for k, vs in m.by_model.items()}
    got = {r.model_id: r for r in approx.distinct_triples(h.history, h.versions).collect()}
    assert {k: r.n_versions for k, r in got.items()} == {k: len(vs) for k, vs in m.by_model.items()}
    errors = sorted(abs(got[k].approx_distinct - n) / max(n, 1) for k, n in exact.items())
    assert errors[-1] <= 0.1 and errors[math.ceil(0.95 * len(errors)) - 1] <= 0.05

    limits = dict(report.COHORTS)
    for r in approx.cohort_quantiles(h.curation_metrics).collect():
        values = sorted(x[r.metric] for x in members.values() if x["n_saves"] >= (limits[r.cohort] or 0) and x[r.metric] is not None)
        assert r.n == len(values)
        if values:
            middle, reach = math.ceil(r.n / 2), math.ceil(0.01 * r.n)
            assert r.approx_median in values[max(middle - reach, 1) - 1:middle + reach]
