"""Outcomes of saves, terms, publishable versions, their cost and releases against plain loops over the versions."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from pathlib import Path

from editscope.operators.publishing import connected_groups
from editscope.plans import jobs
from editscope.sources.document_files import load_new_documents
from tests import model as M
from tests.builders import BASE, EX, STATE, History, git_oid, triple
from tests.test_collection import _rows, _sets, _value, case
from tests.test_pipeline_against_model import same

assert case  # the fixture of both modules
EVIDENCE = "http://vocab.example.org/terms/evidence"
TERMS = "http://terms.example.org/obo/"
RELEASE = dt.datetime(2026, 1, 1)


def _seconds(vs, k):
    gap = (vs[k]["commit_time"] - vs[k - 1]["commit_time"]).total_seconds() if k else 0
    return int(gap) if gap <= 3600 else 0


def _outcomes(sets):
    for k, held in enumerate(sets):
        if k and held == sets[k - 1]:
            yield "no_change", None
        elif any(s and s != held and s in sets[k + 1:] for s in sets[:k]):
            yield "undone", None
        elif held and held in sets[:k]:
            yield "revert", max(j for j in range(k) if sets[j] == held) + 1
        else:
            yield "kept", None


def test_save_outcomes(case):
    spark, folder, m = case
    expected = []
    for model_id, vs in m.by_model.items():
        for k, (outcome, restored) in enumerate(_outcomes(_sets(m, vs))):
            expected.append((model_id, k + 1, M.naive(vs[k]["commit_time"]), outcome, restored, _seconds(vs, k)))
    same(_rows(jobs.save_outcomes(spark, folder)), expected)


def test_outcomes_of_returning_states(spark, monkeypatch):
    from editscope.operators import outcomes

    monkeypatch.setattr(outcomes, "SORTED_VERSIONS", 3)  # so that runs go on from one part to the next
    states = {"1": "ABAAC", "2": "-A-A--B-", "3": "ABCABCCBA", "4": "AAAAAAAB"}
    h = History()
    for name, letters in states.items():
        for k, letter in enumerate(letters):
            h.save(name * 16, f"2025-01-01T10:{k:02}:00Z", "" if letter == "-" else triple(EX + letter, EX + "p", f'"{letter}"') * (1 + k % 2))
    built = h.build(spark)
    from editscope.operators.diff import triple_sets

    got = [(r.model_id, r.ord, r.outcome, r.restored_ord) for r in outcomes.save_outcomes(built.versions, triple_sets(built.document_triples)).collect()]
    same(got, [(name * 16, k + 1, *found) for name, letters in states.items()
               for k, found in enumerate(_outcomes([set(x) - {"-"} for x in letters]))])


def test_term_index(case):
    spark, folder, m = case
    expected = []
    for model_id, vs in m.by_model.items():
        used = [[{t for t in (p, o) if t.startswith(TERMS)} for _, p, o in held] for held in _sets(m, vs)]
        for term in {t for version in used for terms in version for t in terms}:
            n = [sum(term in terms for terms in version) for version in used]
            at = [k for k, x in enumerate(n) if x]
            time = lambda k: M.naive(vs[k]["commit_time"])
            expected.append((term, model_id, n[-1], time(at[0]), None if n[-1] else time(at[-1] + 1), model_id in m.catalog))
    assert expected
    same(_rows(jobs.term_index(spark, folder)), expected)


def _judged(m, model_id, vs):
    """Per version: state, relations, activities, groups, evidence and whether it can be published."""
    for k, v in enumerate(vs):
        rows, own = m.parsed[v["blob_oid"]], f"{BASE}{model_id}/"
        links = {(s, p, o) for s, blank, p, o, literal in rows if not blank and not literal and s.startswith(own) and o.startswith(own)}
        groups = []
        for s, _, o in links:
            touched = [g for g in groups if s in g or o in g]
            groups = [g for g in groups if g not in touched] + [{s, o}.union(*touched)]
        proven = any(p == EVIDENCE for _, _, p, _, _ in rows)
        state = _value(m, vs[:k + 1], STATE)
        yield state, len(links), sum(map(len, groups)), len(groups), proven, state == "production" and len(groups) == 1 and proven


def test_publishable_versions(case):
    spark, folder, m = case
    expected = [(v["version_id"], model_id, v["ord"], *found) for model_id, vs in m.by_model.items() for v, found in zip(vs, _judged(m, model_id, vs))]
    assert len({r[-1] for r in expected}) == 2
    same(_rows(jobs.publishable_versions(spark, folder)), expected)


def test_connected_groups():
    assert connected_groups([], []) == 0
    assert connected_groups([1, 3, 2, 5], [2, 4, 3, 5]) == 2


def test_effort_to_publishable(case):
    spark, folder, m = case
    added = {(c["sha"], c["path"]) for c in m.changes if c["status"] == "A"}
    expected = []
    for model_id, vs in m.by_model.items():
        fit = [x[-1] for x in _judged(m, model_id, vs)]
        first = fit.index(True) + 1 if True in fit else None
        n = first or len(vs)
        spent = [_seconds(vs, k) for k in range(len(vs))]
        expected.append((model_id, (vs[0]["sha"], f"models/{model_id}.ttl") in added, first, M.naive(vs[first - 1]["commit_time"]) if first else None,
                         n, len(vs) - n, round(sum(spent[:n]) / 60, 1), round(sum(spent[n:]) / 60, 1), fit[-1]))
    same(_rows(jobs.effort_to_publishable(spark, folder)), expected)


def test_catalog_effort(case):
    spark, folder, m = case
    measured = {k: r for k, r in m.curation().items() if r["n_saves"] > 1 and k in m.catalog}
    points = [(math.log(r["n_activities"]), math.log(r["adj_min_60m"])) for r in measured.values() if (r["n_activities"] or 0) >= 1]
    slope, start = statistics.linear_regression(*zip(*points))
    typical = math.exp(statistics.mean(math.log(r["adj_min_60m"]) for r in measured.values()))
    got = {r.model_id: r for r in jobs.catalog_effort(spark, folder).collect()}
    assert got.keys() == m.catalog.keys()
    for model_id, entry in m.catalog.items():
        n, r = entry["n_activities"], got[model_id]
        if model_id in measured:
            expected = "measured", measured[model_id]["adj_min_60m"]
        else:
            expected = ("size", math.exp(start + slope * math.log(n))) if (n or 0) >= 1 else ("typical", typical)
        assert (r.n_activities, r.basis) == (n, expected[0]) and math.isclose(r.effort_min, expected[1], rel_tol=1e-9)


def test_catalog_effort_without_a_line(spark):
    h = History()
    ids = [f"{k:016x}" for k in range(4)]
    for model_id in ids:
        h.member(model_id, number_of_activities=3)
    built = h.build(spark)
    assert {(r.basis, r.effort_min) for r in jobs.effort.catalog_effort(built.versions, built.catalog).collect()} == {("typical", None)}
    for k in range(2):
        h.save(ids[0], f"2025-01-01T10:{k}5:00Z", triple(EX + "s", EX + "p", '"x"'))
    built = h.build(spark)
    got = {r.model_id: (r.basis, round(r.effort_min, 9)) for r in jobs.effort.catalog_effort(built.versions, built.catalog).collect()}
    assert got == {ids[0]: ("measured", 15.0), **{k: ("typical", 15.0) for k in ids[1:]}}


def test_release_snapshot(case):
    spark, folder, m = case
    expected = []
    for model_id, vs in m.by_model.items():
        standing = [v for v in vs if M.naive(v["commit_time"]) <= RELEASE]
        if not standing or any(c["path"] == f"models/{model_id}.ttl" and c["status"].startswith("D")
                               and M.naive(standing[-1]["commit_time"]) < M.naive(c["commit_time"]) <= RELEASE for c in m.changes):
            continue
        held = _sets(m, standing[-1:])[0]
        text = "".join(sorted((f"<{s}> <{p}> {o if o.startswith(chr(34)) else f'<{o}>'} .\n" for s, p, o in held), key=str.encode))
        expected.append((model_id, standing[-1]["ord"], len(held), git_oid(text.encode()), text))
    got = _rows(jobs.release_snapshot(spark, folder))
    same(got, expected)


def test_released_documents(spark):
    """Deleted models are left out unless they came back, and every file holds its document."""
    h = History()
    ids = [f"{k:016x}" for k in range(4)]
    for model_id in ids[:3]:
        h.save(model_id, "2025-01-01T10:00:00Z", triple(EX + "s", EX + "p", '"x"') * 2 + triple(EX + "a", EX + "p", f"<{EX}b>"))
    h.save(ids[3], "2025-01-01T10:00:00Z", "")
    deletion = lambda k, time: f"@{k:040x}|{time}\n:100644 000000 {'1' * 40} {'0' * 40} D\tmodels/{ids[k]}.ttl"
    h.records += [deletion(0, "2025-02-01T10:00:00Z"), deletion(1, "2025-02-01T10:00:00Z"), deletion(2, "2027-02-01T10:00:00Z")]
    h.save(ids[1], "2025-03-01T10:00:00Z", triple(EX + "s", EX + "p", '"y"'))
    built = h.build(spark)
    when = RELEASE.replace(tzinfo=dt.timezone.utc)
    standing = jobs.publishing.released(jobs.collection.standing_at(built.versions, when), built.changes, when)
    root = jobs.work_path(spark, "release")
    documents = jobs.publishing.canonical_documents(standing, built.triples_of(standing))
    for _ in range(2):
        got = {r.model_id: r.content for r in jobs.sinks.write_snapshot(documents, root).collect()}
    assert got == {ids[1]: f'<{EX}s> <{EX}p> "y" .\n', ids[2]: f'<{EX}a> <{EX}p> <{EX}b> .\n<{EX}s> <{EX}p> "x" .\n', ids[3]: ""}
    files = Path(root.removeprefix("file:")).glob("documents/model_id=*/*.txt")
    assert {f.parent.name.removeprefix("model_id="): f.read_text() for f in files} == got | {ids[3]: "\n"}


def test_document_files_are_loaded_once(spark, tmp_path):
    store, root = tmp_path / "store", jobs.work_path(spark, "documents")

    def put(oid, content):
        path = store / oid[:2] / f"{oid}.ttl"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    texts = [b"", b"\xff\x00", *(b"<x> %d" % k for k in range(5))]
    for text in texts[:4]:
        put(git_oid(text), text)
    (store / "notes.ttl").write_text("not a document")
    rows = lambda df: sorted((r.blob_oid, bytes(r.content), r.n_bytes, r.oid_ok, r.delivery) for r in df.collect())
    expected = [(git_oid(t), t, len(t), True, 1) for t in texts[:4]]
    assert rows(load_new_documents(spark, str(store), root, 1)) == sorted(expected)
    assert rows(load_new_documents(spark, str(store), root, 2)) == sorted(expected)
    for text in texts[4:]:
        put(git_oid(text), text)
    put("f" * 40, b"other bytes than its name says")
    expected += [(git_oid(t), t, len(t), True, 3) for t in texts[4:]] + [("f" * 40, b"other bytes than its name says", 30, False, 3)]
    for _ in range(2):  # a repeated load finds its own delivery and replaces it
        assert rows(load_new_documents(spark, str(store), root, 3)) == sorted(expected)
