"""The rules of the edit-history model on small inputs built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from editscope.functions.expressions import round_tenths, round_tenths_scaled
from editscope.operators import diff, effort, report, timeline
from editscope.sources import turtle
from editscope.sources.commit_log import parse_commits
from tests.builders import BASE, DC, EX, OWL, STATE, TITLE, XSD_STRING, History, annotated, record, sha_of, triple

M1 = "0123456789abcdef"
M2 = "fedcba9876543210"

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
KINASE, RECEPTOR, BINDING = (f"{BASE}{M1}/{name}" for name in ("kinase", "receptor", "binding"))
ACTS_ON = EX + "vocab/acts_on"
HEAD = "# exported model\n" + triple(BASE + M1, STATE, '"development"') + triple(KINASE, RDF_TYPE, f"<{EX}Protein>")


def metrics_by_ord(h, compat=False):
    rows = h.version_metrics(compat=compat).orderBy("model_id", "ord").collect()
    return [(r.ord, r.n_triples, r.triples_added, r.triples_removed) for r in rows]


def test_statements_of_a_document(spark):
    doc = HEAD + triple(KINASE, ACTS_ON, f"<{RECEPTOR}>") + annotated("n81", (KINASE, ACTS_ON, RECEPTOR), contributor="Ann")
    df = spark.createDataFrame([("x", bytearray(doc.encode()))], "blob_oid string, content binary")
    rows = {tuple(r)[1:] for r in turtle.statement_rows(turtle.parse_documents(df)).collect()}
    assert rows == {
        (BASE + M1, False, STATE, '"development"', True),
        (KINASE, False, RDF_TYPE, EX + "Protein", False),
        (KINASE, False, ACTS_ON, RECEPTOR, False),
        ("n81", True, RDF_TYPE, OWL + "Axiom", False),
        ("n81", True, OWL + "annotatedSource", KINASE, False),
        ("n81", True, OWL + "annotatedProperty", ACTS_ON, False),
        ("n81", True, OWL + "annotatedTarget", RECEPTOR, False),
        ("n81", True, DC + "contributor", '"Ann"', True),
    }


def test_annotations_follow_their_relation(spark):
    """Relabelling changes nothing, another contributor one triple each way, a moved relation its whole annotation."""
    first = triple(KINASE, ACTS_ON, f"<{RECEPTOR}>")
    h = History()
    h.save(M1, "2025-03-01T08:00:00+01:00", HEAD + first + annotated("n1", (KINASE, ACTS_ON, RECEPTOR), contributor="Ann"))
    h.save(M1, "2025-03-01T09:00:00+01:00", HEAD + first + annotated("q9", (KINASE, ACTS_ON, RECEPTOR), contributor="Ann"))
    h.save(M1, "2025-03-01T10:00:00+01:00", HEAD + first + annotated("n1", (KINASE, ACTS_ON, RECEPTOR), contributor="Bob"))
    h.save(M1, "2025-03-01T11:00:00+01:00", HEAD + triple(KINASE, ACTS_ON, f"<{BINDING}>")
           + annotated("n1", (KINASE, ACTS_ON, BINDING), contributor="Bob"))
    assert metrics_by_ord(h.build(spark)) == [(1, 8, 8, 0), (2, 8, 0, 0), (3, 8, 1, 1), (4, 8, 6, 6)]


def test_sessions_at_both_gaps(spark):
    minutes = (0, 30, 61, 121, 200)
    saves = spark.createDataFrame([("m", dt.datetime(2025, 5, 6, 7) + dt.timedelta(minutes=m), k + 1) for k, m in enumerate(minutes)],
                                  "model_id string, commit_time timestamp, ord bigint")
    r = effort.session_effort(saves).collect()[0]
    assert (r.sessions_30m, r.active_min_30m, r.adj_min_30m) == (4, 30.0, 50.0)
    assert (r.sessions_60m, r.active_min_60m, r.adj_min_60m) == (2, 121.0, 131.0)
    rows = sorted((r.gap_min, r.session_no, r.n_saves, (r.end - r.start).seconds // 60) for r in effort.sessionize(saves).collect())
    assert rows == [(30, 1, 2, 30), (30, 2, 1, 0), (30, 3, 1, 0), (30, 4, 1, 0), (60, 1, 4, 121), (60, 2, 1, 0)]


def test_campaigns(spark):
    times = [dt.datetime(2025, 1, 1, 9), dt.datetime(2025, 1, 1, 15), dt.datetime(2025, 1, 3, 10),
             dt.datetime(2025, 2, 1, 10)]
    saves = spark.createDataFrame([("m", t, i + 1) for i, t in enumerate(times)],
                                  "model_id string, commit_time timestamp, ord bigint")
    r = effort.campaign_count(effort.active_dates(saves)).collect()[0]
    assert (r.campaigns_1d, r.campaigns_7d, r.campaigns_30d) == (3, 2, 1)


def test_pattern_limits(spark):
    """The first rule that fits decides: one save, one session, then few saves in each of four or more campaigns."""
    cases = {(1, 2, 9): "stub", (2, 1, 5): "blitz", (14, 2, 5): "slow_burn", (15, 2, 5): "revisit_burst", (4, 4, 3): "revisit_burst"}
    df = spark.createDataFrame([(str(k), *case) for k, case in enumerate(cases)],
                               "model_id string, n_saves bigint, sessions_60m bigint, campaigns_7d bigint")
    got = {(r.n_saves, r.sessions_60m, r.campaigns_7d): r.p for r in df.select("*", report.pattern_expr().alias("p")).collect()}
    assert got == cases


def test_duplicate_triples(spark):
    a = triple(EX + "a", EX + "p", f"<{EX}o>")
    b = triple(EX + "b", EX + "p", f"<{EX}o>")
    h = History()
    h.save(M1, "2025-01-01T10:00:00Z", a + a + b)
    h.save(M1, "2025-01-02T10:00:00Z", a + a + b + "# changed\n")
    bld = h.build(spark)
    assert metrics_by_ord(bld) == [(1, 2, 2, 0), (2, 2, 0, 0)]
    assert metrics_by_ord(bld, compat=True) == [(1, 3, 2, 0), (2, 3, 0, 1)]


def test_doubled_version_count(spark):
    doc = triple(BASE + M1, TITLE, '"T"') + triple(BASE + M1, STATE, '"production"')
    h = History()
    for day in (1, 2, 3):
        h.save(M1, f"2025-01-0{day}T10:00:00Z", doc + f"# v{day}\n")
    bld = h.build(spark)
    assert bld.model_rollup().collect()[0].n_versions == 3
    assert bld.model_rollup(compat=True).collect()[0].n_versions == 6


def test_local_time(spark):
    saves = spark.createDataFrame(
        [("m", dt.datetime(2025, 1, 1, 23), 1), ("m", dt.datetime(2025, 1, 2, 1), 2)],
        "model_id string, commit_time timestamp, ord bigint")
    r = effort.activity_rollup(saves).collect()[0]
    assert (r.calendar_span_days, r.n_active_days) == (0, 2)
    la = spark.createDataFrame(
        [("m", "2026-03-04T06:30:00-08:00"), ("m", "2026-04-17T06:55:00-07:00")], "model_id string, t string"
    ).select("model_id", F.to_timestamp("t").alias("commit_time"))
    assert effort.activity_rollup(la, tz="America/Los_Angeles").collect()[0].calendar_span_days == 44
    assert effort.activity_rollup(la).collect()[0].calendar_span_days == 43


def test_rounding_tenths(spark):
    df = spark.createDataFrame([(s,) for s in (3, 9, 15, 21)], "s bigint")
    got = [r[0] for r in df.select(round_tenths(F.col("s") / 60.0)).collect()]
    assert got == [0.1, 0.1, 0.2, 0.3]
    scaled = spark.createDataFrame([(0.15,), (0.25,)], "x double").select(round_tenths_scaled("x")).collect()
    assert [r[0] for r in scaled] == [0.2, 0.2]


def test_rounding_matches_python(spark):
    import random

    rng = random.Random(5)
    vals = [rng.randint(0, 10**7) / 60 for _ in range(3000)] + [k / 60 for k in range(2000)]
    got = spark.createDataFrame([(v,) for v in vals], "x double").select("x", round_tenths("x").alias("r")).collect()
    assert all(r.r == round(r.x, 1) for r in got)


def test_empty_version(spark):
    a = triple(EX + "a", EX + "p", f"<{EX}o>")
    h = History()
    h.save(M1, "2025-01-01T10:00:00Z", a)
    h.save(M1, "2025-01-02T10:00:00Z", "# emptied\n")
    h.save(M1, "2025-01-03T10:00:00Z", a)
    bld = h.build(spark)
    assert metrics_by_ord(bld) == [(1, 1, 1, 0), (2, 0, 0, 1), (3, 1, 1, 0)]
    assert metrics_by_ord(bld, compat=True) == [(1, 1, 1, 0), (2, None, None, None), (3, 1, 1, 0)]


def test_gap_boundary(spark):
    t0 = dt.datetime(2025, 1, 1, 10)
    saves = spark.createDataFrame(
        [("a", t0, 1), ("a", t0 + dt.timedelta(seconds=3600), 2),
         ("b", t0, 1), ("b", t0 + dt.timedelta(seconds=3601), 2)],
        "model_id string, commit_time timestamp, ord bigint")
    got = {r.model_id: r.sessions_60m for r in effort.session_effort(saves).collect()}
    assert got == {"a": 1, "b": 2}


def test_fan_out(spark):
    ids = [f"{k:016x}" for k in range(1, 12)]
    recs = [
        record(sha_of(1), "2025-01-01T00:00:00Z", [("M", f"models/{m}.ttl", "a" * 40) for m in ids[:10]]),
        record(sha_of(2), "2025-01-01T00:00:00Z", [("M", f"models/{m}.ttl", "b" * 40) for m in ids[:11]]),
        record(sha_of(3), "2025-01-01T00:00:00Z", [("M", f"models/{m}.ttl", "c" * 40) for m in ids[:10]]
               + [("D", f"models/{m}.ttl", "0" * 40) for m in ids[:5]]),
        record(sha_of(4), "2025-01-01T00:00:00Z", [("M", f"models/{ids[0]}.ttl", "d" * 40)]
               + [("A", f"models/other{k}.owl", "e" * 40) for k in range(10)]),
    ]
    commits = parse_commits(spark.createDataFrame([(r,) for r in recs], "record string"))
    saves = timeline.select_saves(commits.where("valid"))
    got = {r.sha: r.n for r in saves.groupBy("sha").agg(F.count("*").alias("n")).collect()}
    assert got.get(sha_of(1), 0) == 10 and got.get(sha_of(2), 0) == 0
    assert got.get(sha_of(3), 0) == 10 and got.get(sha_of(4), 0) == 0


def test_diffs_between_retained_versions(spark):
    a = triple(EX + "a", EX + "p", f"<{EX}o>")
    b = triple(EX + "b", EX + "p", f"<{EX}o>")
    h = History()
    h.save(M1, "2025-01-01T10:00:00Z", a + b)
    h.save(M1, "2025-01-02T10:00:00Z", b)
    h.save(M1, "2025-01-02T12:00:00Z", "<broken", store=True)
    h.save(M1, "2025-01-03T10:00:00Z", a + b)
    h.save(M1, "2025-01-03T11:00:00Z", None, store=False)
    assert metrics_by_ord(h.build(spark)) == [(1, 2, 2, 0), (2, 1, 0, 1), (3, 2, 1, 0)]


def test_tie_order(spark):
    t = dt.datetime(2025, 1, 1, 10)
    v = spark.createDataFrame([(5, "m", t), (4, "m", t)], "version_id bigint, model_id string, commit_time timestamp")
    got = {r.version_id: r.ord for r in timeline.version_ordinal(v).collect()}
    assert got == {4: 1, 5: 2}


def test_keyless_blank_nodes(spark):
    doc = f'_:n1 <{DC}date> "x" .\n_:n2 <{DC}date> "y" .\n'
    h = History()
    h.save(M1, "2025-01-01T10:00:00Z", doc)
    subjects = {r.subject for r in h.build(spark).triples.collect()}
    assert subjects == {"urn:skolem:axiom:7d010443693eec253a121e2aa2ba177c"}


def test_literal_forms(spark):
    doc = (triple(EX + "s", EX + "p", '"x"') + triple(EX + "s", EX + "p", f'"x"{XSD_STRING}')
           + triple(EX + "s", EX + "p", '"x"@en'))
    h = History()
    h.save(M1, "2025-01-01T10:00:00Z", doc)
    assert metrics_by_ord(h.build(spark)) == [(1, 2, 2, 0)]


def test_title_kept_from_first_version(spark):
    h = History()
    h.save(M1, "2025-01-01T10:00:00Z", triple(BASE + M1, TITLE, '"Old \\"one\\""@en')
           + triple(BASE + M1, STATE, '"development"'))
    h.save(M1, "2025-01-02T10:00:00Z", triple(BASE + M1, STATE, '"production"'))
    h.save(M1, "2025-01-03T10:00:00Z", triple(EX + "other", TITLE, '"Not the model"'))
    r = h.build(spark).model_annotations.collect()[0]
    assert r.title == 'Old \\"one\\""@en' and r.state == "production"


def test_membership_is_the_catalog(spark):
    doc = triple(BASE + M1, STATE, '"production"')
    h = History()
    h.save(M1, "2025-01-01T10:00:00Z", doc)
    h.save(M2, "2025-01-01T10:00:00Z", doc)
    h.member(M2)
    h.member("aaaaaaaaaaaaaaaa")
    bld = h.build(spark)
    members = report.cohort_members(bld.curation_metrics).collect()
    assert {r.model_id for r in members} == {M2}
    flags = {r.model_id: r.in_catalog for r in bld.curation_metrics.collect()}
    assert flags == {M1: False, M2: True}


def test_medians(spark):
    rows = [("a", 2, 1.0), ("b", 2, 2.0), ("c", 2, None)]
    df = spark.createDataFrame(rows, "model_id string, n_saves bigint, x double").withColumn("in_catalog", F.lit(True))
    out = {r.cohort: r for r in report.cohort_summary(df, metrics_list=("x",)).collect()}
    assert out["measurable_>=2saves"].x_median == 1.5
    assert out["substantial_>=5"].n_models == 0 and out["substantial_>=5"].x_median is None


def test_histogram_bins(spark):
    df = spark.createDataFrame([("a", 2, 10.0), ("b", 3, 240.0), ("c", 4, 900.0), ("d", 1, 5.0)],
                               "model_id string, n_saves bigint, adj_min_60m double")
    h = report.effort_histogram(df).orderBy("bin").collect()
    assert len(h) == 40
    assert h[0].n == 1 and h[-1].n == 2 and sum(r.n for r in h) == 3
    assert h[0].bin_lo == 10.0 and h[-1].bin_hi == 240.0


def test_histogram_edges_are_exact(spark):
    import random

    rng = random.Random(2)
    vals = [round(rng.uniform(0, 300), 1) for _ in range(500)]
    df = spark.createDataFrame([(str(i), 2, v) for i, v in enumerate(vals)],
                               "model_id string, n_saves bigint, adj_min_60m double")
    h = report.effort_histogram(df).orderBy("bin").collect()
    xs = [min(v, 240.0) for v in vals]
    lo, hi = min(xs), max(xs)
    edges = [lo + (hi - lo) * i / 40 for i in range(41)]
    expected = [sum(1 for x in xs if edges[i] <= x < edges[i + 1] or (i == 39 and x == hi)) for i in range(40)]
    assert [r.n for r in h] == expected


def test_turtle_subset(spark):
    good = f'<{EX}s> <{EX}p> "a; b. c # d \\" e" .\n'
    bad = "@prefix ex: <http://example.org/> .\nex:s ex:p ex:o .\n"
    cut = f'<{EX}s> <{EX}p> <{EX}o> .\n<{EX}s> <{EX}p> "cut'
    df = spark.createDataFrame([("g", bytearray(good.encode())), ("b", bytearray(bad.encode())),
                                ("c", bytearray(cut.encode())), ("u", bytearray(b'<a> <b> "\xff" .'))],
                               "blob_oid string, content binary")
    p = turtle.parse_documents(df)
    acc = {r.blob_oid: r.accepted for r in p.collect()}
    assert acc == {"g": True, "b": False, "c": False, "u": False}
    rows = turtle.statement_rows(p).collect()
    assert [r.obj for r in rows] == ['"a; b. c # d \\" e"']


def test_size_law_and_relabelling(spark):
    import random

    rng = random.Random(9)
    h1, h2 = History(), History()
    for day in range(1, 9):
        stmts = [triple(EX + f"s{rng.randint(0, 5)}", EX + "p", f"<{EX}o{rng.randint(0, 3)}>") for _ in range(6)]
        ax = annotated(f"b{day}", (EX + "s1", EX + "p", EX + "o1"), date="d")
        ax2 = annotated(f"z{day * 7}", (EX + "s1", EX + "p", EX + "o1"), date="d")
        h1.save(M1, f"2025-01-0{day}T10:00:00Z", "".join(stmts) + ax)
        h2.save(M1, f"2025-01-0{day}T10:00:00Z", "".join(stmts) + ax2)
    m1, m2 = metrics_by_ord(h1.build(spark)), metrics_by_ord(h2.build(spark))
    assert m1 == m2
    for (o1, n1, _, _), (o2, n2, a2, r2) in zip(m1, m1[1:]):
        assert n2 == n1 + a2 - r2


def test_wider_gap_never_more_sessions(spark):
    import random

    rng = random.Random(4)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for m in range(5):
        t = t0
        for k in range(30):
            t += dt.timedelta(minutes=rng.choice([1, 20, 45, 59, 60, 61, 300, 3000]))
            rows.append((str(m), t, k + 1))
    saves = spark.createDataFrame(rows, "model_id string, commit_time timestamp, ord bigint")
    sess = effort.sessionize(saves)
    per = {(r.model_id, r.gap_min): r.n for r in sess.groupBy("model_id", "gap_min").agg(
        F.count("*").alias("n")).collect()}
    for m in range(5):
        assert per[(str(m), 60)] <= per[(str(m), 30)]
    agree = effort.effort_from_sessions(sess).orderBy("model_id").collect()
    direct = effort.session_effort(saves).orderBy("model_id").collect()
    assert agree == direct
    assert sum(r.n_saves for r in sess.where("gap_min = 60").collect()) == len(rows)


def test_diff_rows_reconcile(spark):
    import random

    rng = random.Random(1)
    h = History()
    for day in range(1, 7):
        stmts = [triple(EX + f"s{rng.randint(0, 4)}", EX + "p", f"<{EX}o{rng.randint(0, 2)}>") for _ in range(5)]
        h.save(M1, f"2025-02-0{day}T10:00:00Z", "".join(stmts))
    b = h.build(spark)
    d = diff.triple_diff(b.steps, b.versions)
    per = {(r.version_id, r.change): r.n for r in d.groupBy("version_id", "change").agg(F.count("*").alias("n")).collect()}
    for r in b.version_metrics().collect():
        assert per.get((r.version_id, "added"), 0) == r.triples_added
        assert per.get((r.version_id, "removed"), 0) == r.triples_removed


def test_causal_graph_stats(spark):
    from editscope.operators.graph import causal_graph_stats

    rdf_type = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
    node = {k: f"{BASE}{M1}/{k}" for k in "abcde"}
    doc = "".join(triple(node[k], rdf_type, f"<{EX}Class>") for k in "abcde")
    rel = EX + "causes"
    for s, d in [("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "d")]:
        doc += triple(node[s], rel, f"<{node[d]}>")
    doc += triple(node["a"], rel, f"<{EX}outside>") + triple(node["a"], DC + "date", '"x"')
    h = History()
    h.save(M1, "2025-01-01T10:00:00Z", triple(node["a"], rdf_type, f"<{EX}Class>"))
    h.save(M1, "2025-01-02T10:00:00Z", doc)
    b = h.build(spark)
    r = causal_graph_stats(b.history, b.versions).collect()[0]
    assert (r.latest_ord, r.n_individuals, r.n_activities, r.n_edges, r.n_scc, r.longest_path) == (2, 5, 4, 5, 3, 2)


def test_only_causal_relations_lengthen_the_path(spark):
    from editscope.operators.graph import causal_graph_stats

    h = History()
    h.save(M1, "2025-01-01T10:00:00Z", "".join(triple(n, RDF_TYPE, f"<{EX}Class>") for n in (KINASE, RECEPTOR, BINDING))
           + triple(KINASE, EX + "causes", f"<{RECEPTOR}>") + triple(RECEPTOR, EX + "has_output", f"<{BINDING}>"))
    b = h.build(spark)
    paths = [causal_graph_stats(b.history, b.versions, causal=c).first().longest_path for c in (None, [EX + "causes"])]
    assert paths == [2, 1]


def test_running_total_matches_window(spark):
    from pyspark.sql import Window

    from editscope.operators.ranking import running_total

    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 1000).alias("v"),
                                     (F.col("id") % 5 + 1).alias("w"))
    df = df.union(spark.range(0, 4000).select(F.lit(9).cast("long").alias("g"), F.col("id").alias("v"),
                                              F.lit(1).cast("long").alias("w")))
    got = running_total(df, ["v"], "w", ["g"], name="rt").groupBy("g", "v").agg(F.max("rt").alias("rt"))
    w = Window.partitionBy("g").orderBy("v").rangeBetween(Window.unboundedPreceding, 0)
    exp = df.withColumn("rt", F.sum("w").over(w)).groupBy("g", "v").agg(F.max("rt").alias("rt"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))


def test_results_do_not_depend_on_the_session_zone(spark):
    h = History()
    for k, t in enumerate(["2025-03-01T23:30:00Z", "2025-03-02T00:10:00Z", "2025-03-09T06:59:00Z",
                           "2025-03-20T12:00:00+02:00", "2025-04-30T23:59:59-07:00"]):
        h.save(M1, t, triple(EX + "s", EX + "p", f'"{k}"'))
    b = h.build(spark)

    def run():
        m = b.curation_metrics.collect()
        d = effort.active_dates(b.versions).orderBy("day").collect()
        return m, d

    before = run()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.day for r in before[1]] == [r.day for r in after[1]]
    assert [r.asDict() for r in before[0]][0]["n_active_days"] == after[0][0]["n_active_days"] == 5
    keys = ["sessions_30m", "active_min_60m", "calendar_span_days", "campaigns_1d", "n_active_days"]
    assert [before[0][0][k] for k in keys] == [after[0][0][k] for k in keys]


def test_state_transitions(spark):
    from editscope.operators.annotations import state_transitions

    h = History()
    for day, st in enumerate(["development", "development", "production", None, "production", "development"], 1):
        doc = triple(BASE + M1, STATE, f'"{st}"') if st else triple(BASE + M1, TITLE, '"t"')
        h.save(M1, f"2025-01-0{day}T10:00:00Z", doc)
    b = h.build(spark)
    got = [(r.ord, r.from_state, r.to_state) for r in state_transitions(b.own_annotations, b.versions)
           .orderBy("ord").collect()]
    assert got == [(1, None, "development"), (3, "development", "production"), (6, "production", "development")]


def test_explorer_search_and_page(spark):
    cols = ("model_id string, title string, taxon string, pattern string, n_activities bigint, n_saves bigint, "
            "active_min_60m double, total_churn bigint, calendar_span_days bigint")
    rows = [(f"m{i:02d}", t, None, p, 1, s, 1.0, c, 0) for i, (t, p, s, c) in enumerate([
        ("Ωmega Kinase", "blitz", 3, 50), ("kinase cascade", "slow_burn", 5, 50), ("", "blitz", 9, 99),
        ("ÉCLAIR kinase", "revisit_burst", 1, 70), ("other", "blitz", 2, 10)])]
    df = spark.createDataFrame(rows, cols)
    hits = {r.model_id for r in report.explorer_filter(df, search="KINASE").collect()}
    assert hits == {"m00", "m01"}
    assert {r.model_id for r in report.explorer_filter(df, search="ωmega").collect()} == {"m00"}
    assert {r.model_id for r in report.explorer_filter(df, search="").collect()} == {"m00", "m01", "m04"}
    assert {r.model_id for r in report.explorer_filter(df, pattern="blitz").collect()} == {"m00", "m02", "m04"}
    page = report.explorer_page(report.explorer_filter(df), page=1, page_size=2).orderBy("row_no").collect()
    assert [(r.row_no, r.model_id) for r in page] == [(1, "m02"), (2, "m00")]
    page2 = report.explorer_page(report.explorer_filter(df), page=2, page_size=2).orderBy("row_no").collect()
    assert [(r.row_no, r.model_id) for r in page2] == [(3, "m01"), (4, "m04")]


def test_long_statement(spark):
    """A statement with tens of thousands of objects is cut in one pass."""
    objects = [f"<{EX}o{k}>" for k in range(30000)]
    doc = f"<{EX}s> <{EX}p> {', '.join(objects[:20000])} ;; <{EX}q> {', '.join(objects[20000:])}, \";\" ; .\n"
    df = spark.createDataFrame([("x", bytearray(doc.encode()))], "blob_oid string, content binary")
    rows = [(r.pred[-1], r.obj) for r in turtle.statement_rows(turtle.parse_documents(df)).collect()]
    assert rows == [("p" if k < 20000 else "q", o[1:-1]) for k, o in enumerate(objects)] + [("q", '";"')]


def test_busy_model(spark):
    """Triple "always" is in all 3,000 versions, "odd" in every second one."""
    n = 3000
    saves = spark.range(1, n + 1).select(F.lit(M1).alias("model_id"), F.col("id").alias("ord"), F.col("id").alias("version_id"))
    history = saves.select("*", F.explode(F.when(F.col("ord") % 2 == 1, F.array(F.lit("always"), F.lit("odd"))).otherwise(
        F.array(F.lit("always")))).alias("subject"), F.lit("p").alias("predicate"), F.lit("o").alias("object"), F.lit(False).alias("obj_is_literal"))
    steps = diff.triple_steps(history, fingerprint=True)
    rows = diff.version_metrics(saves, diff.version_counts(steps)).orderBy("ord").collect()
    assert [tuple(r)[3:] for r in rows] == [(2, 2, 0)] + [(1, 0, 1), (2, 1, 0)] * (n // 2 - 1) + [(1, 0, 1)]
    assert diff.successor_rows(diff.triple_steps(history), saves).count() == n // 2
    held = diff.triple_presence(history).where("subject = 'odd'").orderBy("ord").collect()
    assert [(r.prev_ord, r.next_ord) for r in held[:2]] == [(None, 3), (1, 5)]


def test_contributor_effort(spark):
    relation = (KINASE, ACTS_ON, RECEPTOR)
    h = History()
    h.save(M1, "2025-03-01T08:00:00Z", HEAD + annotated("a", relation, contributor="Ann"))
    h.save(M2, "2025-03-01T08:30:00Z", annotated("a", (KINASE, ACTS_ON, BINDING), contributor="Ann"))
    h.save(M1, "2025-03-01T09:00:00Z", HEAD + annotated("a", relation, contributor="Ann") + triple(KINASE, ACTS_ON, f"<{RECEPTOR}>"))
    h.save(M1, "2025-03-01T12:00:00Z", annotated("a", relation, contributor="Bob") + triple(BASE + M1, DC + "contributor", '"Eve"'))
    b = h.build(spark)
    got = sorted(map(tuple, effort.contributor_effort(b.steps, b.history).collect()))
    assert got == [("Ann", 2, 2, 1, 30.0, 35.0), ("Bob", 1, 1, 1, 0.0, 5.0)]
