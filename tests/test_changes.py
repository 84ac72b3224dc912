"""What a comparison of versions brings together.  All input is made up."""

from __future__ import annotations

from unittest import mock

from pyspark.sql import Window
from pyspark.sql import functions as F

from editscope.operators import approx, diff, lifespans, skolem
from editscope.plans import deliveries
from editscope.sources import turtle
from tests.builders import DC, EX, OWL, History, annotated, triple

M1, M2 = "00000000000000a1", "00000000000000b2"


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_kept_statements_give_the_same_tables(spark):
    note = annotated("n", (EX + "s", EX + "p", EX + "o1"), contributor="Ann")
    scattered = f"_:x a <{OWL}Axiom> ; <{OWL}annotatedSource> <{EX}s> .\n_:x <{DC}date> \"2025\" .\n"
    one = triple(EX + "s", EX + "p", f"<{EX}o1>")
    h = History()
    for model in (M1, M2):
        for day, document in enumerate((one + one + note, "# nothing\n", scattered, one + one + note, "@prefix is refused"), 1):
            h.save(model, f"2025-02-0{day}T10:00:00Z", document)
    plain, kept = h.build(spark), h.build(spark)
    kept.keep_statements()
    for name in ("raw", "triples", "document_triples"):
        before, now = getattr(plain, name), getattr(kept, name)
        assert now.columns == before.columns
        assert sorted(map(repr, now.collect())) == sorted(map(repr, before.collect())), name
        # Documents are not cut into terms again.
        assert "regexp_extract_all" in _plan(before) and "regexp_extract_all" not in _plan(now)


def test_documents_reach_their_bucket_before_they_are_cut(spark):
    note = annotated("n", (EX + "s", EX + "p", EX + "o1"), contributor="Ann")
    scattered = f"_:x a <{OWL}Axiom> ; <{OWL}annotatedSource> <{EX}s> .\n_:x <{DC}date> \"2025\" .\n"
    one = triple(EX + "s", EX + "p", f"<{EX}o1>")
    h = History()
    for model in (M1, M2):
        for day, document in enumerate((one + one + note, "# nothing\n", scattered, one + one + note, "@prefix is refused"), 1):
            h.save(model, f"2025-02-0{day}T10:00:00Z", document)
    b = h.build(spark)
    found = b.triples_by_bucket(b.versions.selectExpr("version_id", "blob_oid", "if(model_id = '00000000000000a1', 3, 5) as bucket"))
    expected = b.triples.join(b.versions, "version_id").selectExpr("if(model_id = '00000000000000a1', 3, 5) as bucket", *b.triples.columns)
    assert found.columns == expected.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
    whole = _plan(found).split("Window")[0]
    assert whole.index("regexp_extract_all") < whole.index("RebalancePartitions")


def test_hashes_of_a_document(spark):
    rows = [("a", "s", "p", "o"), ("a", "s", "p", "o"), ("a", "s", "p", "o2"), ("b", "s", "p", "o")]
    found = {r[0]: r[1:] for r in diff.triple_sets(spark.createDataFrame(rows, ["blob_oid", *diff.TRIPLE])).collect()}
    assert found["a"][0] == 3 and len(found["a"][1]) == 2
    assert found["b"][0] == 1 and set(found["b"][1]) < set(found["a"][1])


def test_even_lists_are_cut_by_position(spark):
    cases = [  # the statement after its subject, whether it is even, and its predicates and objects
        ("<p> <a> ; <q> <b> .", True, "pa qb"), ('<p> <a> ; <q> <b> ; <r> <d> .', True, "pa qb rd"), ("<p> <a> , <b> .", False, "pa pb"),
        ("<p> <a> ; <q> <b> ; .", False, "pa qb"), ("<p> <a> ; ; ; ; <q> <b> .", False, "pa qb"), ("<p> <a> ; <q> <b> , <c> ; <r> <d> .", False, "pa qb qc rd"),
        ("<p> <a> , <b> , <c> , <d> .", False, "pa pb pc pd")]
    for body, even, pairs in cases:
        parsed = turtle.parse_documents(spark.createDataFrame([("d", f"<s> {body}")], "blob_oid string, content string"))
        toks = F.regexp_extract_all(F.lit(f"<s> {body}"), F.lit(turtle.TOKEN), 1)
        assert parsed.select(turtle._is_even(toks)).first()[0] == even, body
        assert [r.subj + r.pred + r.obj for r in turtle.statement_rows(parsed).collect()] == ["s" + pair for pair in pairs.split()], body


def test_node_ids_are_made_once_per_statement(spark):
    kind = f"blob_oid string, triples array<{turtle.STATEMENT_TYPE}>"
    rows = skolem.skolemized_triples(spark.createDataFrame([], kind), spark.createDataFrame([], f"blob_oid string, {turtle.STATEMENT_TYPE[7:-1]}"))
    of_statements = _plan(rows).split("Window")[0]
    assert of_statements.index("inline") < of_statements.index("md5")


def test_steps_are_the_changes(spark):
    one, two, three = (triple(EX + "s", EX + "p", f"<{EX}o{n}>") for n in range(3))
    note = annotated("n", (EX + "s", EX + "p", EX + "o1"), contributor="Ann")
    scattered = f"_:x a <{OWL}Axiom> .\n_:x <{DC}date> \"2025\" .\n"
    h = History()
    for model in (M1, M2):
        for day, document in enumerate((one + one + two, one + two + note, "# nothing\n", one + note + scattered, one + note + scattered, three + three + one), 1):
            h.save(model, f"2025-02-0{day}T10:00:00Z", document)
    b = h.build(spark)
    names = ["model_id", "ord", *diff.TRIPLE, "obj_is_literal", "prev_version_id"]
    every = diff.triple_steps(b.history).where("(copies > 0) != (prev_copies > 0)")
    here = every.join(b.versions.select("model_id", "ord"), ["model_id", "ord"], "left_semi")
    removed = lambda df: df.selectExpr(*names[:-1], "if(copies = 0, prev_version_id, null) as prev_version_id", "copies > 0 as added")
    found = sorted(map(repr, removed(b.steps).collect()))
    assert found == sorted(map(repr, removed(here).collect()))
    assert b.steps.where("copies > 0 and prev_copies > 0").isEmpty()


def _many_saves() -> History:
    h = History()
    for day in range(1, 29):
        h.save(M1 if day % 2 else M2, f"2025-02-{day:02}T10:00:00Z", "".join(triple(EX + f"s{n * day}", EX + "p", f"<{EX}o{n}>") for n in range(40)))
    return h


def test_tasks_get_documents_of_bounded_size(spark):
    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        b = _many_saves().build(spark)
        # More parts than the session's number of partitions, as these would grow with the store.
        assert b.parsed.rdd.getNumPartitions() > 2
        assert b.parsed.count() == 28
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_changed_triples_are_gathered_from_documents_of_bounded_size(spark):
    assert "RebalancePartitions" in _plan(_many_saves().build(spark).steps)


def test_added_triples_are_all_that_a_model_ever_held(spark):
    b = _many_saves().build(spark)
    added = b.changed_keys.select("model_id", F.explode("added").alias("key"))
    every = {(r.model_id, r.key) for r in b.history.select("model_id", F.xxhash64(*diff.TRIPLE).alias("key")).collect()}
    assert {tuple(r) for r in added.collect()} == every
    found = {r.model_id: r.approx_distinct for r in approx.distinct_triples(added, b.versions).collect()}
    assert found == {r.model_id: r.approx_distinct for r in approx.distinct_triples(b.history, b.versions).collect()}


def test_changed_triples_meet_once(spark):
    steps = _many_saves().build(spark).steps
    plan = _plan(steps)
    # Only rows of changed triples are dealt out after their documents were cut.
    assert "RebalancePartitions" in plan[:plan.index("explode")] and "RebalancePartitions" not in plan[plan.index("explode"):]
    together = Window.partitionBy("model_id", *diff.TRIPLE).orderBy("ord")
    ranked = steps.withColumn("n", F.row_number().over(together))
    executed = lambda df: df._jdf.queryExecution().executedPlan().toString()
    # All steps of a triple are in one task already, in order.
    assert executed(ranked).count("Exchange") == executed(steps).count("Exchange")
    assert executed(ranked).count("Sort ") == executed(steps).count("Sort ")


def test_buckets_are_written_without_sorting(spark, tmp_path):
    rows = spark.range(2000).selectExpr("id", "cast(id % 7 as int) as bucket").coalesce(1)
    spark.sql(f"create table bucketed_rows (id bigint, bucket int) using parquet partitioned by (bucket) location '{tmp_path}/table'")
    try:
        rows.createOrReplaceTempView("rows_to_write")
        plan = lambda: spark.sql("explain insert into bucketed_rows select * from rows_to_write").first()[0]
        with deliveries.written_unsorted(spark):
            assert "Sort" not in plan()
        assert "Sort" in plan()  # other writes are as they were
    finally:
        spark.sql("drop table bucketed_rows")
    with mock.patch.object(deliveries, "written_unsorted", wraps=deliveries.written_unsorted) as used:
        deliveries._write(rows, f"{tmp_path}/written", together=True)
    assert used.called
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/written").collect())) == [(n, n % 7) for n in range(2000)]
    assert all(len(list(tmp_path.glob(f"written/bucket={b}/*.parquet"))) == 1 for b in range(7))


def test_lifespans_bring_each_triple_together_once(spark):
    b = _many_saves().build(spark)
    steps, plain = b.steps, diff.triple_steps(b.history)
    executed = lambda df: df._jdf.queryExecution().executedPlan().toString()
    found = lifespans.triple_lifespans(steps, b.versions)
    assert executed(found).count("Exchange") == executed(steps).count("Exchange")
    # Steps without times get them from the versions.
    assert sorted(map(repr, found.collect())) == sorted(map(repr, lifespans.triple_lifespans(plain, b.versions).collect()))
