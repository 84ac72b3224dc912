"""How stored copies of a document are told apart.  All input is made up."""

from __future__ import annotations

from editscope.sources import blobs as blob_src


def test_contents_are_not_sorted_to_drop_copies(spark, tmp_path):
    rows = [(f"{n:040x}", bytearray(b"%d" % n)) for n in range(20)]
    stored = spark.createDataFrame(rows + rows[:7] + rows[:3], blob_src.BLOB_SCHEMA).repartition(3)
    stored.write.parquet(str(tmp_path / "blobs"))
    wanted = spark.createDataFrame([(oid,) for oid, _ in rows[:10] * 2], "blob_oid string")
    documents = blob_src.documents_for(blob_src.read_blobs(spark, str(tmp_path / "blobs"), placed=True), wanted)
    assert sorted(map(tuple, documents.collect())) == rows[:10]
    plan = documents._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "first(content" not in plan
