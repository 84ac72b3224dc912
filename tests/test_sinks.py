"""Sources and sinks by round trip: what is written reads back as the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from editscope.plans import jobs
from editscope.sources import catalog as catalog_src
from editscope.sources import sinks


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_raw_dataset_round_trip(spark, data_root):
    h = jobs.load_history(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(_scratch(), "raw")
    n = sinks.write_raw(h.raw, path, rows_per_file=20_000)
    back = sinks.read_raw(spark, path)
    assert n == back.count() == h.raw.count()
    assert _rows(back) == _rows(h.raw)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert len(files) >= n // 20_000


def test_report_csv_round_trip(spark):
    ts = dt.datetime(2025, 3, 1, 12, 30, 5)
    # Made-up titles that stress CSV quoting.
    titles = ['plain', 'with, comma', 'with "quotes"', 'line\nbreak', '  edge spaces  ', '', 'ünïcødé', '\\N', '\\\\N', '\\']
    rows = [(f"m{i}", t, "blitz", None if i % 2 else "Homo sapiens", None if i == 3 else i, i + 1, 1, 0, 1, 1.5 * i,
             6.5, 10, 4, 2, 2, ts, ts) for i, t in enumerate(titles)]
    report = spark.createDataFrame(rows, sinks.REPORT_SCHEMA)
    versions = spark.createDataFrame([("m0", ts, 1, 0, 1)], sinks.REPORT_VERSIONS_SCHEMA)
    models, vers = sinks.publish_report(report, versions, _scratch())
    assert _rows(models) == _rows(report)
    assert _rows(vers) == _rows(versions)


def test_catalog_copy_is_reused_until_refresh(spark):
    tmp = _scratch()
    src = os.path.join(tmp, "entries")
    entry = {"id": "model:00000000000000aa", "title": " padded ", "status": "production", "taxon_label": "x",
             "number_of_activities": 2, "length_of_longest_causal_association_path": 1,
             "number_of_strongly_connected_components": 1, "date_modified": "2025-01-01"}
    spark.createDataFrame([(json.dumps(entry),), ("not json",), (json.dumps({"title": "no id"}),)],
                          "entry string").write.parquet(src)
    copy = os.path.join(tmp, "copy")
    first = catalog_src.load_catalog(spark, src, copy)
    assert [r.title for r in first.collect()] == [" padded "]
    assert spark.read.parquet(copy + "_rejects").count() == 2
    entry["title"] = "changed"
    spark.createDataFrame([(json.dumps(entry),)], "entry string").write.mode("overwrite").parquet(src)
    assert [r.title for r in catalog_src.load_catalog(spark, src, copy).collect()] == [" padded "]
    assert [r.title for r in catalog_src.load_catalog(spark, src, copy, refresh=True).collect()] == ["changed"]


def test_catalog_keeps_latest_entry(spark):
    a = {"id": "model:00000000000000aa", "title": "old", "date_modified": "2024-01-01"}
    b = {"id": "00000000000000aa", "title": "new", "date_modified": "2025-01-01"}
    df = spark.createDataFrame([(json.dumps(a),), (json.dumps(b),), (json.dumps(a),)], "entry string")
    got = catalog_src.parse_catalog(df).collect()
    assert [(r.model_id, r.title) for r in got] == [("00000000000000aa", "new")]


def test_build_store_counts_reconcile(spark, data_root):
    for folder in ("sf0.001", "odd"):
        h = jobs.load_history(spark, os.path.join(data_root, folder))
        root = os.path.join(_scratch(), "store")
        c = sinks.build_store(h, root).collect()[0]
        assert c.n_saves == c.n_unavailable + c.n_rejected + c.n_versions
        store = sinks.open_store(spark, root, view_prefix="store_")
        assert store["raw"].count() == c.n_raw_triples
        assert _rows(store["versions"]) == _rows(h.version_metrics())
        assert _rows(store["models"]) == _rows(h.model_rollup())
        assert spark.sql("select count(*) from store_triples").collect()[0][0] == h.triples.count()
        assert store["raw"].agg(F.min("version_id")).collect()[0][0] == 0


def test_reports_from_the_store_match_the_build(spark, data_root):
    from editscope.operators import report
    from editscope.plans.history import StoredHistory

    d = os.path.join(data_root, "sf0.001")
    h = jobs.load_history(spark, d)
    root = os.path.join(_scratch(), "store")
    sinks.build_store(h, root)
    stored = StoredHistory(spark, root, catalog=h.catalog)
    assert _rows(stored.curation_metrics) == _rows(h.curation_metrics)
    assert _rows(stored.model_rollup()) == _rows(h.model_rollup())
    assert _rows(report.cohort_summary(stored.curation_metrics)) == _rows(report.cohort_summary(h.curation_metrics))
