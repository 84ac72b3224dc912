"""Writers for the store, the raw statement dataset, exports and report files.

Every writer replaces what is at its target path, and every reader it pairs with
uses a fixed schema, so a round trip returns the same rows and types.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RAW_SCHEMA = ("version_id bigint, subj string, subj_is_bnode boolean, pred string, obj string, "
              "obj_is_literal boolean")
REPORT_SCHEMA = (
    "model_id string, title string, pattern string, taxon string, n_activities bigint, n_saves bigint, "
    "n_active_days bigint, calendar_span_days bigint, sessions_60m bigint, active_min_60m double, "
    "adj_min_60m double, max_triples bigint, total_churn bigint, total_added bigint, total_removed bigint, "
    "first timestamp, last timestamp"
)
REPORT_VERSIONS_SCHEMA = ("model_id string, commit_time timestamp, triples_added bigint, triples_removed bigint, "
                          "n_triples bigint")
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# NULL is written as \N so that an empty string reads back as an empty string.
_NULL = "\\N"
ROWS_PER_FILE = 1_000_000


def write_counted(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, sort_by: str | None = None) -> int:
    """Overwrite ``path`` with ``df`` as Parquet parts of at most ``rows_per_file`` rows; return the row count.

    The count is observed during the write, so the data is produced once.
    """
    obs = Observation("written")
    out = df.sortWithinPartitions(sort_by) if sort_by else df
    out.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").option(
        "maxRecordsPerFile", rows_per_file).parquet(path)
    return int(obs.get["n"])


def write_raw(raw: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Replace the raw statement dataset; files are sorted by version so row groups can be skipped.

    Rows are first brought together by version, which merges small parts.
    """
    return write_counted(raw.repartition("version_id"), path, rows_per_file, sort_by="version_id")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def write_tables(history, root: str) -> DataFrame:
    """Write the versions, triples and models tables under ``root``; return the versions read back."""
    history.keep_statements()
    versions = history.write_versions(os.path.join(root, "versions"))
    write_counted(history.triples, os.path.join(root, "triples"), sort_by="version_id")
    history.model_rollup().write.mode("overwrite").parquet(os.path.join(root, "models"))
    return versions


def build_store(history, root: str) -> DataFrame:
    """Write the raw statements and the versions, triples and models tables under ``root``.

    Documents that cannot be parsed go to the table ``rejected_documents``.  Returns one row of
    ingest counts.  The written tables replace any earlier store at the same place.
    """
    versions = write_tables(history, root)
    spark = versions.sparkSession
    # The statements of a version already lie together.
    n_raw = write_counted(history.raw, os.path.join(root, "raw"), sort_by="version_id")
    history.rejected_documents.write.mode("overwrite").parquet(os.path.join(root, "rejected_documents"))
    k = F.lit(1).alias("k")
    n_saves = history.saves.agg(k, F.count(F.lit(1)).alias("n_saves"))
    from editscope.operators.timeline import missing_blobs
    n_unavail = missing_blobs(history.saves, history.blobs).agg(k, F.count(F.lit(1)).alias("n_unavailable"))
    n_rej = spark.read.parquet(os.path.join(root, "rejected_documents")).agg(k, F.coalesce(F.sum("n_saves"), F.lit(0)).alias("n_rejected"))
    n_ver = versions.agg(k, F.count(F.lit(1)).alias("n_versions"), F.count_distinct("model_id").alias("n_models"))
    # Single-row aggregates joined on a constant key.
    one = n_saves.join(n_unavail, "k").join(n_rej, "k").join(n_ver, "k").withColumn("n_raw_triples", F.lit(n_raw))
    return one.select(*[F.col(c).cast("bigint").alias(c) for c in
                        ("n_saves", "n_unavailable", "n_rejected", "n_versions", "n_models", "n_raw_triples")])


def open_store(spark: SparkSession, root: str, names: Sequence[str] = ("raw", "versions", "triples", "models"),
               view_prefix: str | None = None) -> dict[str, DataFrame]:
    """The persisted tables; with ``view_prefix``, also registered as temporary views of prefixed names."""
    tables = {name: spark.read.parquet(os.path.join(root, name)) for name in names}
    if view_prefix is not None:
        for name, table in tables.items():
            table.createOrReplaceTempView(view_prefix + name)
    return tables


def export_metrics(history, root: str) -> DataFrame:
    """Write the versions table and, from it, the per-model metrics as Parquet; return the metrics read back."""
    versions = history.write_versions(os.path.join(root, "versions"))
    history.curation_metrics.write.mode("overwrite").parquet(os.path.join(root, "curation_metrics"))
    return versions.sparkSession.read.parquet(os.path.join(root, "curation_metrics"))


def write_snapshot(documents: DataFrame, root: str) -> DataFrame:
    """Replace the snapshot under ``root``: the table ``index`` and a file per model in ``documents``; return the table.

    ``documents`` has ``model_id`` and ``content``.  The text writer ends each file with a line feed, which is the
    content's own last one; the file of an empty document holds nothing else.
    """
    index = os.path.join(root, "index")
    documents.write.mode("overwrite").parquet(index)
    written = documents.sparkSession.read.parquet(index)
    written.select("model_id", F.regexp_replace("content", r"\n\z", "").alias("value")) \
        .write.partitionBy("model_id").mode("overwrite").text(os.path.join(root, "documents"))
    return written


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns({name: change(F.col(name)) for name, kind in df.dtypes if kind == "string"})


def _csv_write(df: DataFrame, path: str) -> None:
    # Text that begins with a backslash gets one more, so none can look like a NULL.
    (_texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)).write.mode("overwrite").option("header", True).option("compression", "gzip")
     .option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", _NULL).option("emptyValue", "").option("timestampFormat", _TS_FORMAT).csv(path))


def _csv_read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    raw = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("nullValue", _NULL).option("emptyValue", "").option("timestampFormat", _TS_FORMAT)
           .option("mode", "FAILFAST").csv(path))
    return _texts(raw, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(c))


def publish_report(report: DataFrame, report_versions: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the report tables as gzip CSV with a header, and read both back with a fixed schema."""
    spark = report.sparkSession
    _csv_write(report, os.path.join(root, "report_models"))
    _csv_write(report_versions, os.path.join(root, "report_versions"))
    return (_csv_read(spark, os.path.join(root, "report_models"), REPORT_SCHEMA),
            _csv_read(spark, os.path.join(root, "report_versions"), REPORT_VERSIONS_SCHEMA))


def write_manifest(missing: DataFrame, path: str) -> None:
    """Write the list of objects still to fetch (rerun after fetching: only what is absent remains)."""
    missing.write.mode("overwrite").parquet(path)
