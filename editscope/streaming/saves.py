"""Saves selected continuously from arriving commit records.

Records are deduplicated by their digest in streaming state, so a record repeated
in a later batch is selected once; selection itself is per record and needs no
state, so a record that arrives late is selected like any other.  The output is
appended to a Parquet table with exactly-once commits from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.operators import timeline
from editscope.sources import commit_log as log_src
from editscope.streaming.sources import parquet_stream, run_until_caught_up


def saves_from_records(records: DataFrame, since=timeline.SINCE) -> DataFrame:
    """Streaming saves: keep one of equal records, parse them, select native model files."""
    different = records.withColumn("digest", F.md5("record")).dropDuplicates(["digest"])
    return timeline.select_saves(log_src.valid_commits(log_src.parse_commits(different, distinct=False)), since=since)


def run_saves(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the saves table under ``root`` up to date with ``source``; return the table."""
    records = parquet_stream(spark, source, log_src.RECORD_SCHEMA, max_files_per_trigger)
    table = os.path.join(root, "saves")
    writer = saves_from_records(records).writeStream.format("parquet").option("path", table).outputMode("append")
    run_until_caught_up(writer, os.path.join(root, "_checkpoint_saves"))
    return spark.read.schema("model_id string, sha string, commit_time timestamp, blob_oid string").parquet(table)
