"""Documents parsed as they land in the store, each object once.

Objects are deduplicated by id in streaming state, so a repeated object, in one
batch or a later one, is parsed once.  Each micro-batch writes its statements and
its rejected objects into partitions of its own batch, which a replay overwrites.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.sources import turtle
from editscope.sources.blobs import BLOB_SCHEMA
from editscope.streaming.sources import parquet_stream, run_until_caught_up

STATEMENTS_SCHEMA = ("blob_oid string, subj string, subj_is_bnode boolean, pred string, obj string, "
                     "obj_is_literal boolean, batch_id bigint")


def _ingest(root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = turtle.parse_documents(batch).persist()
        turtle.statement_rows(parsed).write.mode("overwrite").parquet(
            os.path.join(root, "raw", f"batch_id={batch_id}"))
        turtle.rejected(parsed).write.mode("overwrite").parquet(
            os.path.join(root, "quarantine", f"batch_id={batch_id}"))
        parsed.unpersist()

    return apply


def run_document_ingest(spark: SparkSession, source: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    blobs = parquet_stream(spark, source, BLOB_SCHEMA, max_files_per_trigger)
    objects = blobs.where(F.col("blob_oid").isNotNull()).dropDuplicates(["blob_oid"])
    run_until_caught_up(objects.writeStream.foreachBatch(_ingest(root)), os.path.join(root, "_checkpoint_ingest"))
    return spark.read.schema(STATEMENTS_SCHEMA).parquet(os.path.join(root, "raw")).drop("batch_id")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "quarantine"))
