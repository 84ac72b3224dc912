"""Per-model session effort kept current as saves stream in, late saves included.

Each micro-batch appends its new saves to a table partitioned by batch and by bucket
of models, then recomputes the effort of only the models it touched from their full
save history, so a late save that bridges or splits sessions corrects the earlier
figures.  Only the buckets of those models are read.  The
effort table is an append-only log partitioned by batch; the current value of a
model is its row from the latest batch.  Rewriting a batch's own partitions makes
a replayed batch idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.operators import effort
from editscope.operators.ranking import dense_row_number
from editscope.sources import commit_log as log_src
from editscope.streaming.saves import saves_from_records
from editscope.streaming.sources import parquet_stream, run_until_caught_up

SAVES_SCHEMA = "model_id string, sha string, commit_time timestamp, blob_oid string, batch_id bigint, bucket int"
#: Parts of the saves table by model.  Fixed for the life of a table.
BUCKETS = 256
EFFORT_COLUMNS = ["model_id", "sessions_60m", "active_min_60m", "adj_min_60m"]


def _update(root: str, gaps=(60,)):
    saves_dir = os.path.join(root, "saves")
    effort_dir = os.path.join(root, "effort")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.hash("model_id"), F.lit(BUCKETS)).alias("bucket")
        batch.select("*", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            os.path.join(saves_dir, f"batch_id={batch_id}"))
        all_saves = spark.read.schema(SAVES_SCHEMA).parquet(saves_dir).where(F.col("batch_id") <= batch_id)
        new = all_saves.where(F.col("batch_id") == batch_id)
        buckets = [r.bucket for r in new.select("bucket").distinct().collect()]  # BUCKETS numbers at most
        hist = all_saves.where(F.col("bucket").isin(buckets)).join(new.select("model_id").distinct(), "model_id", "left_semi") \
            .select("model_id", "sha", "commit_time")
        ranked = dense_row_number(hist, ["commit_time", "sha"], ["model_id"], name="ord")
        eff = effort.session_effort(ranked, gaps_min=gaps)
        eff.write.mode("overwrite").parquet(os.path.join(effort_dir, f"batch_id={batch_id}"))

    return apply


def current_effort(spark: SparkSession, root: str) -> DataFrame:
    """The latest effort row of every model."""
    log = spark.read.parquet(os.path.join(root, "effort"))
    latest = F.max_by(F.struct(*[c for c in EFFORT_COLUMNS if c != "model_id"]), "batch_id")
    return log.groupBy("model_id").agg(latest.alias("r")).select("model_id", "r.*")


def run_session_effort(spark: SparkSession, source: str, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    records = parquet_stream(spark, source, log_src.RECORD_SCHEMA, max_files_per_trigger)
    writer = saves_from_records(records).writeStream.foreachBatch(_update(root))
    run_until_caught_up(writer, os.path.join(root, "_checkpoint_effort"))
    return current_effort(spark, root)
