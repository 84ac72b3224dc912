"""Saves that came to nothing: without a change, undone as a whole, or a return to an earlier state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.operators.ranking import SORTED_VERSIONS, bucketed_total
from editscope.session import ensure_checkpoint_dir

ACTIVE_GAP_SEC = 3600


def _undone(steps: DataFrame, held: DataFrame) -> DataFrame:
    """Each version of ``steps`` with ``undone``: other triples stand both before and after it."""
    spans = held.where("held is not null").groupBy("model_id", "held").agg(F.min("ord").alias("first"), F.max("ord").alias("last")).where("first < last")
    # A span covers the versions after its first and before its last one.
    turn = lambda ord_, n: F.struct(ord_.alias("ord"), F.lit(n).alias("n"))
    turns = spans.select("model_id", F.inline(F.array(turn(F.col("first") + 1, 1), turn(F.col("last"), -1)))) \
        .groupBy("model_id", "ord").agg(F.sum("n").alias("turns"))
    turned = steps.join(turns, ["model_id", "ord"], "left").na.fill(0, ["turns"])
    covered = bucketed_total(turned, F.floor(F.col("ord") / SORTED_VERSIONS), ["ord"], ["model_id"], "turns", "covered")
    own = F.coalesce((F.col("first") < F.col("ord")) & (F.col("ord") < F.col("last")), F.lit(False)).cast("int")
    return covered.join(spans, ["model_id", "held"], "left").withColumn("undone", F.col("covered") > own)


def _restored(steps: DataFrame) -> DataFrame:
    """``restored_ord`` for each version that goes back to earlier triples: the latest version that had them."""
    runs = bucketed_total(steps.where("held is not null"), F.floor(F.col("ord") / SORTED_VERSIONS), ["ord"], ["model_id", "held"], "changes", "run")
    ends = runs.groupBy("model_id", "held", (F.col("run") + 1).alias("run")).agg(F.max("ord").alias("restored_ord"))
    return runs.where("changes = 1").join(ends, ["model_id", "held", "run"]).select("model_id", "ord", "restored_ord")


def save_outcomes(versions: DataFrame, sets: DataFrame) -> DataFrame:
    """One row per version with its ``outcome``, ``restored_ord`` and ``active_sec``.

    ``sets`` are the distinct triples of each document (:func:`editscope.operators.diff.triple_sets`).
    The first outcome that applies stands: ``no_change`` (the same triples as the version before),
    ``undone`` (an earlier and a later version agree on other triples), ``revert`` (the triples of an
    earlier version, the latest of which is ``restored_ord``) or ``kept``.  A version without triples
    restores nothing.  ``active_sec`` is the time since the version before, if that is an hour at
    most, else 0.
    """
    # Only versions of one model are compared, so a 64-bit hash tells their triples apart.
    keys = sets.select("blob_oid", F.xxhash64(F.sort_array("keys")).alias("held"))
    ensure_checkpoint_dir(versions.sparkSession)
    held = versions.join(keys, "blob_oid", "left").select("model_id", "ord", "commit_time", "held").checkpoint()
    before = held.select("model_id", (F.col("ord") + 1).alias("ord"), F.col("held").alias("prev_held"), F.col("commit_time").alias("prev_time"))
    same = (F.col("ord") > 1) & F.col("held").eqNullSafe(F.col("prev_held"))
    steps = held.join(before, ["model_id", "ord"], "left").withColumn("changes", (~same).cast("int"))
    judged = _undone(steps, held).join(_restored(steps), ["model_id", "ord"], "left")
    outcome = F.when(F.col("changes") == 0, "no_change").when(F.col("undone"), "undone") \
        .when(F.col("restored_ord").isNotNull(), "revert").otherwise("kept")
    gap = F.floor((F.unix_micros("commit_time") - F.unix_micros("prev_time")) / 1_000_000)
    return judged.withColumn("outcome", outcome).select(
        "model_id", "ord", "commit_time", "outcome", F.when(F.col("outcome") == "revert", F.col("restored_ord")).alias("restored_ord"),
        F.when(gap <= ACTIVE_GAP_SEC, gap).otherwise(0).cast("bigint").alias("active_sec"))
