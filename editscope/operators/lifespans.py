"""How long triples stay in their model, and what became of each session's additions.

A stay is an unbroken run of versions that hold a triple.  Stays come from the saves that added or
removed the triple alone, so a triple that a busy model keeps for thousands of versions is two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscope.operators.diff import TRIPLE, with_times
from editscope.operators.effort import session_numbers


def stays(steps: DataFrame) -> DataFrame:
    """One row per triple and stay: ``from_ord``, and ``gone_ord``, the first ordinal without the triple.

    ``steps`` are those of :func:`editscope.operators.diff.triple_steps`, with full triples or with
    fingerprints; those that changed are enough.  For a triple that the last version holds, ``gone_ord``
    is past that version or NULL.  Steps with times, see :func:`editscope.operators.diff.with_times`, also
    give ``valid_from`` and ``valid_to``, the times of these two ordinals, and ``last_ord``.
    """
    names = [c for c in ("model_id", *TRIPLE, "k1", "k2") if c in steps.columns]
    rest = [c for c in ("obj_is_literal", "last_ord") if c in steps.columns]
    changes = steps.where("(copies > 0) != (prev_copies > 0)")
    later = Window.partitionBy(*names).orderBy("ord")
    times = [F.col("commit_time").alias("valid_from"), F.lead("commit_time").over(later).alias("valid_to")] if "commit_time" in steps.columns else []
    return changes.select(*names, *rest, F.col("ord").alias("from_ord"), F.lead("ord").over(later).alias("gone_ord"), *times, "copies") \
        .where("copies > 0").drop("copies")


def triple_lifespans(steps: DataFrame, versions: DataFrame) -> DataFrame:
    """Every stay with its first and last ordinal, when the triple came, and when it went.

    ``valid_to`` is the time of the save that removed the triple, NULL while it is still there.
    """
    # Steps that have their times already need not meet the versions once more.
    timed = steps if "commit_time" in steps.columns else with_times(steps, versions)
    return stays(timed).select(
        "model_id", *TRIPLE, "obj_is_literal", "from_ord", F.coalesce(F.col("gone_ord") - 1, "last_ord").alias("to_ord"), "valid_from", "valid_to")


def session_yield(steps: DataFrame, versions: DataFrame, gap_min: int = 60) -> DataFrame:
    """Per work session: how many additions last, were taken back in it, or in a later one.

    A triple that is removed and added again is two additions, each judged on its own.
    """
    numbered = session_numbers(versions, gap_min)
    sessions = numbered.groupBy("model_id", "session_no").agg(
        F.min("commit_time").alias("start"), F.max("commit_time").alias("end"), F.count(F.lit(1)).alias("n_saves"))
    # Counted per pair of saves first, so the joins below do not carry single triples.
    pairs = stays(steps).groupBy("model_id", "from_ord", "gone_ord").agg(F.count(F.lit(1)).alias("n"))
    added = numbered.select("model_id", F.col("ord").alias("from_ord"), "session_no")
    removed = numbered.select("model_id", F.col("ord").alias("gone_ord"), F.col("session_no").alias("gone_in"))
    fates = pairs.join(added, ["model_id", "from_ord"]).join(removed, ["model_id", "gone_ord"], "left")
    total = lambda cond, name: F.sum(F.when(F.expr(cond), F.col("n")).otherwise(0)).alias(name)
    counts = fates.groupBy("model_id", "session_no").agg(
        total("true", "n_added"), total("gone_in is null", "n_lasting"), total("gone_in = session_no", "n_corrected"),
        total("gone_in > session_no", "n_reworked"))
    names = ["n_added", "n_lasting", "n_corrected", "n_reworked"]
    return sessions.join(counts, ["model_id", "session_no"], "left").select(
        "model_id", "session_no", "start", "end", "n_saves", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])
