"""Model titles and states, and the per-model rollup of the versions table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.functions.expressions import BASE_IRI, STATE_PREDICATE, TITLE_PREDICATE, strip_quotes
from editscope.operators.ranking import dense_row_number


def own_annotations(history: DataFrame, base_iri: str = BASE_IRI, title: str = TITLE_PREDICATE,
                    state: str = STATE_PREDICATE) -> DataFrame:
    """Title and state triples whose subject is exactly the model's own IRI."""
    return history.where(
        F.col("predicate").isin(title, state) & (F.col("subject") == F.concat(F.lit(base_iri), F.col("model_id")))
    ).select("version_id", "model_id", "ord", "subject", "predicate", "object")


def latest_annotation(own: DataFrame) -> DataFrame:
    """Per model and predicate, the value from the latest version that has that predicate.

    Ties within that version go to the greatest value.  ``max`` over a struct of
    (ord, val) is a partial aggregate, so a busy model does not sort in one task.
    """
    best = F.max(F.struct(F.col("ord"), strip_quotes("object").alias("val")))
    return own.groupBy("model_id", "predicate").agg(best.alias("b")).select(
        "model_id", "predicate", F.col("b.val").alias("val"), F.col("b.ord").alias("ord"))


def model_annotations(versions: DataFrame, latest: DataFrame, title: str = TITLE_PREDICATE,
                      state: str = STATE_PREDICATE) -> DataFrame:
    """One row per model with versions: latest title and state, NULL when never present."""
    pivot = latest.groupBy("model_id").agg(
        F.max(F.when(F.col("predicate") == title, F.col("val"))).alias("title"),
        F.max(F.when(F.col("predicate") == state, F.col("val"))).alias("state"),
    )
    models = versions.select("model_id").distinct()
    return models.join(pivot, "model_id", "left").select("model_id", "title", "state")


def model_rollup(metrics: DataFrame, annotations: DataFrame, compat: bool = False) -> DataFrame:
    """The models table: title, state, version count, first and last save, peak size.

    ``compat=True`` multiplies the version count by the number of attributes the
    model has (at least one), as a join of versions to one row per attribute does.
    """
    agg = metrics.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("commit_time").alias("first_seen"),
        F.max("commit_time").alias("last_seen"),
        F.max("n_triples").alias("max_triples"),
    )
    out = agg.join(annotations, "model_id", "left")
    n = F.col("n_versions")
    if compat:
        attrs = F.col("title").isNotNull().cast("int") + F.col("state").isNotNull().cast("int")
        n = n * F.greatest(attrs, F.lit(1))
    return out.select("model_id", "title", "state", n.cast("bigint").alias("n_versions"), "first_seen",
                      "last_seen", F.col("max_triples").cast("bigint").alias("max_triples"))


def state_transitions(own: DataFrame, versions: DataFrame, state: str = STATE_PREDICATE) -> DataFrame:
    """Versions where a model's state differs from the state of its previous version that had one.

    The first version with a state is a transition from NULL.  Several state values
    in one version count as the greatest.  The previous state-bearing version comes
    from a dense numbering of those versions and an equi-join, not a window over
    the model.
    """
    states = (own.where(F.col("predicate") == state)
              .groupBy("model_id", "ord").agg(F.max(strip_quotes("object")).alias("to_state")))
    numbered = dense_row_number(states, ["ord"], ["model_id"], name="k")
    prev = numbered.select("model_id", (F.col("k") + 1).alias("k"), F.col("to_state").alias("from_state"))
    j = numbered.join(prev, ["model_id", "k"], "left").where(
        F.col("from_state").isNull() | (F.col("from_state") != F.col("to_state")))
    times = versions.select("model_id", "ord", "commit_time")
    return j.join(times, ["model_id", "ord"]).select("model_id", "ord", "commit_time", "from_state", "to_state")
