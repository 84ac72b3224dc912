"""Sketch-based statistics for cohorts and triple histories too large for exact answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.operators.diff import TRIPLE
from editscope.operators.report import COHORTS, SUMMARY_METRICS, _cohort_labels
from editscope.operators.stats import unpivot

# percentile_approx keeps rank error within n / accuracy.
QUANTILE_ACCURACY = 10_000
# A sketch of 2^13 registers errs by about 1 %; one of few values is much smaller.
SKETCH_LOG_SIZE = 13


def cohort_quantiles(metrics: DataFrame, metrics_list=SUMMARY_METRICS, cohorts=COHORTS,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per cohort and metric: non-NULL count and an approximate median (an actual value).

    The quantile sketch merges partial states, so no cohort is gathered in one task;
    its rank error is at most n / accuracy.
    """
    src = metrics.where("in_catalog").select(_cohort_labels(cohorts).alias("cohort"), *metrics_list)
    long = unpivot(src, "cohort", metrics_list)
    agg = long.groupBy("cohort", "metric").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"))
    spark = metrics.sparkSession
    grid = spark.createDataFrame([(c, m) for c, _ in cohorts for m in metrics_list], "cohort string, metric string")
    return grid.join(agg, ["cohort", "metric"], "left").select(
        "cohort", "metric", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("approx_median").cast("double").alias("approx_median"))


def distinct_triples(history: DataFrame, versions: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Per model: exact version count and a HyperLogLog estimate of distinct triples ever held.

    ``history`` has a model's triples, or their hashes as ``key``.  Each triple has to be there once at least, so
    those that its versions added are enough.
    """
    key = F.col("key") if "key" in history.columns else F.xxhash64(*TRIPLE)
    est = history.groupBy("model_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, F.lit(log_size))).alias("approx_distinct"))
    n = versions.groupBy("model_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_versions"))
    return n.join(est, "model_id", "left").select(
        "model_id", "n_versions", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct"))
