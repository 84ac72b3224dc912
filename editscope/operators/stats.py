"""Exact medians and means per group for several metrics at once.

The metrics are unpivoted to (group, metric, value); values are counted, and a
running total of the counts over the distinct values of each (group, metric)
locates the middle ranks.  Only distinct values are sorted, in narrow ranges of
values, so a metric with many distinct values in a large cohort is split across
tasks.  Means are exact decimal sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscope.operators.ranking import bucketed_total


def unpivot(df: DataFrame, group: str, metrics: Sequence[str]) -> DataFrame:
    """Long format (group, metric, value double), NULL values dropped."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(group, F.inline(pairs)).where(F.col("value").isNotNull() & ~F.isnan("value"))


def _value_range(value: Column) -> Column:
    """Number of the range that a value falls in: 1024 for each doubling, rising with the value."""
    return F.floor(F.signum(value) * F.log2(1 + F.abs(value)) * 1024)


def median_and_mean(long: DataFrame, group: str) -> DataFrame:
    """Per (group, metric): n, exact interpolated median, and mean."""
    counts = long.groupBy(group, "metric", "value").agg(F.count(F.lit(1)).alias("c"))
    cum = bucketed_total(counts, _value_range(F.col("value")), ["value"], [group, "metric"], weight="c", name="hi")
    sizes = counts.groupBy(group, "metric").agg(F.sum("c").alias("n"))
    ranked = cum.join(sizes, [group, "metric"])
    lo = F.col("hi") - F.col("c") + 1
    r1 = F.floor((F.col("n") + 1) / 2)
    r2 = F.floor(F.col("n") / 2) + 1
    med = ranked.groupBy(group, "metric").agg(
        F.max("n").alias("n"),
        F.max(F.when((lo <= r1) & (r1 <= F.col("hi")), F.col("value"))).alias("v1"),
        F.max(F.when((lo <= r2) & (r2 <= F.col("hi")), F.col("value"))).alias("v2"),
    )
    means = long.groupBy(group, "metric").agg(
        F.avg(F.col("value").cast("decimal(38,6)")).cast("double").alias("mean"))
    return med.join(means, [group, "metric"]).select(
        group, "metric", F.col("n").cast("bigint").alias("n"), ((F.col("v1") + F.col("v2")) / 2).alias("median"),
        "mean")


def wide_summary(df: DataFrame, group: str, groups: Sequence[str], metrics: Sequence[str],
                 stats: Sequence[tuple[str, str]], rounder: Callable[[Column], Column]) -> DataFrame:
    """One row per name in ``groups`` with ``{metric}_{stat}`` columns, rounded by ``rounder``.

    ``stats`` lists (metric, "median" | "mean") pairs in output order; groups with
    no rows still appear, with NULL statistics.
    """
    long = unpivot(df, group, metrics)
    mm = median_and_mean(long, group)
    spark = df.sparkSession
    names = spark.createDataFrame([(g,) for g in groups], f"{group} string")
    aggs = [F.max(F.when(F.col("metric") == m, F.col(s))).alias(f"{m}_{s}") for m, s in stats]
    wide = mm.groupBy(group).agg(*aggs)
    out = names.join(wide, group, "left")
    return out.select(group, *[rounder(F.col(f"{m}_{s}")).alias(f"{m}_{s}") for m, s in stats])
