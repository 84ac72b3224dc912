"""Cohorts, edit patterns and the report tables built from the per-model metrics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from editscope.functions.expressions import first_chars, round_tenths, round_tenths_scaled
from editscope.operators.stats import wide_summary
from editscope.session import ensure_checkpoint_dir

COHORTS = (("measurable_>=2saves", 2), ("substantial_>=5", 5), ("with_curation", None))
REPORT_COHORTS = (("measurable (≥2 saves)", 2), ("substantial (≥5 saves)", 5), ("all with in-window curation", None))
SUMMARY_METRICS = ("n_saves", "n_active_days", "calendar_span_days", "active_min_60m", "adj_min_60m",
                   "sessions_60m", "n_activities", "total_churn")

REPORT_COLUMNS = [
    "model_id", "title", "pattern", "taxon", "n_activities", "n_saves", "n_active_days", "calendar_span_days",
    "sessions_60m", "active_min_60m", "adj_min_60m", "max_triples", "total_churn", "total_added", "total_removed",
    "first", "last",
]
EXPLORER_COLUMNS = ["model_id", "title", "taxon", "pattern", "n_activities", "n_saves", "active_min_60m",
                    "total_churn", "calendar_span_days"]


def pattern_expr(n_saves="n_saves", sessions="sessions_60m", campaigns="campaigns_7d"):
    """First matching rule wins: stub, blitz, slow_burn, otherwise revisit_burst."""
    n, s, c = F.col(n_saves), F.col(sessions), F.col(campaigns)
    return (
        F.when(n <= 1, "stub")
        .when(s <= 1, "blitz")
        .when((c >= 4) & (n / F.greatest(c, F.lit(1)) < 3), "slow_burn")
        .otherwise("revisit_burst")
    )


def edit_pattern(metrics: DataFrame) -> DataFrame:
    return metrics.select("model_id", pattern_expr().alias("pattern"))


def _cohort_labels(cohorts, n_saves="n_saves"):
    labels = [F.when(F.col(n_saves) >= k, F.lit(name)) if k is not None else F.lit(name) for name, k in cohorts]
    return F.explode(F.array_compact(F.array(*labels)))


def cohort_members(metrics: DataFrame, cohorts=COHORTS, members_only: bool = True) -> DataFrame:
    """(cohort, model_id) for catalog members; the cohorts overlap."""
    src = metrics.where("in_catalog") if members_only else metrics
    return src.select(_cohort_labels(cohorts).alias("cohort"), "model_id")


def _materialized(df: DataFrame) -> DataFrame:
    """Checkpoint a per-model table that several aggregates read, so its plan runs once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cohort_summary(metrics: DataFrame, metrics_list=SUMMARY_METRICS, cohorts=COHORTS,
                   members_only: bool = True) -> DataFrame:
    """Per cohort: member count, then exact median and mean of each metric, rounded as Python rounds.

    The labelled members (one row per model and cohort) feed the medians, the means
    and the counts, so they are checkpointed once.
    """
    src = metrics.where("in_catalog") if members_only else metrics
    labelled = _materialized(src.select(_cohort_labels(cohorts).alias("cohort"), *metrics_list))
    stats = [(m, s) for m in metrics_list for s in ("median", "mean")]
    wide = wide_summary(labelled, "cohort", [c for c, _ in cohorts], metrics_list, stats, round_tenths)
    counts = labelled.groupBy("cohort").agg(F.count(F.lit(1)).cast("bigint").alias("n_models"))
    out = wide.join(counts, "cohort", "left").withColumn("n_models", F.coalesce("n_models", F.lit(0)).cast("bigint"))
    return out.select("cohort", "n_models", *[f"{m}_{s}" for m, s in stats])


def report_rows(metrics: DataFrame, patterns: DataFrame | None = None) -> DataFrame:
    """Catalog members with their pattern and an empty title in place of NULL."""
    members = metrics.where("in_catalog")
    if patterns is None:
        members = members.withColumn("pattern", pattern_expr())
    else:
        members = members.join(patterns, "model_id")
    return members.withColumn("title", F.coalesce("title", F.lit(""))).select(*REPORT_COLUMNS)


def report_versions(version_metrics: DataFrame, report: DataFrame) -> DataFrame:
    return version_metrics.join(report.select("model_id"), "model_id", "left_semi").select(
        "model_id", "commit_time", "triples_added", "triples_removed", "n_triples")


def report_summary(report: DataFrame, cohorts=REPORT_COHORTS) -> DataFrame:
    """The report's cohort table: counts and medians, rounded as the report rounds (0.15 gives 0.2)."""
    labelled = _materialized(report.select(_cohort_labels(cohorts).alias("cohort"), "active_min_60m",
                                           "sessions_60m", "n_active_days", "calendar_span_days", "n_activities"))
    stats = [("active_min_60m", "median"), ("active_min_60m", "mean"), ("sessions_60m", "median"),
             ("n_active_days", "median"), ("calendar_span_days", "median"), ("n_activities", "median")]
    metrics = ["active_min_60m", "sessions_60m", "n_active_days", "calendar_span_days", "n_activities"]
    wide = wide_summary(labelled, "cohort", [c for c, _ in cohorts], metrics, stats, round_tenths_scaled)
    counts = labelled.groupBy("cohort").agg(F.count(F.lit(1)).alias("models"))
    out = wide.join(counts, "cohort", "left")
    return out.select(
        "cohort", F.coalesce("models", F.lit(0)).cast("bigint").alias("models"),
        F.col("active_min_60m_median").alias("active_min_median"), F.col("active_min_60m_mean").alias("active_min_mean"),
        F.col("sessions_60m_median").alias("sessions_median"), F.col("n_active_days_median").alias("active_days_median"),
        F.col("calendar_span_days_median").alias("span_days_median"),
        F.col("n_activities_median").alias("activities_median"))


def coverage_counts(report: DataFrame) -> DataFrame:
    return report.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_in_data"),
        F.count_if(F.col("n_saves") >= 2).cast("bigint").alias("n_measurable"),
        F.count_if(F.col("n_saves") == 1).cast("bigint").alias("n_single"),
        F.max("n_saves").cast("bigint").alias("max_saves"),
    )


def store_report(tables: dict[str, DataFrame], metrics: DataFrame, reported: DataFrame) -> DataFrame:
    """Figures of a written store as rows of report, item, measure and value.

    Row counts per table and per predicate, the cohort statistics, and the coverage of the catalog.
    """
    def long(df: DataFrame, name: str, item: str) -> DataFrame:
        measures = [c for c in df.columns if c != item]
        return df.select(F.col(item).alias("item"), *[F.col(c).cast("double").alias(c) for c in measures]).unpivot(
            "item", measures, "measure", "value").select(F.lit(name).alias("report"), "item", "measure", "value")

    rows = F.count(F.lit(1)).alias("rows")
    parts = [long(table.agg(rows).withColumn("name", F.lit(name)), "tables", "name") for name, table in tables.items()]
    parts += [long(tables["triples"].groupBy("predicate").agg(rows), "predicates", "predicate"),
              long(cohort_summary(metrics), "cohorts", "cohort"),
              long(coverage_counts(reported).withColumn("all", F.lit("all")), "coverage", "all")]
    return reduce(DataFrame.unionByName, parts)


def explorer_filter(report: DataFrame, min_saves: int = 2, search: str | None = None,
                    pattern: str | None = None) -> DataFrame:
    """Rows with at least ``min_saves`` saves, optionally matching a title regex and a pattern."""
    cond = F.col("n_saves") >= min_saves
    if search is not None:
        cond = cond & (F.col("title") != "") & F.col("title").rlike("(?iu)" + search)
    if pattern is not None:
        cond = cond & (F.col("pattern") == pattern)
    return report.where(cond).select(*EXPLORER_COLUMNS)


def explorer_page(filtered: DataFrame, page: int = 1, page_size: int = 12) -> DataFrame:
    """One page by churn, descending, with each row's overall rank.

    Only the first ``page * page_size`` rows are ever ranked: a distributed top-k
    keeps them, so the final numbering runs over a bounded set.
    """
    order = [F.col("total_churn").desc_nulls_last(), F.col("model_id").asc()]
    top = filtered.orderBy(*order).limit(page * page_size)
    ranked = top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("row_no") > (page - 1) * page_size).select("row_no", *EXPLORER_COLUMNS)


def explorer_page_after(filtered: DataFrame, last: Row | Mapping[str, object], page_size: int = 12) -> DataFrame:
    """The page that follows a row of :func:`explorer_page`, given its row_no, total_churn and model_id.

    Only the rows of the new page are ranked, however far down the list it is.
    """
    churn, newer = F.col("total_churn"), F.col("model_id") > last["model_id"]
    # Models without churn come last.
    after = churn.isNull() & newer if last["total_churn"] is None else (churn < last["total_churn"]) | churn.isNull() | ((churn == last["total_churn"]) & newer)
    page = explorer_page(filtered.where(after), 1, page_size)
    return page.withColumn("row_no", F.col("row_no") + F.lit(last["row_no"]).cast("bigint"))


def edit_timeline(version_metrics: DataFrame, report: DataFrame) -> DataFrame:
    v = version_metrics.join(report.select("model_id"), "model_id", "left_semi")
    return v.select("model_id", "ord", "commit_time", "triples_added",
                    (-F.col("triples_removed")).alias("neg_removed"), "n_triples")


def pattern_exemplars(report: DataFrame, k: int = 2) -> DataFrame:
    """The top k members of each pattern by churn, then saves; stubs by peak size first.

    The rank filter becomes a per-task group limit before the shuffle, so each task
    sends at most k rows per pattern however large a pattern is.
    """
    w = Window.partitionBy("pattern").orderBy(
        F.when(F.col("pattern") == "stub", F.col("max_triples")).desc_nulls_last(),
        F.col("total_churn").desc_nulls_last(), F.col("n_saves").desc_nulls_last(), F.col("model_id").asc())
    return (
        report.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("pattern", "rank", "model_id", "n_saves", "total_churn", "active_min_60m", "max_triples",
                first_chars("title", 48).alias("title_48"))
    )


def effort_histogram(report: DataFrame, bins: int = 40, cap: float = 240.0, min_saves: int = 2) -> DataFrame:
    """Counts of capped adjusted minutes in equal bins over the observed range; the last bin is closed.

    Adjusted minutes are rounded to tenths and capped, so there are at most
    ``cap * 10 + 1`` distinct values: bins are assigned on that bounded table of
    value counts, with edges compared exactly as ``lo + (hi - lo) * i / bins``.
    """
    x = F.least(F.col("adj_min_60m").cast("double"), F.lit(cap))
    vc = (report.where((F.col("n_saves") >= min_saves) & F.col("adj_min_60m").isNotNull())
          .groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("c")))
    bounds = vc.agg(F.min("x").alias("mn"), F.max("x").alias("mx")).select(
        F.lit(1).alias("k"),
        F.when(F.col("mn").isNull(), F.lit(0.0)).when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5)
        .otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mx").isNull(), F.lit(1.0)).when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5)
        .otherwise(F.col("mx")).alias("hi"),
    )

    def edge(i):
        return F.col("lo") + (F.col("hi") - F.col("lo")) * i / bins

    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins) + 1,
                               F.lit(1)), F.lit(bins))
    placed = vc.withColumn("k", F.lit(1)).join(F.broadcast(bounds), "k").withColumn("g", guess)
    b = (F.when(F.col("x") < edge(F.col("g") - 1), F.col("g") - 1)
         .when((F.col("g") < bins) & (F.col("x") >= edge(F.col("g"))), F.col("g") + 1)
         .otherwise(F.col("g")))
    per_bin = placed.groupBy(b.cast("bigint").alias("bin")).agg(F.sum("c").cast("bigint").alias("n"))
    spark = report.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").alias("bin"), F.lit(1).alias("k")).join(
        F.broadcast(bounds), "k")
    return grid.join(per_bin, "bin", "left").select(
        "bin", edge(F.col("bin") - 1).alias("bin_lo"), edge(F.col("bin")).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
