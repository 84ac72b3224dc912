"""Editing effort from save times: active dates, sessions and campaigns.

Inputs are save tables with ``model_id``, ``commit_time`` and ``ord`` (1-based
position of the save within its model).  The gap before each save comes from an
equi-join on (model, ord - 1) rather than a lag window, so a model holding a large
share of all saves is spread by the join instead of sorted in one task; every
total is then a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscope.functions.expressions import (
    BASE_IRI,
    CONTRIBUTOR_PREDICATE,
    local_wall_clock,
    round_tenths,
    strip_quotes,
    wall_clock_micros,
    whole_days_between,
)
from editscope.operators.ranking import dense_row_number, running_total
from editscope.session import ensure_checkpoint_dir

SESSION_GAPS_MIN = (30, 60)
CAMPAIGN_GAPS_DAYS = (1, 7, 30)
SESSION_CREDIT_MIN = 5
_US_PER_MIN = 60_000_000


def active_dates(saves: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per model and local calendar date with saves, and the saves that day."""
    day = F.to_date(local_wall_clock("commit_time", tz))
    return saves.groupBy("model_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n_saves"))


def activity_rollup(saves: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per model: saves, active days, first and last save, whole-day span on the local clock."""
    day = F.to_date(local_wall_clock("commit_time", tz))
    per_day = saves.groupBy("model_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("commit_time").alias("lo"), F.max("commit_time").alias("hi"))
    per_model = per_day.groupBy("model_id").agg(
        F.sum("n").alias("n_saves"), F.count(F.lit(1)).alias("n_active_days"),
        F.min("lo").alias("first"), F.max("hi").alias("last"))
    span = whole_days_between(local_wall_clock("first", tz), local_wall_clock("last", tz))
    return per_model.select(
        "model_id", F.col("n_saves").cast("bigint").alias("n_saves"),
        F.col("n_active_days").cast("bigint").alias("n_active_days"), "first", "last",
        span.alias("calendar_span_days"))


def save_gaps(saves: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each save with ``gap_us``: microseconds since the model's previous save (NULL for the first)."""
    local = local_wall_clock("commit_time", tz)
    cur = saves.select("model_id", "ord", "commit_time", wall_clock_micros(local).alias("t_us"))
    prev = cur.select("model_id", (F.col("ord") + 1).alias("ord"), F.col("t_us").alias("prev_us"))
    return cur.join(prev, ["model_id", "ord"], "left").select(
        "model_id", "ord", "commit_time", "t_us", (F.col("t_us") - F.col("prev_us")).alias("gap_us"))


def session_effort(saves: DataFrame, gaps_min: Sequence[int] = SESSION_GAPS_MIN, tz: str = "UTC",
                   credit_min: int = SESSION_CREDIT_MIN) -> DataFrame:
    """Per model and gap g: sessions, active minutes and adjusted minutes.

    A gap strictly greater than g starts a new session; active time sums the gaps
    inside sessions, which equals the summed session lengths.  Adjusted minutes add
    ``credit_min`` per session before rounding.
    """
    g = save_gaps(saves, tz)
    aggs = []
    for m in gaps_min:
        lim = m * _US_PER_MIN
        aggs.append((F.lit(1) + F.count_if(F.col("gap_us") > lim)).cast("bigint").alias(f"sessions_{m}m"))
        aggs.append(F.sum(F.when(F.col("gap_us") <= lim, F.col("gap_us")).otherwise(F.lit(0))).alias(f"_act_{m}"))
    per = g.groupBy("model_id").agg(*aggs)
    cols = ["model_id"]
    for m in gaps_min:
        minutes = F.col(f"_act_{m}").cast("double") / F.lit(float(_US_PER_MIN))
        cols += [
            F.col(f"sessions_{m}m"),
            round_tenths(minutes).alias(f"active_min_{m}m"),
            round_tenths(minutes + F.lit(float(credit_min)) * F.col(f"sessions_{m}m")).alias(f"adj_min_{m}m"),
        ]
    return per.select(*cols)


def session_numbers(saves: DataFrame, gap_min: int, tz: str = "UTC") -> DataFrame:
    """Each save with ``session_no``, the number of the work session it belongs to."""
    gap = F.col("gap_us")
    starts = (gap.isNull() | (gap > gap_min * _US_PER_MIN)).cast("bigint").alias("starts")
    flagged = save_gaps(saves, tz).select("model_id", "ord", "commit_time", starts)
    return running_total(flagged, ["ord"], "starts", ["model_id"], name="session_no").drop("starts")


def sessionize(saves: DataFrame, gaps_min: Sequence[int] = SESSION_GAPS_MIN, tz: str = "UTC") -> DataFrame:
    """One row per model, gap and session: session_no, start, end and the number of saves."""
    g = save_gaps(saves, tz)
    gaps = F.explode(F.array(*[F.lit(m).cast("bigint") for m in gaps_min])).alias("gap_min")
    starts = (
        g.select("model_id", "ord", "commit_time", "gap_us", gaps)
        .where(F.col("gap_us").isNull() | (F.col("gap_us") > F.col("gap_min") * _US_PER_MIN))
        .select("model_id", "gap_min", "ord", F.col("commit_time").alias("start"))
    )
    numbered = dense_row_number(starts, ["ord"], ["model_id", "gap_min"], name="session_no")
    nxt = numbered.select("model_id", "gap_min", (F.col("session_no") - 1).alias("session_no"),
                          F.col("ord").alias("next_start"))
    last = saves.groupBy("model_id").agg(F.max("ord").alias("last_ord"))
    bounds = (
        numbered.join(nxt, ["model_id", "gap_min", "session_no"], "left")
        .join(last, "model_id")
        .select("model_id", "gap_min", "session_no", "start", F.col("ord").alias("start_ord"),
                F.coalesce(F.col("next_start") - 1, F.col("last_ord")).alias("end_ord"))
    )
    ends = saves.select("model_id", F.col("ord").alias("end_ord"), F.col("commit_time").alias("end"))
    return bounds.join(ends, ["model_id", "end_ord"]).select(
        "model_id", "gap_min", "session_no", "start", "end",
        (F.col("end_ord") - F.col("start_ord") + 1).cast("bigint").alias("n_saves"))


def effort_from_sessions(sessions: DataFrame, gaps_min: Sequence[int] = SESSION_GAPS_MIN,
                         credit_min: int = SESSION_CREDIT_MIN) -> DataFrame:
    """Session counts and minutes per model from explicit session rows."""
    length = F.unix_micros("end") - F.unix_micros("start")
    aggs = []
    for m in gaps_min:
        on = F.col("gap_min") == m
        aggs.append(F.count_if(on).cast("bigint").alias(f"sessions_{m}m"))
        aggs.append(F.sum(F.when(on, length).otherwise(F.lit(0))).alias(f"_act_{m}"))
    per = sessions.groupBy("model_id").agg(*aggs)
    cols = ["model_id"]
    for m in gaps_min:
        minutes = F.col(f"_act_{m}").cast("double") / F.lit(float(_US_PER_MIN))
        cols += [F.col(f"sessions_{m}m"), round_tenths(minutes).alias(f"active_min_{m}m"),
                 round_tenths(minutes + F.lit(float(credit_min)) * F.col(f"sessions_{m}m")).alias(f"adj_min_{m}m")]
    return per.select(*cols)


def campaign_count(dates: DataFrame, gaps_days: Sequence[int] = CAMPAIGN_GAPS_DAYS) -> DataFrame:
    """Per model: 1 plus the number of consecutive active dates more than d days apart."""
    # A model has one row per calendar day at most, so its dates are few.
    before = F.lag("day").over(Window.partitionBy("model_id").orderBy("day"))
    j = dates.select("model_id", F.datediff("day", before).alias("diff"))
    return j.groupBy("model_id").agg(
        *[(F.lit(1) + F.count_if(F.col("diff") > d)).cast("bigint").alias(f"campaigns_{d}d") for d in gaps_days])


def contributor_effort(steps: DataFrame, history: DataFrame) -> DataFrame:
    """Per curator: models and saves touched, work sessions of 60 minutes' gap and active minutes.

    A save touches a curator if it adds a triple to a subject that names them as contributor in that
    version; the model's own IRI does not count.  Sessions run over all saves of a curator, so work
    on two models at a time counts once.
    """
    own = F.concat(F.lit(BASE_IRI), F.col("model_id"))
    named = history.where((F.col("predicate") == CONTRIBUTOR_PREDICATE) & (F.col("subject") != own)).select(
        "version_id", "model_id", "commit_time", "subject", strip_quotes("object").alias("contributor"))
    edited = steps.where("copies > 0 and prev_copies = 0").select("version_id", "subject").distinct()
    touched = named.join(edited, ["version_id", "subject"], "left_semi") \
        .select("contributor", "version_id", "model_id", "commit_time").distinct()
    # Read twice below: without a copy, all versions would be compared twice.
    ensure_checkpoint_dir(touched.sparkSession)
    touched = touched.checkpoint()
    totals = touched.groupBy("contributor").agg(
        F.count_distinct("model_id").alias("n_models"), F.count("version_id").alias("n_saves"))
    ordered = dense_row_number(touched.drop("model_id"), ["commit_time", "version_id"], ["contributor"], name="ord")
    minutes = session_effort(ordered.withColumnRenamed("contributor", "model_id"), gaps_min=(60,))
    return totals.join(minutes.withColumnRenamed("model_id", "contributor"), "contributor")


def churn_rollup(metrics: DataFrame) -> DataFrame:
    """Per model: peak size, total added, total removed and churn (their sum); NULL deltas count 0."""
    return metrics.groupBy("model_id").agg(
        F.max("n_triples").cast("bigint").alias("max_triples"),
        F.sum(F.coalesce("triples_added", F.lit(0))).cast("bigint").alias("total_added"),
        F.sum(F.coalesce("triples_removed", F.lit(0))).cast("bigint").alias("total_removed"),
    ).withColumn("total_churn", (F.col("total_added") + F.col("total_removed")).cast("bigint"))


def time_metrics(saves: DataFrame, tz: str = "UTC") -> DataFrame:
    """Activity rollup, session effort and campaign counts joined per model."""
    return (
        activity_rollup(saves, tz)
        .join(session_effort(saves, tz=tz), "model_id")
        .join(campaign_count(active_dates(saves, tz)), "model_id")
    )


CURATION_COLUMNS = [
    "model_id", "n_saves", "n_active_days", "first", "last", "calendar_span_days", "n_versions",
    "max_triples", "total_added", "total_removed", "total_churn",
    "sessions_30m", "active_min_30m", "adj_min_30m", "sessions_60m", "active_min_60m", "adj_min_60m",
    "campaigns_1d", "campaigns_7d", "campaigns_30d", "title", "state", "in_catalog", "n_activities", "taxon",
    "longest_path",
]


def curation_metrics(versions: DataFrame, metrics: DataFrame, annotations: DataFrame, catalog: DataFrame,
                     tz: str = "UTC") -> DataFrame:
    """The per-model effort table.

    ``versions`` carries model_id, commit_time and ord; ``metrics`` is the versions
    table with sizes and deltas; ``annotations`` has title and state per model; and
    ``catalog`` one row per catalog model_id.  Non-members keep their rows with
    in_catalog false and NULL catalog fields.
    """
    from editscope.operators.catalog import with_catalog

    t = time_metrics(versions, tz)
    out = (
        t.join(churn_rollup(metrics), "model_id", "left")
        .join(annotations, "model_id", "left")
    )
    out = with_catalog(out, catalog)
    return out.withColumn("n_versions", F.col("n_saves")).select(*CURATION_COLUMNS)


def catalog_effort(versions: DataFrame, catalog: DataFrame, tz: str = "UTC") -> DataFrame:
    """Minutes of work behind every catalog entry, by ``basis``.

    ``measured``: the adjusted minutes of a model with two saves or more.  ``size``: for the others, a
    straight line through the logarithms of minutes and activities of the measured entries, at the
    entry's own number of activities.  ``typical``: the geometric mean of the measured minutes, where that
    number is missing or the measured entries do not give a line; NULL if nothing was measured.
    """
    minutes = session_effort(versions, gaps_min=(60,), tz=tz).select("model_id", "adj_min_60m")
    repeated = versions.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_saves")).where("n_saves > 1").select("model_id")
    entries = catalog.select("model_id", "n_activities").join(minutes.join(repeated, "model_id"), "model_id", "left")
    size, cost = F.ln(F.when(F.col("n_activities") >= 1, F.col("n_activities"))), F.ln("adj_min_60m")
    fitted = F.when(F.col("adj_min_60m").isNotNull(), size)
    line = entries.agg(F.regr_slope(cost, fitted).alias("slope"), F.regr_intercept(cost, fitted).alias("start"), F.avg(cost).alias("mean"),
                       F.min(fitted).alias("least"), F.max(fitted).alias("most")).first()
    has_line = F.lit(line["least"] != line["most"])
    basis = F.when(F.col("adj_min_60m").isNotNull(), "measured").when(has_line & size.isNotNull(), "size").otherwise("typical")
    estimate = lambda log: F.exp(log.cast("double"))
    return entries.select("model_id", "n_activities", basis.alias("basis"), F.coalesce(
        "adj_min_60m", F.when(has_line, estimate(F.lit(line["start"]) + F.lit(line["slope"]) * size)), estimate(F.lit(line["mean"]))).alias("effort_min"))
