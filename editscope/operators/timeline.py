"""From commit changes to saves and numbered versions.

The row-level steps (window, deletions, bulk commits, path shape) are also
available at commit level, where a commit's fan-out is the size of a filtered
array inside its own row; :func:`select_saves` uses that form and needs no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscope.functions.expressions import java_quote, source_url, store_path
from editscope.operators.ranking import bucketed_total

SINCE = "2024-06-19T00:00:00Z"
PATH_PREFIX = "models/"
PATH_SUFFIX = ".ttl"
ID_PATTERN = "[0-9a-f]{16}"
BULK_THRESHOLD = 10
SOURCE_BASE = "https://raw.example.org/"


def _since(since: str | dt.datetime) -> Column:
    if isinstance(since, dt.datetime):
        return F.lit(since)
    return F.to_timestamp(F.lit(since))


def in_window(commit_time: Column, path: Column, since, prefix: str) -> Column:
    return (commit_time >= _since(since)) & path.startswith(prefix)


def is_deletion(status: Column, new_oid: Column) -> Column:
    """Status starting with D, or a new object id made only of zeros."""
    return F.coalesce(status.startswith("D"), F.lit(False)) | F.coalesce(new_oid.rlike("^0+$"), F.lit(False))


def native_path_regex(prefix: str = PATH_PREFIX, suffix: str = PATH_SUFFIX, id_pattern: str = ID_PATTERN) -> str:
    return f"^{java_quote(prefix)}({id_pattern}){java_quote(suffix)}$"


def changes_in_window(changes: DataFrame, since=SINCE, prefix: str = PATH_PREFIX) -> DataFrame:
    """Change rows at or after ``since`` whose path starts with ``prefix`` (case-sensitive)."""
    return changes.where(in_window(F.col("commit_time"), F.col("path"), since, prefix))


def drop_deletions(changes: DataFrame) -> DataFrame:
    """Drop rows that delete a file; a rename's addition row stays."""
    return changes.where(~is_deletion(F.col("status"), F.col("new_oid")))


def drop_bulk_commits(changes: DataFrame, threshold: int = BULK_THRESHOLD) -> DataFrame:
    """Keep rows of commits with at most ``threshold`` rows, adding ``fan_out``.

    Counts are a partial aggregate per commit joined back, so a commit touching a
    large share of all rows is split by the skew-join handling rather than sorted
    in one task.
    """
    fan = changes.groupBy("sha").agg(F.count(F.lit(1)).alias("fan_out"))
    kept = fan.where(F.col("fan_out") <= threshold)
    return changes.join(kept, "sha").select("sha", "commit_time", "new_oid", "status", "path", "fan_out")


def native_saves(changes: DataFrame, prefix: str = PATH_PREFIX, suffix: str = PATH_SUFFIX,
                 id_pattern: str = ID_PATTERN) -> DataFrame:
    """Saves: change rows naming a native model file; model id from the path."""
    rx = native_path_regex(prefix, suffix, id_pattern)
    return changes.where(F.col("path").rlike(rx)).select(
        F.regexp_extract("path", rx, 1).alias("model_id"), "sha", "commit_time", F.col("new_oid").alias("blob_oid")
    )


def _kept_changes(changes: Column, prefix: str) -> Column:
    return F.filter(changes, lambda c: c["path"].startswith(prefix) & ~is_deletion(c["status"], c["new_oid"]))


def select_saves(commits: DataFrame, since=SINCE, prefix: str = PATH_PREFIX, suffix: str = PATH_SUFFIX,
                 id_pattern: str = ID_PATTERN, threshold: int = BULK_THRESHOLD) -> DataFrame:
    """Saves straight from parsed commits: window, deletions, bulk commits, then path shape.

    The fan-out is counted inside each commit's row after deletions are gone and
    before the path-shape filter, so no shuffle is needed.
    """
    rx = native_path_regex(prefix, suffix, id_pattern)
    kept = _kept_changes(F.col("changes"), prefix)
    return (
        commits.where(F.col("commit_time") >= _since(since))
        .select("sha", "commit_time", kept.alias("kept"))
        .where(F.size("kept") <= threshold)
        .select("sha", "commit_time", F.explode("kept").alias("c"))
        .where(F.col("c.path").rlike(rx))
        .select(F.regexp_extract("c.path", rx, 1).alias("model_id"), "sha", "commit_time",
                F.col("c.new_oid").alias("blob_oid"))
    )


def commit_fan_out(commits: DataFrame, since=SINCE, prefix: str = PATH_PREFIX, suffix: str = PATH_SUFFIX,
                   id_pattern: str = ID_PATTERN, threshold: int = BULK_THRESHOLD) -> DataFrame:
    """One row per commit in the window: fan_out, is_bulk and the count of native paths.

    Where records of one commit differ, their changes count together.
    """
    rx = native_path_regex(prefix, suffix, id_pattern)
    kept = _kept_changes(F.col("changes"), prefix)
    return (
        commits.where(F.col("commit_time") >= _since(since))
        .select("sha", "commit_time", kept.alias("kept"))
        .groupBy("sha").agg(
            F.min("commit_time").alias("commit_time"), F.sum(F.size("kept")).alias("fan_out"),
            F.sum(F.size(F.filter("kept", lambda c: c["path"].rlike(rx)))).alias("n_native"))
        .select("sha", "commit_time", "fan_out", (F.col("fan_out") > threshold).alias("is_bulk"), "n_native")
    )


def stored_oids(blobs: DataFrame) -> DataFrame:
    """Distinct object ids present in the store (content column pruned)."""
    return blobs.select("blob_oid").where(F.col("blob_oid").isNotNull()).distinct()


def missing_blobs(saves: DataFrame, blobs: DataFrame) -> DataFrame:
    """Saves whose document is not stored, with the store path a fetcher should fill."""
    return saves.join(blobs.select("blob_oid"), "blob_oid", "left_anti").select(
        "model_id", "sha", "commit_time", "blob_oid", store_path("blob_oid").alias("store_path")
    )


def available_versions(saves: DataFrame, blobs: DataFrame) -> DataFrame:
    """Saves whose document is stored; repeated store rows do not repeat saves."""
    return saves.join(blobs.select("blob_oid"), "blob_oid", "left_semi").select(
        "model_id", "sha", "commit_time", "blob_oid"
    )


def blob_locations(saves: DataFrame, base: str = SOURCE_BASE) -> DataFrame:
    return saves.select(
        "model_id", "sha", "blob_oid", store_path("blob_oid").alias("store_path"),
        source_url(base, F.col("sha"), F.col("model_id")).alias("source_url"),
    )


def _period(seconds: int) -> Column:
    """Number of the period that a commit falls in, in any time zone the same."""
    return F.floor(F.unix_seconds("commit_time") / seconds)


def number_versions(usable: DataFrame, first_id: int = 0) -> DataFrame:
    """``version_id`` from ``first_id`` on, newest first; ties by sha, then model_id.

    Saves are sorted hour by hour, and each hour starts from the number of saves after it.
    """
    out = bucketed_total(usable, _period(3600), [F.desc("commit_time"), F.asc("sha"), F.asc("model_id"), F.asc("blob_oid")],
                         name="version_id", base=first_id - 1, descending=True)
    return out.select("version_id", "model_id", "sha", "commit_time", "blob_oid")


def version_ordinal(versions: DataFrame) -> DataFrame:
    """``ord``: 1-based position within the model by commit_time, then version_id.

    A busy model's versions are sorted day by day, so they need not fit in one task.
    """
    return bucketed_total(versions, _period(86400), ["commit_time", "version_id"], ["model_id"], name="ord")


def model_index(versions: DataFrame, first: int = 1) -> DataFrame:
    """Dense index of each model id in ascending binary order, from ``first`` on."""
    models = versions.select("model_id").distinct()
    return bucketed_total(models, F.substring("model_id", 1, 3), ["model_id"], name="model_idx", base=first - 1).select("model_id", "model_idx")
