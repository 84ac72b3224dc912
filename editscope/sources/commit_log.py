"""Exported commit log: one record per commit.

A record is a header line ``@<sha>|<committer time>`` followed by change lines
``:<old mode> <new mode> <old oid> <new oid> <status><TAB><path>``.  Parsing runs on
each record with array functions, so it needs no shuffle; only the removal of
repeated records groups rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.functions.expressions import parse_instant

RECORD_SCHEMA = "record string"
CHANGE_TYPE = (
    "array<struct<old_mode:string,new_mode:string,old_oid:string,new_oid:string,status:string,path:string>>"
)

_HEADER = r"^@([0-9a-fA-F]{40})\|(.*)$"
_CHANGE_HEAD = r"^:\s*(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s*$"


def read_commit_log(spark: SparkSession, path: str) -> DataFrame:
    """The exported log as a table of ``record`` strings."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_commit_log_text(spark: SparkSession, path: str) -> DataFrame:
    """An exported log as text files, one commit per ``@``-headed record, as a table of ``record`` strings.

    Records are cut at a line feed followed by ``@``, which keeps the files
    splittable; the cut removes the ``@`` of every record but the first in each
    file, so it is put back.  Blank records are dropped.
    """
    raw = spark.read.option("lineSep", "\n@").text(path)
    rec = F.when(F.col("value").startswith("@"), F.col("value")).otherwise(F.concat(F.lit("@"), F.col("value")))
    return raw.where(F.trim("value") != "").select(F.regexp_replace(rec, "\n+$", "").alias("record"))


def _lines(record):
    # Split at LF and drop one trailing CR per line.
    return F.transform(F.split(record, "\n"), lambda line: F.regexp_replace(line, r"\r\z", ""))


def parse_commits(records: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per commit record: sha, commit_time, changes (array of change structs), valid, reason.

    ``valid`` is false when the header is not ``@`` plus 40 hex digits, ``|`` and a
    parsable time; such records belong in :func:`rejected_records`.
    """
    src = records.where(F.col("record").isNotNull())
    if distinct:
        src = src.dropDuplicates(["record"])
    lines = _lines(F.col("record"))
    header = F.element_at(lines, 1)
    sha = F.regexp_extract(header, _HEADER, 1)
    time_text = F.regexp_extract(header, _HEADER, 2)
    commit_time = parse_instant(time_text)
    body = F.filter(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), lambda ln: ln.startswith(":"))

    def change(ln):
        head = F.substring_index(ln, "\t", 1)
        tab = F.instr(ln, "\t")
        path = F.regexp_extract(ln, r"(?s)^[^\t]*\t(.*)$", 1)
        return F.struct(
            F.regexp_extract(head, _CHANGE_HEAD, 1).alias("old_mode"),
            F.regexp_extract(head, _CHANGE_HEAD, 2).alias("new_mode"),
            F.regexp_extract(head, _CHANGE_HEAD, 3).alias("old_oid"),
            F.regexp_extract(head, _CHANGE_HEAD, 4).alias("new_oid"),
            F.regexp_extract(head, _CHANGE_HEAD, 5).alias("status"),
            path.alias("path"),
            (head.rlike(_CHANGE_HEAD) & (tab > 0)).alias("ok"),
        )

    changes = F.transform(F.filter(F.transform(body, change), lambda c: c["ok"]), lambda c: c.dropFields("ok"))
    valid = (sha != "") & commit_time.isNotNull()
    reason = (
        F.when(sha == "", F.lit("header is not @<40 hex>|<time>"))
        .when(commit_time.isNull(), F.lit("commit time does not parse"))
    )
    return src.select(
        F.when(sha != "", sha).alias("sha"),
        commit_time.alias("commit_time"),
        changes.alias("changes"),
        valid.alias("valid"),
        reason.alias("reason"),
        F.col("record"),
    )


def valid_commits(commits: DataFrame) -> DataFrame:
    return commits.where("valid").select("sha", "commit_time", "changes")


def rejected_records(commits: DataFrame) -> DataFrame:
    """Records whose header does not parse, with the reason: the rejects table."""
    return commits.where(~F.col("valid")).select("record", "reason")


def change_rows(commits: DataFrame) -> DataFrame:
    """One row per change line of every valid commit (the commit-log scan)."""
    return valid_commits(commits).select(
        "sha", "commit_time", F.inline("changes")
    ).select("sha", "commit_time", "old_oid", "new_oid", "status", "path")
