"""The published catalog of qualifying models, one JSON object per entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

ENTRY_SCHEMA = "entry string"
JSON_FIELDS = (
    "id string, title string, status string, taxon_label string, number_of_activities bigint, "
    "length_of_longest_causal_association_path bigint, number_of_strongly_connected_components bigint, "
    "date_modified string"
)
CATALOG_SCHEMA = (
    "model_id string, title string, status string, taxon string, n_activities bigint, longest_path bigint, "
    "n_scc bigint, date_modified string"
)
ID_PREFIX = "model:"


def read_catalog_entries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENTRY_SCHEMA).parquet(path)


def _parsed(entries: DataFrame) -> DataFrame:
    # As the only element of an array, an entry cannot hide text after its object.
    e = F.col("entry")
    j = F.from_json(F.concat(F.lit("["), e, F.lit("]")), f"array<struct<{JSON_FIELDS}>>")
    return entries.select(e, F.when(F.size(j) == 1, F.get(j, 0)).alias("j"))


def parse_catalog(entries: DataFrame, id_prefix: str = ID_PREFIX) -> DataFrame:
    """One row per model_id: eight fields kept and renamed.

    Verbatim repeats count once; of different entries for one id, the greatest
    date_modified, then the greatest entry text, wins (a partial aggregate).
    """
    p = _parsed(entries).where("j.id is not null")
    prefix_rx = "^" + id_prefix.replace(".", "\\.")
    row = F.struct(
        F.col("j.date_modified").alias("date_modified"), F.col("entry"),
        F.col("j.title").alias("title"), F.col("j.status").alias("status"),
        F.col("j.taxon_label").alias("taxon"), F.col("j.number_of_activities").alias("n_activities"),
        F.col("j.length_of_longest_causal_association_path").alias("longest_path"),
        F.col("j.number_of_strongly_connected_components").alias("n_scc"),
    )
    best = (
        p.select(F.regexp_replace("j.id", prefix_rx, "").alias("model_id"), row.alias("r"))
        .groupBy("model_id").agg(F.max("r").alias("r"))
    )
    return best.select("model_id", "r.title", "r.status", "r.taxon", "r.n_activities", "r.longest_path",
                       "r.n_scc", "r.date_modified")


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Entries that are not JSON objects or have no id, with the reason."""
    p = _parsed(entries)
    reason = (F.when(F.col("j").isNull(), F.lit("not a JSON object"))
              .when(F.col("j.id").isNull(), F.lit("no id")))
    return p.select("entry", reason.alias("reason")).where(F.col("reason").isNotNull())


def load_catalog(spark: SparkSession, entries_path: str, copy_path: str | None = None,
                 refresh: bool = False) -> DataFrame:
    """The parsed catalog, kept as a Parquet copy at ``copy_path``.

    An existing copy is reused unless ``refresh`` is set; otherwise the entries are
    parsed, written to the copy (rejected entries beside it, in ``<copy>_rejects``),
    and the copy is read.
    """
    if copy_path is None:
        return parse_catalog(read_catalog_entries(spark, entries_path))
    if not refresh:
        try:
            return spark.read.parquet(copy_path)
        except AnalysisException:
            pass
    entries = read_catalog_entries(spark, entries_path)
    rejected_entries(entries).write.mode("overwrite").parquet(copy_path.rstrip("/") + "_rejects")
    parse_catalog(entries).write.mode("overwrite").parquet(copy_path)
    return spark.read.schema(CATALOG_SCHEMA).parquet(copy_path)
