"""The content-addressed document store: one row per stored object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.functions.expressions import git_blob_oid
from editscope.sources.document_files import read_documents, stored_ids

BLOB_SCHEMA = "blob_oid string, content binary"


def read_blobs(spark: SparkSession, path: str, placed: bool = False) -> DataFrame:
    """The stored objects; if ``placed``, each with its place in the files, ``stored_at``."""
    blobs = spark.read.schema(BLOB_SCHEMA).parquet(path)
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("stored_at")
    return blobs.select("blob_oid", "content", place) if placed else blobs


def read_blob_files(spark: SparkSession, root: str) -> DataFrame:
    """A store laid out as ``<2 chars>/<oid>.ttl`` files, read as (blob_oid, content)."""
    return read_documents(stored_ids(spark, root), root)


def distinct_blobs(blobs: DataFrame, oids: DataFrame | None = None) -> DataFrame:
    """One row per object id, or per id in ``oids``; stored copies of an object are identical, so any one will do.

    Where objects have a place (``stored_at``), the copy to keep is chosen by ids and places alone.  Contents
    then pass by a table of these and are never sorted, so a task needs no memory for them.
    """
    named = blobs.where(F.col("blob_oid").isNotNull())
    wanted = lambda df: df if oids is None else df.join(oids.select("blob_oid").distinct(), "blob_oid", "left_semi")
    if "stored_at" not in blobs.columns:
        return wanted(named.dropDuplicates(["blob_oid"]))
    first = wanted(named.groupBy("blob_oid").agg(F.min("stored_at").alias("stored_at")))
    return named.join(first.hint("shuffle_hash"), ["blob_oid", "stored_at"], "left_semi").select("blob_oid", "content")


def blob_scan(blobs: DataFrame) -> DataFrame:
    """Each distinct object with its byte length and whether its id matches its content."""
    return distinct_blobs(blobs).select(
        "blob_oid", "content", F.length("content").cast("bigint").alias("n_bytes"),
        (F.col("blob_oid") == git_blob_oid("content")).alias("oid_ok"),
    )


def documents_for(blobs: DataFrame, oids: DataFrame) -> DataFrame:
    """Distinct stored documents whose id is among ``oids`` (each parsed once however many saves use it)."""
    return distinct_blobs(blobs, oids)
