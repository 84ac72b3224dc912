"""The sharded file store: one file per document, ``<2 chars>/<oid>.ttl``.

Tasks list the 256 folders and open the files themselves, so no list of files passes through Spark's
driver, empty documents are found too, and a load opens none but the new files.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from editscope.functions.expressions import git_blob_oid

DOCUMENT_SCHEMA = "blob_oid string, content binary, n_bytes bigint, oid_ok boolean, delivery bigint"


def open_store(store: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder, given as a path or an address, and the folder's path there."""
    if store.startswith(("/", "file:")):
        return pyarrow.fs.LocalFileSystem(), "/" + store.removeprefix("file:").strip("/")
    return pyarrow.fs.FileSystem.from_uri(store.rstrip("/"))


def stored_ids(spark: SparkSession, store: str) -> DataFrame:
    """``blob_oid`` of every document file; other files are ignored."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_store(store)
        for batch in batches:
            for number in batch["id"].to_pylist():
                shard = f"{number:02x}"
                names = [f.base_name for f in system.get_file_info(pyarrow.fs.FileSelector(f"{folder}/{shard}", allow_not_found=True))]
                found = [n[:40] for n in names if re.fullmatch(shard + r"[0-9a-f]{38}\.ttl", n)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["blob_oid"])

    return spark.range(256).mapInArrow(find, "blob_oid string")


def read_documents(ids: DataFrame, store: str) -> DataFrame:
    """``blob_oid`` and ``content`` of the given documents."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_store(store)
        for batch in batches:
            for oid in batch["blob_oid"].to_pylist():
                with system.open_input_stream(f"{folder}/{oid[:2]}/{oid}.ttl") as file:
                    yield pa.RecordBatch.from_arrays([pa.array([oid]), pa.array([file.read()], pa.binary())], ["blob_oid", "content"])

    # Folders differ in size; the files are spread evenly before they are opened.
    return ids.repartition("blob_oid").mapInArrow(read, "blob_oid string, content binary")


def load_new_documents(spark: SparkSession, store: str, table: str, delivery: int) -> DataFrame:
    """Add the files of ``store`` that no other delivery holds to the documents table; return the table.

    One row per file: ``blob_oid`` from its name, ``content``, ``n_bytes``, ``oid_ok`` (the name fits the
    content) and ``delivery``.  Each delivery has a folder of its own, which a repeated load replaces, so a
    load that was stopped neither loses nor repeats documents.
    """
    ids = stored_ids(spark, store)
    try:
        known = spark.read.schema(DOCUMENT_SCHEMA).parquet(table).where(F.col("delivery") != delivery)
        ids = ids.join(known.select("blob_oid"), "blob_oid", "left_anti")
    except AnalysisException:  # nothing loaded yet
        pass
    read_documents(ids, store).select(
        "blob_oid", "content", F.length("content").cast("bigint").alias("n_bytes"), (F.col("blob_oid") == git_blob_oid("content")).alias("oid_ok"),
    ).write.mode("overwrite").parquet(os.path.join(table, f"delivery={delivery}"))
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table)
