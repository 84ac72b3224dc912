"""Document lengths in flat token files that have no index.

A file is a plain run of token ids, each document closed by an end-of-document id.  Files are cut
into blocks by their sizes alone.  Every block is read and searched for that id on its own, in one
vectorised comparison, so a file can be larger than any task's memory.  A
prefix scan over the blocks then tells each one where the document that it begins in started and
how many documents came before; only a few numbers per block take part in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editscope.session import ensure_checkpoint_dir

#: Tokens that are searched at once.
BLOCK_TOKENS = 1 << 20
#: Bytes of token files that one task reads, block by block.
TASK_BYTES = 128 << 20


def _open(path: str) -> pa.NativeFile:
    """A file under the name that Spark gives it, for reading at any place."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return pa.fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
    system, name = pa.fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
    return system.open_input_file(name)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder as ``path`` and ``length``, to be read in blocks.

    In a store that only Spark's own readers can open, the files come whole, as ``path`` and
    ``content``; each then has to fit in a task's memory.
    """
    files = spark.read.format("binaryFile").load(path)
    first = files.select("path").first()
    try:
        if first:
            _open(first.path).close()
    except (pa.ArrowException, OSError):
        return files.select("path", "content")
    return files.select("path", "length")


def document_token_counts(files: DataFrame, end_id: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: ``path``, ``document`` (from 0), ``start`` (its first token), ``n_tokens`` and ``closed``.

    ``files`` has a ``path`` and either the ``length`` in bytes, to read each block from there, or the ``content``.
    ``n_tokens`` leaves out the closing id, so neighbouring ids are documents of length 0.  Tokens
    after the last closing id form a document with ``closed`` false.  Empty and null files have
    none.  Ids are unsigned and little-endian; a part of an id at the end of a file is not a token.
    """
    apart = "content" not in files.columns
    total = F.floor((F.col("length") if apart else F.octet_length("content")) / token_bytes).cast("long")
    last = F.floor((total - 1) / block_tokens).cast("long")
    at = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last")))
    sized = files.withColumns({"total": total, "last": last}).where("total > 0")
    if apart:
        size = files.agg(F.sum("length")).first()[0] or 0
        tasks = max(math.ceil(size / TASK_BYTES), int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        blocks = sized.select("path", "total", "last", at.alias("block")).repartition(tasks, "path", "block")
    else:
        part = F.substring("content", (F.col("block") * block_tokens * token_bytes + 1).cast("int"), F.lit(block_tokens * token_bytes))
        blocks = sized.select("path", "total", "last", at.alias("block"), "content").withColumn("content", part)

    def read(path: str, block: int) -> pa.Buffer:
        with _open(path) as file:
            file.seek(block * block_tokens * token_bytes)
            return file.read_buffer(block_tokens * token_bytes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, block in enumerate(batch["block"].to_pylist()):
                raw = read(batch["path"][k].as_py(), block) if apart else batch["content"][k].as_buffer()
                tokens = np.frombuffer(raw, dtype=f"<u{token_bytes}", count=len(raw) // token_bytes)
                ends = np.flatnonzero(tokens == end_id) + block * block_tokens
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(k, 1) for c in ("path", "total", "last", "block")), pa.array([ends], pa.list_(pa.int64()))],
                                                 ["path", "total", "last", "block", "ends"])

    # The ends, a few bytes per document, are kept: the files are read once for the scan and the result.
    ensure_checkpoint_dir(files.sparkSession)
    found = blocks.mapInArrow(search, "path string, total long, last long, block long, ends array<long>").checkpoint()
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbers = found.select(F.col("path").alias("file"), F.col("block").alias("part"), F.size("ends").alias("n"), F.array_max("ends").alias("newest"))
    offsets = numbers.select("file", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                             F.coalesce(F.max("newest").over(earlier), F.lit(-1).cast("long")).alias("previous"))
    scanned = found.join(offsets, F.col("path").eqNullSafe(F.col("file")) & (F.col("block") == F.col("part")))
    # The end of the file closes what is left.
    newest = F.coalesce(F.array_max("ends"), F.col("previous"))
    open_end = (F.col("block") == F.col("last")) & (newest < F.col("total") - 1)
    stops = scanned.withColumn("stops", F.when(open_end, F.array_append("ends", F.col("total"))).otherwise(F.col("ends")))

    def document(stop, k):
        start = F.coalesce(F.get("stops", k - 1), F.col("previous")) + 1
        return F.struct((F.col("before") + k).alias("document"), start.alias("start"), (stop - start).alias("n_tokens"), (stop < F.col("total")).alias("closed"))

    return stops.select("path", F.inline(F.transform("stops", document)))
