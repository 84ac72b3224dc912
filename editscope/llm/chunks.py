"""Find what also occurs in a document with a smaller id, without grouping rows by content.

Documents are cut into chunks by ranges of their id, so a smaller chunk holds only smaller
ids.  Each chunk sends every distinct key (a hash of a passage) once, however many of its
documents hold it, and gets one bit back: whether a smaller chunk has the key too.  A passage
that a third of all documents share thus travels once per chunk, and no task ever gathers its
holders.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes in a chunk; one task holds a chunk and a few numbers per word or sampled byte of it.
CHUNK_BYTES = 12 << 20

CHUNK, PART, KEYS, SEEN = "__chunk", "__part", "__keys", "__seen"
KEYS_SCHEMA = f"{CHUNK} int, {PART} int, {KEYS} binary"
SEEN_SCHEMA = f"{CHUNK} int, {PART} int, {SEEN} binary"

_U64 = np.uint64


def with_chunks(documents: DataFrame, id_col: str, text_col: str, chunk_bytes: int, row_col: str | None = None) -> tuple[DataFrame, int]:
    """Add the chunk number of each row, and count the chunks.

    Rows without an id go first.  There are at least as many chunks as shuffle partitions.  Rows
    that share an id share a chunk, unless ``row_col`` numbers them.
    """
    row_id = F.coalesce(F.col(id_col).cast("double"), F.lit(float("-inf")))
    size = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    wanted = max(math.ceil(size / chunk_bytes), int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if row_col:
        return _with_row_chunks(documents, id_col, row_col, wanted)
    ids = documents.select(row_id.alias("v")).where(F.col("v") > float("-inf"))
    cuts = sorted(set(ids.approxQuantile("v", [i / wanted for i in range(1, wanted)], 0.1 / wanted)))
    marked = documents.withColumn("__id", row_id)
    if not cuts:
        return marked.withColumn(CHUNK, F.lit(0)).drop("__id"), 1
    cutter = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="__id", outputCol="__cut")
    return cutter.transform(marked).withColumn(CHUNK, F.col("__cut").cast("int")).drop("__id", "__cut"), len(cuts) + 1


def _with_row_chunks(documents: DataFrame, id_col: str, row_col: str, wanted: int) -> tuple[DataFrame, int]:
    """Chunks by ranges of the id, where an id that fills several ranges has its rows dealt among them."""
    value = F.coalesce(F.col(id_col).cast("double"), F.lit(-sys.float_info.max))
    marked = documents.withColumn("__id", value)
    found = Counter(marked.approxQuantile("__id", [i / wanted for i in range(1, wanted)], 0.1 / wanted))
    if not found:
        return marked.withColumn(CHUNK, F.lit(0)).drop("__id"), 1
    ids = sorted(found)
    by_id = Bucketizer(splits=[float("-inf"), *ids, float("inf")], inputCol="__id", outputCol="__range")
    # A range begins with its smallest id: that id's rows take the first half of the range, all others its middle.
    share = F.pmod(F.xxhash64(row_col), F.lit(1 << 20)) / float(1 << 21)
    placed = by_id.transform(marked).withColumn("__place", F.col("__range") + F.when(F.col("__id").isin([v for v in ids if found[v] > 1]), share).otherwise(0.5))
    cuts = [k + j / (2 * found[v]) for k, v in enumerate(ids, 1) for j in range(found[v])]
    cutter = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="__place", outputCol="__cut")
    return cutter.transform(placed).withColumn(CHUNK, F.col("__cut").cast("int")).drop("__id", "__range", "__place", "__cut"), len(cuts) + 1


def part_bounds(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins in sorted keys; a part is an equal share of the key range."""
    return np.searchsorted(keys >> _U64(32), (np.arange(parts + 1, dtype=np.uint64) << _U64(32)) // _U64(parts))


def planes(values: np.ndarray) -> bytes:
    """Bytes of fixed-width numbers, all first bytes first: sorted numbers then compress well."""
    return np.ascontiguousarray(values.astype(values.dtype.newbyteorder(">")).view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(data: bytes, dtype: str) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    rows = np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T)
    return rows.view(np.dtype(dtype).newbyteorder(">")).ravel().astype(dtype)


def keys_table(chunk: int, keys: np.ndarray, parts: int) -> pa.Table:
    """One row for each part of a chunk's sorted distinct keys."""
    at = part_bounds(keys, parts)
    full = np.flatnonzero(np.diff(at))
    return pa.table({
        CHUNK: pa.array(np.full(len(full), chunk, dtype=np.int32)),
        PART: pa.array(full.astype(np.int32)),
        KEYS: pa.array([planes(keys[at[i]:at[i + 1]]) for i in full], type=pa.binary()),
    })


def _mark_seen(table: pa.Table) -> pa.Table:
    chunks = table[CHUNK].to_numpy()
    lists = [from_planes(x.as_py(), "u8") for x in table[KEYS]]
    sizes = np.array([len(x) for x in lists])
    keys, owner = np.concatenate(lists), np.repeat(chunks, sizes)
    order = np.argsort(keys)
    keys = keys[order]
    group = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    first = np.minimum.reduceat(owner[order], group)
    seen = np.empty(len(keys), dtype=bool)
    seen[order] = owner[order] > np.repeat(first, np.diff(np.r_[group, len(keys)]))
    ends = np.cumsum(sizes)
    return pa.table({
        CHUNK: table[CHUNK], PART: table[PART],
        SEEN: pa.array([np.packbits(seen[e - n:e]).tobytes() for e, n in zip(ends, sizes)], type=pa.binary()),
    })


def seen_earlier(keys: DataFrame) -> DataFrame:
    """For each chunk and part, a bit per key: a smaller chunk has the same key."""
    return keys.groupBy(PART).applyInArrow(_mark_seen, SEEN_SCHEMA)


def seen_bits(table: pa.Table, keys: np.ndarray, parts: int) -> np.ndarray:
    """The bits that came back for a chunk, in the order of its sorted distinct keys."""
    out = np.zeros(len(keys), dtype=bool)
    at = part_bounds(keys, parts)
    for part, bits in zip(table[PART].to_pylist(), table[SEEN].to_pylist()):
        n = at[part + 1] - at[part]
        out[at[part]:at[part + 1]] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=n).astype(bool)
    return out


class Grouped:
    """Equal keys of a chunk side by side, with the smallest document of each."""

    def __init__(self, keys: np.ndarray, documents: np.ndarray) -> None:
        self.order = np.argsort(keys)
        ordered = keys[self.order]
        starts = np.flatnonzero(np.r_[len(keys) > 0, ordered[1:] != ordered[:-1]])
        self.keys = ordered[starts]
        self.sizes = np.diff(np.r_[starts, len(keys)])
        self.first = np.minimum.reduceat(documents[self.order], starts) if len(keys) else documents[:0]
        self.documents = documents

    def spread(self, values: np.ndarray) -> np.ndarray:
        """One value per distinct key, back at every place that has the key."""
        out = np.empty(len(self.order), dtype=values.dtype)
        out[self.order] = np.repeat(values, self.sizes)
        return out

    def in_smaller_document(self) -> np.ndarray:
        return self.documents > self.spread(self.first)


def id_ranks(ids: pa.ChunkedArray, rows: pa.ChunkedArray | None = None) -> np.ndarray:
    """Rank of each row's id in its chunk; rows without an id rank first, equal ids alike or by their row numbers."""
    values = ids.cast(pa.int64())
    present = values.is_valid().to_numpy(zero_copy_only=False) if isinstance(values, pa.Array) else \
        np.concatenate([c.is_valid().to_numpy(zero_copy_only=False) for c in values.chunks] or [np.zeros(0, bool)])
    numbers = np.unique(values.fill_null(0).to_numpy(), return_inverse=True)[1] + 1
    ranks = np.where(present, numbers, 0)
    if rows is not None:
        ranks[np.lexsort((rows.to_numpy(), ranks))] = np.arange(len(ranks))
    return ranks


def arrow_lists(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """array<struct<start, end>> with the runs of each document."""
    runs = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)


def chain(parts: Iterator[pa.Table], schema: pa.Schema) -> pa.Table:
    tables = list(parts)
    return pa.concat_tables(tables) if tables else schema.empty_table()
