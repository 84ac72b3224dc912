"""Exact substring deduplication over bytes, by hashes of half windows and of pairs of them.

A suffix array would order every byte position; only positions that share their first
``window`` bytes with an earlier document matter here.  Two lookups find them:

1. Positions are named by a hash of their first ``half`` bytes.  Every window is represented by the
   smallest such hash inside it, so equal windows have equal representatives, and neighbouring
   windows with the same one form a run that travels as a single entry.  Runs whose hash is
   unique are finished: nothing in them repeats.  Runs that an earlier chunk holds in full
   are finished too: all of it repeats.
2. The windows of the remaining runs are named by pairs of hashes, ``window - half`` apart,
   which cover their full length, and are looked up in earlier chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.llm import chunks as ck
from editscope.llm import tokens as tk

_ROUND = "__round"
_U64 = np.uint64


@dataclass
class Runs:
    """Neighbouring windows with one representative: starts ``first`` to ``last``, end exclusive."""

    first: np.ndarray
    last: np.ndarray
    rank: np.ndarray
    content: np.ndarray


def _smallest_within(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbours, by doubling."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _runs(block: tk.Block, window: int, half: int) -> Runs:
    sizes = np.diff(block.offsets)
    starts, document = tk.window_starts(sizes, block.offsets, window)
    if not len(starts):
        return Runs(starts, starts, starts.astype(np.uint64), starts.astype(np.uint64))
    rolling = tk.byte_hashes(block)
    rank = _smallest_within(rolling.every(half), window - half + 1)[starts]
    new = np.flatnonzero(np.r_[True, (rank[1:] != rank[:-1]) | (document[1:] != document[:-1])])
    first, last = starts[new], starts[np.r_[new[1:], len(starts)] - 1] + 1
    return Runs(first, last, tk.mix(rank[new]), rolling.spans(first, last + window - 1))


def _expand(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions of the ranges, in order."""
    sizes = last - first
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Chunk:
    """The runs of a chunk, grouped by content, and what the rounds say of them."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, window: int, half: int) -> None:
        self.window, self.half = window, half
        ranks = ck.id_ranks(table[id_col])
        self.blocks = [(b, _runs(b, window, half)) for b in tk.blocks(table[text_col])]
        self.documents = [ranks[b.first + np.searchsorted(b.offsets, r.first, side="right") - 1] for b, r in self.blocks]
        join = lambda parts, kind: np.concatenate([np.zeros(0, dtype=kind), *parts])
        self.grouped = ck.Grouped(join([r.content for _, r in self.blocks], np.uint64), join(self.documents, np.int64))
        rank = join([r.rank for _, r in self.blocks], np.uint64)
        heads = self.grouped.order[np.cumsum(self.grouped.sizes) - self.grouped.sizes]
        self.rank = rank[heads]
        self.by_rank = np.argsort(self.rank)

    def entries(self, chunk: int, parts: int) -> pa.Table:
        """One row per part: rank prefixes and content hashes of the chunk's distinct runs."""
        rank, content = self.rank[self.by_rank], self.grouped.keys[self.by_rank]
        at = ck.part_bounds(rank, parts)
        full = np.flatnonzero(np.diff(at))
        shift = _U64(((1 << 32) // parts + 1).bit_length())
        rows = []
        for i in full:
            inside = (rank[at[i]:at[i + 1]] - _U64(((int(i) << 32) // parts) << 32)) >> shift
            rows.append(ck.planes(inside.astype(np.uint32)) + ck.planes(content[at[i]:at[i + 1]]))
        return pa.table({ck.CHUNK: pa.array(np.full(len(full), chunk, dtype=np.int32)), ck.PART: pa.array(full.astype(np.int32)),
                         ck.KEYS: pa.array(rows, type=pa.binary())})

    def settle(self, seen: pa.Table, parts: int) -> None:
        """Per block, which runs repeat in full and which need a look at each window."""
        at = ck.part_bounds(self.rank[self.by_rank], parts)
        earlier, shared = np.zeros((2, len(self.rank)), dtype=bool)
        for part, bits in zip(seen[ck.PART].to_pylist(), seen[ck.SEEN].to_pylist()):
            here = self.by_rank[at[part]:at[part + 1]]
            flags = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=2 * len(here)).astype(bool)
            earlier[here], shared[here] = flags[:len(here)], flags[len(here):]
        whole = self.grouped.in_smaller_document() | self.grouped.spread(earlier)
        some = self.grouped.spread(shared) & ~whole
        cuts = np.cumsum([len(r.first) for _, r in self.blocks])[:-1]
        self.whole, self.open = np.split(whole, cuts), np.split(some, cuts)

    def windows(self) -> ck.Grouped:
        """Windows of the open runs, named by the pair of ranks that covers them."""
        names, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for (block, runs), documents, some in zip(self.blocks, self.documents, self.open):
            if some.any():
                starts = _expand(runs.first[some], runs.last[some])
                rolling = tk.byte_hashes(block)
                left = rolling.spans(starts, starts + self.half)
                right = rolling.spans(starts + self.window - self.half, starts + self.window)
                names.append(tk.mix(left * _U64(0x9E3779B97F4A7C15) + right))
                owners.append(np.repeat(documents[some], (runs.last - runs.first)[some]))
        return ck.Grouped(np.concatenate(names), np.concatenate(owners))


def _settle_runs(table: pa.Table) -> pa.Table:
    """For each run sent: is its content in a smaller chunk; has its rank other contents too."""
    sizes = [len(x.as_py()) // 12 for x in table[ck.KEYS]]
    raw = [x.as_py() for x in table[ck.KEYS]]
    rank = np.concatenate([ck.from_planes(x[:4 * n], "u4") for x, n in zip(raw, sizes)])
    content = np.concatenate([ck.from_planes(x[4 * n:], "u8") for x, n in zip(raw, sizes)])
    grouped = ck.Grouped(content, np.repeat(table[ck.CHUNK].to_numpy(), sizes))
    heads = grouped.order[np.cumsum(grouped.sizes) - grouped.sizes]
    _, place, holders = np.unique(rank[heads], return_inverse=True, return_counts=True)
    earlier, shared = grouped.in_smaller_document(), grouped.spread(holders[place] > 1)
    ends = np.cumsum(sizes)
    bits = [np.packbits(np.r_[earlier[e - n:e], shared[e - n:e]]).tobytes() for e, n in zip(ends, sizes)]
    return pa.table({ck.CHUNK: table[ck.CHUNK], ck.PART: table[ck.PART], ck.SEEN: pa.array(bits, type=pa.binary())})


def remove_repeated_bytes(documents: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                          chunk_bytes: int = ck.CHUNK_BYTES) -> DataFrame:
    """Remove each byte covered by a ``window``-byte string that also starts in a document with a smaller id.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``removed`` (maximal
    runs as byte positions, end exclusive) and ``kept`` (remaining bytes; a cut may fall inside
    a character).  A null text is empty.  Matches never cross documents, and strings are judged
    on the input.  Rows that share an id count as one document; rows without an id come first.
    """
    half = (window + 1) // 2
    chunked, parts = ck.with_chunks(documents.select(id_col, text_col), id_col, text_col, chunk_bytes)
    load = lambda table: Chunk(table, id_col, text_col, window, half)

    def send_runs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return load(table).entries(key[0].as_py(), parts)

    def send_windows(key: tuple[pa.Scalar, ...], table: pa.Table, seen: pa.Table) -> pa.Table:
        chunk = load(table)
        chunk.settle(seen, parts)
        return ck.keys_table(key[0].as_py(), chunk.windows().keys, parts)

    def cut(table: pa.Table, seen: pa.Table) -> pa.Table:
        rounds = seen[_ROUND].to_numpy()
        chunk = load(table)
        chunk.settle(seen.filter(pa.array(rounds == 1)), parts)
        windows = chunk.windows()
        repeated = windows.in_smaller_document() | windows.spread(ck.seen_bits(seen.filter(pa.array(rounds == 2)), windows.keys, parts))
        out, at = [], 0
        for (block, runs), whole, some in zip(chunk.blocks, chunk.whole, chunk.open):
            single = _expand(runs.first[some], runs.last[some])
            edges = np.zeros(len(block.data) + 1, dtype=np.int64)
            starts = np.r_[runs.first[whole], single[repeated[at:at + len(single)]]]
            ends = np.r_[runs.last[whole] - 1, single[repeated[at:at + len(single)]]] + window
            at += len(single)
            edges += np.bincount(starts, minlength=len(edges)) - np.bincount(ends, minlength=len(edges))
            gone = np.cumsum(edges[:-1]) > 0
            first, last, counts = tk.spans(gone, block.offsets)
            shift = np.repeat(block.offsets[:-1], np.diff(counts))
            before = np.r_[0, np.cumsum(gone)][block.offsets]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(block), [
                None, pa.py_buffer(block.offsets - before), pa.py_buffer(np.ascontiguousarray(block.data[~gone]))]).cast(pa.binary())
            out.append(pa.table({
                id_col: table[id_col].slice(block.first, len(block)), "n_bytes": pa.array(np.diff(block.offsets), pa.int64()),
                "n_removed": pa.array(np.diff(before), pa.int64()), "removed": ck.arrow_lists(first - shift, last - shift, counts), "kept": kept}))
        return pa.concat_tables(out)

    by_chunk = chunked.groupBy(ck.CHUNK)
    runs = by_chunk.applyInArrow(send_runs, ck.KEYS_SCHEMA).groupBy(ck.PART).applyInArrow(_settle_runs, ck.SEEN_SCHEMA)
    windows = ck.seen_earlier(by_chunk.cogroup(runs.groupBy(ck.CHUNK)).applyInArrow(send_windows, ck.KEYS_SCHEMA))
    seen = runs.withColumn(_ROUND, F.lit(1)).unionByName(windows.withColumn(_ROUND, F.lit(2)))
    id_type = documents.schema[id_col].dataType.simpleString()
    return by_chunk.cogroup(seen.groupBy(ck.CHUNK)).applyInArrow(
        cut, f"`{id_col}` {id_type}, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes before and after removing repeated 50-byte strings, with a digest of what is left."""
    found = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
