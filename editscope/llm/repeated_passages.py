"""Substring deduplication over words: passages that an earlier document already holds go.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  A window goes if its
hash also occurs in a document with a smaller id (see ``chunks``), and overlapping windows
merge into maximal removal intervals.  Windows are judged on the input, so the order of
removals does not matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.llm import chunks as ck
from editscope.llm import tokens as tk


def _scan(table: pa.Table, text_col: str, ranks: np.ndarray, window: int):
    """Blocks with their words, and the grouped hashes of all windows of a chunk."""
    scanned, hashes, owners = [], [], []
    for block in tk.blocks(table[text_col]):
        found = tk.words(block)
        starts, document = tk.window_starts(found.counts, found.bounds, window)
        hashes.append(tk.span_hashes(found.hashes, starts, starts + window))
        owners.append(ranks[block.first + document])
        found.hashes = None
        scanned.append((block, found, starts))
    empty = np.zeros(0, dtype=np.int64)
    return scanned, ck.Grouped(np.concatenate([empty.astype(np.uint64), *hashes]), np.concatenate([empty, *owners]))


def _kept_text(block: tk.Block, found: tk.Words, kept: np.ndarray) -> pa.Array:
    """Each document's kept words joined by one space."""
    starts, ends, document = found.starts[kept], found.ends[kept], found.documents()[kept]
    more = np.r_[document[1:] == document[:-1], False] if len(document) else np.zeros(0, dtype=bool)
    lengths = ends - starts + more
    out_ends = np.cumsum(lengths)
    # Every kept word with the byte after it, which becomes the space.
    places = np.repeat(starts - (out_ends - lengths), lengths) + np.arange(lengths.sum())
    data = block.data[places]
    data[out_ends[more] - 1] = 0x20
    offsets = np.r_[0, out_ends][np.searchsorted(document, np.arange(len(block) + 1))]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(block), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.large_string()).cast(pa.string())


def remove_repeated_passages(documents: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                             keep: tuple[str, ...] = (), chunk_bytes: int = ck.CHUNK_BYTES, row_col: str | None = None) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller id.

    Returns one row per input row: the id, the columns named in ``keep``, ``n_words``,
    ``n_removed``, ``removed`` (maximal runs as word positions, end exclusive) and
    ``kept_text`` (remaining words joined by one space).  Words are runs without ASCII white
    space, compared as they are.  A null text has no words and gives an empty ``kept_text``.
    Texts shorter than a window lose nothing.  Rows that share an id count as one document:
    they do not remove words from each other.  Rows without an id precede all others.  With
    ``row_col``, a number that differs for every row and stays the same when the input is read
    again, such rows are documents of their own, one before the other.
    """
    carried = [c for c in dict.fromkeys((id_col, *keep)) if c != text_col] + ([text_col] if text_col in keep else [])
    narrow = documents.select(*dict.fromkeys((*carried, *([row_col] if row_col else []), text_col)))
    chunked, parts = ck.with_chunks(narrow, id_col, text_col, chunk_bytes, row_col)
    schema = ", ".join([*(f"`{c}` {narrow.schema[c].dataType.simpleString()}" for c in carried), "n_words long", "n_removed long",
                        "removed array<struct<start: long, end: long>>", "kept_text string"])

    def ranks(table: pa.Table) -> np.ndarray:
        return ck.id_ranks(table[id_col], table[row_col] if row_col else None)

    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, grouped = _scan(table, text_col, ranks(table), window)
        return ck.keys_table(key[0].as_py(), grouped.keys, parts)

    def cut(table: pa.Table, seen: pa.Table) -> pa.Table:
        scanned, grouped = _scan(table, text_col, ranks(table), window)
        repeated = grouped.in_smaller_document() | grouped.spread(ck.seen_bits(seen, grouped.keys, parts))
        out, at = [], 0
        for block, found, starts in scanned:
            gone = tk.covered(starts[repeated[at:at + len(starts)]], window, len(found.starts))
            at += len(starts)
            first, last, runs = tk.spans(gone, found.bounds)
            shift = np.repeat(found.bounds[:-1], np.diff(runs))
            before = np.r_[0, np.cumsum(gone)]
            own = table.slice(block.first, len(block)).select(carried)
            values = [pa.array(found.counts, pa.int64()), pa.array(np.diff(before[found.bounds]), pa.int64()),
                      ck.arrow_lists(first - shift, last - shift, runs), _kept_text(block, found, ~gone)]
            for name, value in zip(("n_words", "n_removed", "removed", "kept_text"), values):
                own = own.append_column(name, value)
            out.append(own)
        return pa.concat_tables(out)

    seen = ck.seen_earlier(chunked.groupBy(ck.CHUNK).applyInArrow(send, ck.KEYS_SCHEMA))
    return chunked.groupBy(ck.CHUNK).cogroup(seen.groupBy(ck.CHUNK)).applyInArrow(cut, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts before and after removing repeated 13-word passages, with a digest of what is left."""
    found = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
