"""Benchmark decontamination with suffix arrays over the training text.

Each shard of documents gets a word-level suffix array, and every suffix of the benchmark's
items is binary-searched in it.  The matching range of the array lists all places where the
item's words stand verbatim.  Comparing ``window`` words is enough to decide a match.  Matches that
go on word by word in the same item make a longer one; :func:`longest_matches` says how long it is and
where it stands.

The benchmark side is indexed once per block of at most ``BLOCK_WORDS`` words and broadcast;
a larger benchmark is searched block by block, so what is broadcast never grows with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.llm import tokens as tk
from editscope.llm.chunks import Grouped
from editscope.session import ensure_checkpoint_dir

#: Most words of a benchmark that are indexed and broadcast together (about 60 MB).
BLOCK_WORDS = 1 << 20

#: Pairs of a document's and an item's place that are followed at once.
_PAIRS = 1 << 21
_BITS = 21
_PER_KEY = 3
_U64 = np.uint64


def _scan(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, letters and digits only and lower-cased, and each text's bounds."""
    hashes, bounds, at = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)], 0
    for block in tk.blocks(texts):
        found = tk.words(block, tk.ALPHANUMERIC, lower=True)
        hashes.append(found.hashes)
        bounds.append(found.bounds[1:] + at)
        at += len(found.hashes)
    return np.concatenate(hashes), np.concatenate(bounds)


def _keys(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """The next ``window`` word ids of each start, three to a number; 0 past the given length and in at least one spare place."""
    padded = np.r_[ids, np.zeros(window, dtype=ids.dtype)]
    out = np.zeros((window // _PER_KEY + 1, len(starts)), dtype=np.uint64)
    for k in range(window):
        word = np.where(k < lengths, padded[starts + k], 0).astype(np.uint64)
        out[k // _PER_KEY] |= word << _U64(_BITS * (_PER_KEY - 1 - k % _PER_KEY))
    return out


def _less(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise lexicographic a < b."""
    out = np.zeros(a.shape[1], dtype=bool)
    for x, y in zip(a[::-1], b[::-1]):
        out = (x < y) | ((x == y) & out)
    return out


def _first_not_below(suffixes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Binary search of every wanted key among sorted suffix keys."""
    low = np.zeros(wanted.shape[1], dtype=np.int64)
    high = np.full(wanted.shape[1], suffixes.shape[1], dtype=np.int64)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        below = _less(suffixes[:, np.minimum(middle, suffixes.shape[1] - 1)], wanted) & open_
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


class TestSuffixes:
    """Distinct windows of some benchmark items, ready to be searched in a shard."""

    __test__ = False

    def __init__(self, names: list[str], texts: pa.Array, window: int) -> None:
        hashes, bounds = _scan(texts)
        self.window, self.names = window, np.array(names, dtype=object)
        self.vocabulary = np.unique(hashes)
        counts = np.diff(bounds)
        sizes = np.minimum(counts, window)
        n = np.where(counts > 0, counts - sizes + 1, 0)
        item = np.repeat(np.arange(len(counts)), n)
        starts = np.arange(n.sum()) - (np.cumsum(n) - n)[item] + bounds[:-1][item]
        self.shortest = int(sizes[counts > 0].min(initial=window))
        keys = _keys(self.word_ids(hashes), starts, sizes[item], window)
        distinct, place = np.unique(keys.T, axis=0, return_inverse=True) if len(starts) else (keys.T, starts)
        self.low = np.ascontiguousarray(distinct.T)
        by_window = np.argsort(place.ravel(), kind="stable")
        # Places in the items, by number: neighbours in an item have neighbouring numbers.
        self.places, self.place_windows, self.place_items = by_window, place.ravel(), item
        self.place_starts = starts - bounds[:-1][item]
        self.items = item[by_window]
        self.item_bounds = np.searchsorted(place.ravel()[by_window], np.arange(len(distinct) + 1))
        self.lengths = sizes[self.items[self.item_bounds[:-1]]]
        # Past the window's end, the largest key instead of the smallest; no word has that number.
        self.high = self.low.copy()
        for k in range(self.low.shape[0] * _PER_KEY):
            rest = np.where(k < self.lengths, 0, (1 << _BITS) - 1).astype(np.uint64)
            self.high[k // _PER_KEY] |= rest << _U64(_BITS * (_PER_KEY - 1 - k % _PER_KEY))

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """1 and up for the benchmark's words, 0 for others."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place in a shard where a window stands: first word, and the window's number."""
        ids = self.word_ids(hashes)
        known = np.r_[0, np.cumsum(ids > 0)]
        starts, document = tk.window_starts(np.diff(bounds), bounds, self.shortest)
        # No benchmark suffix can match where a word it lacks comes too soon.
        possible = known[starts + self.shortest] - known[starts] == self.shortest
        starts, document = starts[possible], document[possible]
        if not len(starts) or not len(self.lengths):
            return np.zeros((2, 0), dtype=np.int64)
        keys = _keys(ids, starts, bounds[1:][document] - starts, self.window)
        order = np.lexsort(keys[::-1])
        suffixes = keys[:, order]
        first, last = _first_not_below(suffixes, self.low), _first_not_below(suffixes, self.high)
        n = last - first
        which = np.repeat(np.arange(len(n)), n)
        return starts[order[np.arange(n.sum()) - (np.cumsum(n) - n)[which] + first[which]]], which


    def longest(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Document, item, place in either and length of the longest match of every document with every item."""
        at, which = self.search(hashes, bounds)
        full = np.full(len(hashes) + 2, -1)  # the window that starts at each word, one place further on
        whole = self.lengths[which] == self.window
        full[at[whole] + 1] = which[whole]
        document = np.searchsorted(bounds, at, side="right") - 1
        item = np.r_[-1, self.place_items, -1]
        windows = np.r_[-2, self.place_windows, -2]
        n = np.diff(self.item_bounds)[which]
        edges: list[list[np.ndarray]] = [[np.zeros((3, 0), dtype=np.int64)], [np.zeros((3, 0), dtype=np.int64)]]
        for a, b in _slices(n, _PAIRS):
            hit = np.repeat(np.arange(a, b), n[a:b])
            place = self.places[np.arange(len(hit)) - np.repeat(np.cumsum(n[a:b]) - n[a:b], n[a:b]) + self.item_bounds[which[hit]]]
            for found, step in zip(edges, (-1, 1)):
                # A match begins, or ends, where the neighbouring words do not match in the same item.
                beside = at[hit] + step
                inside = (beside >= bounds[document[hit]]) & (beside < bounds[document[hit] + 1]) & (item[place + 1 + step] == item[place + 1])
                goes_on = inside & (windows[place + 1 + step] == full[beside + 1])
                found.append(np.stack([document[hit], place, at[hit]])[:, ~goes_on])
        first, last = (np.concatenate(x, axis=1) for x in edges)
        # In order of document, offset between both places, and place, every beginning stands beside its end.
        first, last = (x[:, np.lexsort((x[2], x[2] - x[1], x[0]))] for x in (first, last))
        length = last[2] - first[2] + self.lengths_of(first[1])
        owner = self.place_items[first[1]]
        order = np.lexsort((first[1], first[2], -length, owner, first[0]))
        key = np.stack([first[0], owner])[:, order]
        best = order[np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)]] if len(order) else order
        return first[0][best], owner[best], first[2][best] - bounds[:-1][first[0][best]], self.place_starts[first[1][best]], length[best]

    def lengths_of(self, places: np.ndarray) -> np.ndarray:
        """Words of the windows at some places of the items."""
        return self.lengths[self.place_windows[places]]


def _slices(counts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``counts`` that add up to about ``size``."""
    part = (np.cumsum(counts) - counts) // size
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(counts)]
    return ((int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:]) if b > a)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int, block_words: int) -> Iterator[TestSuffixes]:
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("name"), F.col(text_col).alias("text")) \
        .where(F.col("text").isNotNull())
    # A word takes two bytes at least, its separator included.
    size = items.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    n = max(1, math.ceil(size / block_words))
    for k in range(n):
        part = items if n == 1 else items.where(F.pmod(F.xxhash64("name", "text"), F.lit(n)) == k)
        table = part.toArrow()
        yield TestSuffixes(table["name"].to_pylist(), table["text"], window)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 13, text_col: str = "text",
                      item_col: str = "item_id", benchmark_text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find verbatim passages of benchmark items in documents.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  Every
    ``window`` consecutive words of an item are searched; a shorter item is searched whole, and
    one without words matches nothing.  Adds to each document ``n_words``, ``n_hit`` (words
    inside any match), ``matches`` (maximal runs of such words as word positions, end exclusive)
    and ``items`` (ids of the matched items as sorted strings, each once; a missing id is '').
    Columns of the input with these names are replaced.  A null text has no words.
    """
    own = ("n_words", "n_hit", "matches", "items")
    carried = [c for c in documents.columns if c not in own]
    schema = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in carried)
    added = "n_words long, n_hit long, matches array<struct<start: long, end: long>>, items array<string>"
    out = documents.select(*carried)
    for number, suffixes in enumerate(_blocks(benchmark, item_col, benchmark_text_col, window, block_words)):
        if number:  # one block's index at a time in a task's memory
            ensure_checkpoint_dir(documents.sparkSession)
            out = out.checkpoint()
        out = out.mapInArrow(_matcher(documents.sparkSession.sparkContext.broadcast(suffixes), text_col, carried), f"{schema}, {added}")
    return out


def longest_matches(documents: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", benchmark_text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The longest verbatim match of each document with each benchmark item that it shares a passage with.

    Words and passages are those of :func:`benchmark_matches`.  Returns the document's id, ``item`` (a missing
    id is ''), ``start`` and ``item_start`` (first word of the match in either, from 0) and ``length`` in words.
    Of equally long matches, the first in the document counts, then the first in the item.  Repeated rows
    of either table give rows of their own.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = None
    for suffixes in _blocks(benchmark, item_col, benchmark_text_col, window, block_words):
        shared = documents.sparkSession.sparkContext.broadcast(suffixes)
        found = texts.mapInArrow(_longest(shared), f"id {kind}, item string, start long, item_start long, length long")
        out = found if out is None else out.unionByName(found)
    return out.withColumnRenamed("id", id_col)


def _longest(shared: Broadcast[TestSuffixes]):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, item, *numbers = shared.value.longest(*_scan(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(document)), pa.array(shared.value.names[item], pa.string()), *map(pa.array, numbers)],
                                             ["id", "item", "start", "item_start", "length"])

    return match


def _matcher(shared: Broadcast[TestSuffixes], text_col: str, carried: list[str]):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = shared.value
        for batch in batches:
            hashes, bounds = _scan(batch[text_col])
            at, which = suffixes.search(hashes, bounds)
            edges = np.bincount(at, minlength=len(hashes) + 1) - np.bincount(at + suffixes.lengths[which], minlength=len(hashes) + 1)
            before = "items" in batch.schema.names
            if before:  # matches of earlier benchmark blocks
                runs = batch["matches"]
                row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
                flat = runs.flatten()
                for name, sign in (("start", 1), ("end", -1)):
                    np.add.at(edges, flat.field(name).to_numpy() + bounds[:-1][row], sign)
            hit = np.cumsum(edges[:-1]) > 0
            first, last, counts = tk.spans(hit, bounds)
            shift = np.repeat(bounds[:-1], np.diff(counts))
            runs = pa.StructArray.from_arrays([pa.array(first - shift), pa.array(last - shift)], ["start", "end"])
            total = np.r_[0, np.cumsum(hit)][bounds]
            yield pa.RecordBatch.from_arrays([
                *(batch[c] for c in carried), pa.array(np.diff(bounds)), pa.array(np.diff(total)),
                pa.ListArray.from_arrays(pa.array(counts, pa.int32()), runs),
                pa.array(_items(suffixes, np.searchsorted(bounds, at, side="right") - 1, which, len(batch), batch["items"] if before else None),
                         pa.list_(pa.string()))], [*carried, "n_words", "n_hit", "matches", "items"])

    return match


def _items(suffixes: TestSuffixes, document: np.ndarray, which: np.ndarray, n: int, before: pa.Array | None) -> list[list[str]]:
    found: list[set[str]] = [set(x) for x in before.to_pylist()] if before is not None else [set() for _ in range(n)]
    pairs = Grouped(document.astype(np.uint64) << _U64(32) | which.astype(np.uint64), document).keys
    for pair in pairs.tolist():
        window = pair & 0xFFFFFFFF
        found[pair >> 32].update(suffixes.names[suffixes.items[suffixes.item_bounds[window]:suffixes.item_bounds[window + 1]]])
    return [sorted(x) for x in found]


def is_contaminated() -> F.Column:
    """At least a twentieth of the words stand in a benchmark match."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's overlap with the benchmark, and whether it has to go."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_matches(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "matches")
