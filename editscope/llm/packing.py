"""Pack tokenised documents into fixed-length training sequences with little padding.

The packing is planned on the histogram of piece lengths, which has at most ``capacity``
entries whatever the corpus size, and then applied to the pieces in parallel:

1. Linear grouping: large lengths, in descending order, form groups of equal cardinality and
   are rounded up to the largest of their group, so only a few sizes remain.
2. Configurations of these few sizes that fill a sequence best are chosen, each used as often as
   the counts allow.
3. The actual lengths of each group take the places of the rounded ones.
4. Small pieces fill the gaps, longest first, each into the tightest gap that holds it.

Coarse and fine groupings are tried and the shortest plan is kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editscope.llm.encode import default_tokenizer, encoder
from editscope.session import ensure_checkpoint_dir

#: Lengths above this share of a sequence count as large.
LARGE_SHARE = 0.125
GROUPS = (64, 1024, 8192)


@dataclass
class Bins:
    """``count`` sequences with the same contents: (length, how many) in order."""

    count: int
    gap: int
    contents: list[tuple[int, int]] = field(default_factory=list)

    def add(self, length: int, times: int, count: int) -> Bins:
        return Bins(count, self.gap - length * times, [*self.contents, (length, times)])


def _fullest(sizes: list[int], left: dict[int, int], capacity: int) -> dict[int, int]:
    """The configuration with the largest remaining size that fills a sequence best."""
    reached = {sizes[0]: {sizes[0]: 1}}
    for size in sizes:
        for total in sorted(reached):
            have = reached[total]
            spare = left[size] - have.get(size, 0)
            for times in range(1, min(spare, (capacity - total) // size) + 1):
                reached.setdefault(total + times * size, have | {size: have.get(size, 0) + times})
            if capacity in reached:
                return reached[capacity]
    return reached[max(reached)]


def _group_large(counts: dict[int, int], groups: int) -> list[tuple[int, list[list[int]]]]:
    """Equal-cardinality groups of lengths in descending order: (rounded length, [[length, count], ...])."""
    each = max(1, -(-sum(counts.values()) // groups))
    out: list[tuple[int, list[list[int]]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append((length, []))
                room = each
            take = min(left, room)
            out[-1][1].append([length, take])
            room -= take
            left -= take
    return out


def _place_large(counts: dict[int, int], capacity: int, groups: int) -> list[Bins]:
    members: dict[int, list[list[int]]] = {}
    for size, lengths in _group_large(counts, groups):
        members.setdefault(size, []).extend(lengths)
    left = {size: sum(n for _, n in lengths) for size, lengths in members.items()}
    bins = []
    while left:
        chosen = _fullest(sorted(left, reverse=True), left, capacity)
        times = min(left[size] // n for size, n in chosen.items())
        for size, n in chosen.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]
        places = [size for size, n in chosen.items() for _ in range(n)]
        while times:  # actual lengths take the places of the rounded ones
            # A length that fills several places of a sequence is shared out among them.
            heads = [members[size][-1] for size in places]
            run = min(min(n // sum(h is x for h in heads) for x in heads for n in [x[1]]), times)
            if not run:
                run, heads, taken = 1, [], {}
                for size in places:
                    at = len(members[size]) - 1
                    while taken.get((size, at), 0) >= members[size][at][1]:
                        at -= 1
                    taken[size, at] = taken.get((size, at), 0) + 1
                    heads.append(members[size][at])
            filled = Bins(run, capacity)
            for head in heads:
                filled = filled.add(head[0], 1, run)
                head[1] -= run
            bins.append(filled)
            times -= run
            for size in set(places):
                members[size] = [x for x in members[size] if x[1]]
    return bins


def _fit_small(bins: list[Bins], counts: dict[int, int], capacity: int) -> list[Bins]:
    by_gap: dict[int, list[Bins]] = {}
    for b in bins:
        by_gap.setdefault(b.gap, []).append(b)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for gap in range(length, capacity + 1):
            while left and by_gap.get(gap):
                b = by_gap[gap].pop()
                times = min(gap // length, left)
                full = min(b.count, left // times)
                for part in (b.add(length, times, full), Bins(b.count - full, b.gap, b.contents)):
                    if part.count:
                        by_gap.setdefault(part.gap, []).append(part)
                left -= times * full
        while left:
            times = min(capacity // length, left)
            b = Bins(0, capacity).add(length, times, left // times)
            by_gap.setdefault(b.gap, []).append(b)
            left -= times * b.count
    return [b for same in by_gap.values() for b in same]


def plan(counts: dict[int, int], capacity: int, groups: tuple[int, ...] = GROUPS) -> list[Bins]:
    """Sequences that hold all pieces of a length histogram; few, though not provably the fewest."""
    large = {k: n for k, n in counts.items() if k > capacity * LARGE_SHARE}
    small = {k: n for k, n in counts.items() if k not in large}
    return min((_fit_small(_place_large(large, capacity, g), small, capacity) for g in groups), key=lambda bins: sum(b.count for b in bins))


class Places:
    """Where the n-th piece of a length goes; as many entries as the plan has, whatever the corpus."""

    def __init__(self, bins: list[Bins]) -> None:
        used: dict[int, int] = {}
        rows = []
        sequence = 0
        for b in bins:
            offset = 0
            for length, times in b.contents:
                rows.append((length, used.get(length, 0), times, sequence, offset))
                used[length] = used.get(length, 0) + times * b.count
                offset += length * times
            sequence += b.count
        self.table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
        self.keys = (self.table[:, 0] << 44) + self.table[:, 1]

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first, times, sequence, offset = self.table[np.searchsorted(self.keys, (length << 44) + rank, side="right") - 1].T
        return sequence + (rank - first) // times, offset + (rank - first) % times * length


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Token ids of each document and a closing ``end_id``, cut into pieces of at most ``capacity``.

    Only longer documents are cut; all their pieces but the first are full.  Returns the id,
    ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids`` (32-bit
    little-endian).  A null or empty text gives the closing id alone.
    """
    id_type = documents.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            owner, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                stops = np.arange(len(tokens), 0, -capacity)[::-1]
                for k, stop in enumerate(stops):
                    begin = stops[k - 1] if k else 0
                    data = tokens[begin:stop].tobytes()
                    owner.append(row)
                    piece.append(k)
                    start.append(begin)
                    length.append(stop - begin)
                    crc.append(zlib.crc32(data))
                    if with_ids:
                        ids.append(data)
            columns = [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = [id_col, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def pack(pieces: DataFrame, capacity: int, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset``; sequences are gapless from 0.

    ``pieces`` needs ``length`` between 1 and ``capacity`` and columns that tell pieces apart.
    The pieces are checkpointed, since the plan and its application both read them.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.withColumn("__salt", F.pmod(F.xxhash64(*order), F.lit(int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))))
    pieces = pieces.checkpoint()
    counts = pieces.groupBy("length", "__salt").count()
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if not histogram:
        return pieces.select(*[c for c in pieces.columns if c != "__salt"], F.lit(0).cast("long").alias("sequence_id"),
                             F.lit(0).cast("long").alias("offset"))
    places = Places(plan(histogram, capacity))
    before = counts.select("length", "__salt", (F.sum("count").over(Window.partitionBy("length").orderBy("__salt")) - F.col("count")).alias("__before"))
    ranked = pieces.withColumn("__rank", F.row_number().over(Window.partitionBy("length", "__salt").orderBy(*order)) - 1) \
        .join(before, ["length", "__salt"]).withColumn("__rank", F.col("__rank") + F.col("__before"))
    columns = [c for c in pieces.columns if c != "__salt"]
    schema = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in columns) + ", sequence_id long, offset long"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch["length"].to_numpy(), batch["__rank"].to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                                             [*columns, "sequence_id", "offset"])

    return ranked.select(*columns, "__rank").mapInArrow(place, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 1,024 tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(token_pieces(documents, default_tokenizer(), end_id=2, capacity=1024), 1024)
