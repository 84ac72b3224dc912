"""Near-duplicate documents by b-bit MinHash, confirmed on their full shingle sets.

1. Each document becomes the set of its distinct word shingles.  Equal sets form one class, so a
   text with thousands of copies is compared once.
2. Each class gets ``BANDS * ROWS`` minima.  Classes with the same minima in a whole band share a
   bucket.  Only the low ``BITS`` bits of each minimum are kept as its packed signature.
3. A bucket is named by its smallest class, and buckets with one name are merged.  A large group of
   similar texts, which shares most of its bands, is thus looked at a few times, not in every band.
4. Inside such a group, signatures estimate the similarity by bit counts, corrected for chance
   agreement; likely pairs are confirmed on the full sets.  Only links that join two so far
   separate parts leave the task, so a group of n texts sends n - 1 links at most, not all pairs.
   A group that is too large for a task is cut into blocks, and all pairs of blocks are compared.
5. The connected components of the links are the groups of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.llm import tokens as tk
from editscope.llm.components import connected_components
from editscope.session import ensure_checkpoint_dir

#: Texts with similarity 0.8 share no band with probability 3e-6, those with 0.85 with 2e-9.
BANDS, ROWS = 42, 6
BITS = 4
#: Shingles that one task compares with as many others.
BLOCK_SHINGLES = 1 << 20

_U64 = np.uint64
_HASHES = BANDS * ROWS
_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, (_HASHES, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, (_HASHES, 1), dtype=np.uint32)
_ROW_CODES = _rng.integers(0, 1 << 63, ROWS, dtype=np.uint64) * _U64(2) + _U64(1)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; a text with fewer words is one shingle."""
    out = []
    for block in tk.blocks(texts):
        found = tk.words(block, lower=True)
        n = np.where(found.counts > 0, np.maximum(found.counts - size + 1, 1), 0)
        document = np.repeat(np.arange(len(n)), n)
        starts = np.arange(n.sum()) - (np.cumsum(n) - n)[document] + found.bounds[:-1][document]
        hashes = tk.span_hashes(found.hashes, starts, np.minimum(starts + size, found.bounds[1:][document]))
        out += [np.unique(x) for x in np.split(hashes, np.cumsum(n)[:-1])]
    return out


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    out = np.full(_HASHES, (1 << 32) - 1, dtype=np.uint32)
    short = (shingles >> _U64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(out, (short[at:at + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=out)
    return out


def band_keys(low: np.ndarray) -> np.ndarray:
    """One number per band for each row of minima."""
    return tk.mix((low.reshape(len(low), BANDS, ROWS) * _ROW_CODES).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def pack_bits(low: np.ndarray) -> np.ndarray:
    """The low bits of each minimum: for each row, ``BITS`` planes of 64-bit words."""
    planes = np.stack([low >> np.uint32(k) & np.uint32(1) for k in range(BITS)], axis=1).astype(np.uint8)
    packed = np.packbits(planes, axis=2)
    return np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of a packed signature to others, chance agreement taken out."""
    differ = np.bitwise_count(np.bitwise_or.reduce(one ^ others, axis=1)).sum(axis=1)
    chance = 1 / (1 << BITS)
    return (1 - differ / _HASHES - chance) / (1 - chance)


def _digests(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that name a set, whatever its order."""
    return tuple(np.array([tk.mix(s ^ _U64(salt)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
                 for salt in (0, 0x5851F42D4C957F2D))


def _describe(shingle: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], shingle)
            one, two = _digests(sets)
            full = np.array([len(s) > 0 for s in sets], dtype=bool)
            low = np.array([minima(s) for s in sets], dtype=np.uint32).reshape(-1, _HASHES)
            keys = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(low).view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(one, mask=~full), pa.array(two, mask=~full), keys,
                 pa.array([x.tobytes() for x in pack_bits(low)], pa.binary())], ["id", "n", "set1", "set2", "keys", "bits"])

    return describe


class _Links:
    """Compares members of a group; keeps one link for every two parts that it joins."""

    def __init__(self, similarity: Fraction) -> None:
        self.similarity = similarity
        s = float(similarity)
        # Five standard deviations below the limit.
        self.likely = s - 5 * math.sqrt(s * (1 - s) / _HASHES) / (1 - 1 / (1 << BITS))

    def find(self, left: np.ndarray, right: np.ndarray, bits: np.ndarray, codes: list[np.ndarray], held: np.ndarray) -> list[tuple[int, int]]:
        """Links between the rows ``left`` and ``right``, which are the same or have none in common."""
        part = np.arange(len(codes))
        sizes = np.array([len(c) for c in codes])
        same = left is right
        out = []
        for k, x in enumerate(left):
            others = right[k + 1:] if same else right
            others = others[part[others] != part[x]]
            others = others[np.minimum(sizes[others], sizes[x]) >= float(self.similarity) * np.maximum(sizes[others], sizes[x]) - 1]
            others = others[estimate(bits[x], bits[others]) >= self.likely]
            if not len(others):
                continue
            held[codes[x]] = True
            n = sizes[others]
            shared = np.add.reduceat(held[np.concatenate([codes[y] for y in others])], np.cumsum(n) - n, dtype=np.int64)
            held[codes[x]] = False
            linked = others[self.similarity.denominator * shared >= self.similarity.numerator * (n + sizes[x] - shared)]
            for p in np.unique(part[linked]):
                out.append((x, linked[part[linked] == p][0]))
                part[part == p] = part[x]
        return out


def _link(shingle: int, similarity: Fraction):
    def link(table: pa.Table) -> pa.Table:
        nodes, first, place = np.unique(table["node"].to_numpy(), return_index=True, return_inverse=True)
        sets = shingle_sets(table["text"], shingle)
        one, two = _digests(sets)
        right_text = (one == table["set1"].to_numpy()) & (two == table["set2"].to_numpy())
        # Rows that share an id carry each other's texts too; those do not fit the class.
        first = np.full(len(nodes), -1)
        first[place[right_text]] = np.flatnonzero(right_text)
        values, codes = np.unique(np.concatenate([sets[k] for k in first]), return_inverse=True)
        codes = np.split(codes, np.cumsum([len(sets[k]) for k in first])[:-1])
        bits = np.frombuffer(b"".join(table["bits"].take(pa.array(first)).to_pylist()), dtype=np.uint64).reshape(len(nodes), BITS, -1)
        held = np.zeros(len(values), dtype=bool)
        buckets = table["buckets"].combine_chunks()
        member = np.repeat(place, buckets.value_lengths().to_numpy())
        pivots, block = (buckets.flatten().field(k).to_numpy() for k in range(2))
        low, high = (table[c][0].as_py() for c in ("low", "high"))
        order = np.argsort(pivots, kind="stable")
        links = _Links(similarity)
        found: list[tuple[int, int]] = []
        for rows in np.split(order, np.flatnonzero(np.diff(pivots[order])) + 1):
            left = np.unique(member[rows[block[rows] == low]])
            right = np.unique(member[rows[block[rows] == high]]) if low != high else left
            members = left if right is left else np.r_[left, right]
            local = np.arange(len(members))
            part = local[:len(left)]
            pairs = links.find(part, part if right is left else local[len(left):], bits[members], [codes[m] for m in members], held)
            found += [(members[a], members[b]) for a, b in pairs]
        ends = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[ends[:, 0]], "b": nodes[ends[:, 1]]})

    return link


def near_duplicates(documents: DataFrame, similarity: float = 0.8, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text",
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to) and ``kept`` (true for the document with that id).  Words are runs without ASCII
    white space, A-Z lower-cased.  A text with fewer words than a shingle counts as one shingle;
    texts without words, null ones included, are linked with nothing and kept.  Rows that share an
    id and a text are kept or dropped together.  Rows without an id follow all others: they are kept
    only where no row of their group has an id.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    limit = Fraction(str(similarity))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = documents.schema[id_col].dataType.simpleString()
    described = texts.mapInArrow(_describe(shingle), f"id {id_type}, n long, set1 long, set2 long, keys array<long>, bits binary").checkpoint()
    classes = described.where("n > 0").groupBy("set1", "set2").agg(
        F.min("id").alias("first_id"), F.first("n").alias("n"), F.first("keys").alias("keys"), F.first("bits").alias("bits")).checkpoint()
    classes = classes.withColumn("node", F.monotonically_increasing_id())

    entries = classes.select("node", "n", F.explode("keys").alias("key"))
    buckets = entries.groupBy("key").agg(F.min("node").alias("pivot"), F.count("node").alias("size")).where("size > 1")
    members = entries.join(buckets, "key").select("pivot", "node", "n").distinct().checkpoint()

    sizes = members.groupBy("pivot").agg(F.ceil(F.sum("n") / block_shingles).alias("blocks"), F.sum("n").alias("total"))
    tasks = max(1, math.ceil((members.agg(F.sum("n")).first()[0] or 0) / block_shingles), int(spark.conf.get("spark.sql.shuffle.partitions")))
    one_task = F.col("blocks") == 1
    places = members.join(sizes, "pivot").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("node", "pivot", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                F.when(one_task, F.pmod(F.xxhash64("pivot"), F.lit(tasks)) - tasks).otherwise(F.col("pivot")).alias("task"))
    # A text goes to a task once, with all its buckets there.
    places = places.repartition("node").groupBy("node", "task", "low", "high").agg(F.collect_list(F.struct("pivot", "block")).alias("buckets"))
    wanted = classes.select("node", "first_id", "set1", "set2", "bits").join(members.select("node").distinct(), "node")
    with_text = wanted.join(texts, F.col("first_id").eqNullSafe(F.col("id"))).drop("id", "first_id")
    links = places.join(with_text, "node").groupBy("task", "low", "high").applyInArrow(_link(shingle, limit), "a long, b long")

    roots = connected_components(links)
    grouped = classes.select("node", "set1", "set2", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("set1", "set2", "component_id")
    out = described.select("id", "n", "set1", "set2").join(named, ["set1", "set2"], "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      component.eqNullSafe(F.col("id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), similarity=0.85)
