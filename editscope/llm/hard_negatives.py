"""Hard negatives for contrastive training, by an exact vertical scan of the vectors.

For every anchor and each of its nearest vectors of the same label (its positives), the best vectors
of other labels are wanted whose score lies in a window below the positive's.  Vectors are held by
dimension.  An anchor reads the dimensions in the order of its own magnitudes, the largest first,
and adds up each vector's score.  What the dimensions still unread can add at least and at most
follows from their smallest and largest values; vectors that can no longer reach a window drop out
of the candidates.  Those that are left at the end have exact scores.

Spark cuts vectors and anchors into tiles and slabs and brings every tile together with every slab.
Only the best few finds of each meeting leave it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscope.session import ensure_checkpoint_dir

#: Vectors and anchors that meet in one task.
TILE_ROWS, SLAB_ROWS = 1 << 13, 1 << 13
#: Dimensions that are read before candidates are looked over again.
STEP = 8
#: Steps of a component of 1.
SCALE = 256


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Columns ``id``, ``label`` and ``vector``, its components as whole numbers of 1 / SCALE, rounded down.

    Rows without an id, a label or a vector, or with a component that is null or not finite, are left out.
    """
    number = lambda x: x.cast("double")
    usable = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(number(x)) < float("inf")), F.lit(False)))
    return vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable) \
        .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.transform(vector_col, lambda x: F.floor(SCALE * number(x))).alias("vector"))


def _columns(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors by dimension; missing dimensions are 0."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((dimensions, len(vectors)), dtype=np.int64)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[place, np.repeat(np.arange(len(sizes)), sizes)] = vectors.flatten().to_numpy()
    return out


class Tile:
    """Vectors by dimension, with the range of each dimension."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.least, self.greatest = (f(axis=1, initial=0) for f in (values.min, values.max))

    def scan(self, query: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the vectors that ``keep`` never dropped, given what each can score at least and at most."""
        order = np.argsort(-np.abs(query), kind="stable")
        ends = np.sort([query * self.least, query * self.greatest], axis=0)[:, order]
        rest = ends.sum(axis=1, keepdims=True) - np.cumsum(ends, axis=1)
        alive, scores = np.arange(self.values.shape[1]), np.zeros(self.values.shape[1], dtype=np.int64)
        values, own = self.values, slice(None)
        for at in range(0, len(order), STEP):
            for k in order[at:at + STEP]:
                scores += query[k] * values[k][own]
            low, high = rest[:, min(at + STEP, len(order)) - 1]
            kept = keep(scores + low, scores + high)
            if not kept.all():
                alive, scores = alive[kept], scores[kept]
                own = alive
            if not len(alive):
                break
        return alive, scores


def _best(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keep what may still be among the k best."""
    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= np.partition(low, -k)[-k] if len(low) > k else np.ones(len(low), dtype=bool)

    return keep


def _read(anchors: pa.Table, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors' vectors, and the tile's ids, labels (as numbers) and columns by ascending id; the anchors' labels."""
    dimensions = max(t["vector"].combine_chunks().value_lengths().to_numpy().max(initial=0) for t in (anchors, tile))
    tile = tile.sort_by("id")
    labels = pa.chunked_array([*tile["label"].chunks, *anchors["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
    return _columns(anchors["vector"], dimensions).T, np.array(tile["id"].to_pylist(), dtype=object), labels[:len(tile)], _columns(tile["vector"], dimensions), labels[len(tile):]


def _nearest_alike(positives: int):
    def search(anchors: pa.Table, tile: pa.Table) -> pa.Table:
        kind = anchors.schema.field("id").type
        found = {"id": [], "other": [], "score": []}
        if len(anchors) and len(tile):
            queries, ids, labels, columns, own_labels = _read(anchors, tile)
            for label in np.intersect1d(own_labels, labels):
                members = np.flatnonzero(labels == label)
                alike = Tile(np.ascontiguousarray(columns[:, members]))
                for q in np.flatnonzero(own_labels == label):
                    own = anchors["id"][int(q)].as_py()
                    # The anchor itself, and rows with its id, may be among the nearest.
                    wanted = positives + np.count_nonzero(ids[members] == own)
                    at, scores = alike.scan(queries[q], _best(wanted))
                    order = np.lexsort((at, -scores))[:wanted]
                    for k in order[ids[members[at[order]]] != own][:positives]:
                        for name, value in zip(found, (own, ids[members[at[k]]], scores[k])):
                            found[name].append(value)
        return pa.table({name: pa.array(values, t) for (name, values), t in zip(found.items(), (kind, kind, pa.int64()))})

    return search


def _in_windows(negatives: int, low: Fraction, high: Fraction):
    def search(anchors: pa.Table, tile: pa.Table) -> pa.Table:
        kind = anchors.schema.field("id").type
        found = {"id": [], "place": [], "other": [], "score": []}
        if len(anchors) and len(tile):
            queries, ids, labels, columns, own_labels = _read(anchors, tile)
            every = Tile(columns)
            for q, own in enumerate(anchors["positives"].to_pylist()):
                # Whole scores from low * p to high * p, for each positive's score p.
                windows = [(p["place"], math.ceil(low * p["score"]), math.floor(high * p["score"])) for p in own]
                windows = [w for w in windows if w[1] <= w[2]]
                if not windows:
                    continue
                floor, ceiling = min(w[1] for w in windows), max(w[2] for w in windows)
                at, scores = every.scan(queries[q], lambda least, most: (most >= floor) & (least <= ceiling))
                other = labels[at] != own_labels[q]
                at, scores = at[other], scores[other]
                order = np.lexsort((at, -scores))
                falling = -scores[order]
                for place, least, most in windows:
                    first, last = np.searchsorted(falling, -most), np.searchsorted(falling, -least, side="right")
                    for k in order[first:min(last, first + negatives)]:
                        for name, value in zip(found, (anchors["id"][q].as_py(), place, ids[at[k]], scores[k])):
                            found[name].append(value)
        return pa.table({name: pa.array(values, t) for (name, values), t in zip(found.items(), (kind, pa.int32(), kind, pa.int64()))})

    return search


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: float = 0.5, high: float = 0.95,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Return ``negatives`` rows for each anchor and each of its ``positives`` nearest vectors of the same label.

    A row has ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    Scores are inner products of components in whole steps of 1 / 256, rounded down; they have to fit in 64
    bits.  Negatives have another label and a score between ``low`` and ``high`` times the positive's.  Higher
    scores come first, equal ones by the smaller id.  An anchor with fewer vectors of either kind gets
    what there is.  Rows without an id, a label or a whole finite vector take no part; a shorter vector
    has zeros at its end.  Rows with the anchor's own id are not its positives.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = whole_vectors(vectors, id_col, vector_col, label_col)
    anchors = whole_vectors(vectors.where(is_anchor), id_col, vector_col, label_col)
    tiles, slabs = (max(1, math.ceil(df.count() / size)) for df, size in ((rows, TILE_ROWS), (anchors, SLAB_ROWS)))
    dealt = lambda df, n, name: df.withColumn(name, F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int"))
    copied = lambda df, n, name: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    tiled = copied(dealt(rows, tiles, "tile"), slabs, "slab").groupBy("slab", "tile")
    meet = lambda queries: copied(dealt(queries, slabs, "slab"), tiles, "tile").groupBy("slab", "tile").cogroup(tiled)

    id_type = vectors.schema[id_col].dataType.simpleString()
    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "other"))
    near = meet(anchors).applyInArrow(_nearest_alike(positives), f"id {id_type}, other {id_type}, score long") \
        .withColumn("place", best("id")).where(F.col("place") <= positives).checkpoint()

    windows = near.groupBy("id").agg(F.collect_list(F.struct("place", "score")).alias("positives"))
    found = meet(anchors.join(windows, "id")).applyInArrow(_in_windows(negatives, Fraction(str(low)), Fraction(str(high))), f"id {id_type}, place int, other {id_type}, score long") \
        .withColumn("rank", best("id", "place")).where(F.col("rank") <= negatives)
    named = near.select("id", "place", F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["id", "place"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
