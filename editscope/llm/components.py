"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.session import ensure_checkpoint_dir


def _to_smallest(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Join every neighbour of a node to the smallest one known around that node."""
    smallest = neighbours.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return edges.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node of its component, for nodes on an edge.

    ``edges`` has two columns of numbers; direction, repeats and self-loops do not matter.
    Every round ties all larger neighbours of a node to its smallest one, then the smaller ones,
    so long chains shrink fast and a node with many neighbours is never gathered in one task.
    Each round is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    first, second = edges.columns[:2]
    down = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a > b").distinct()
        smaller = _to_smallest(larger, larger)
        down = smaller.select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")) \
            .select("e.*").where("a > b").distinct().checkpoint()
        now = down.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .unionByName(down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
