"""Dense row numbers that do not funnel a large group into one task.

``row_number().over(Window.partitionBy(k).orderBy(...))`` sends every row of a key
to one task, and with no partition key the whole table goes to one task.  Here the
rows are range-partitioned on (key, order) instead, so a hot key is split across
tasks.  Each task numbers its rows in sorted order; a small table of per-task,
per-key counts turns those local positions into global ones.

The range-partitioned rows are read twice (for the counts and for the numbers), and
a range exchange samples its bounds each time it runs, so they are checkpointed
once into the session's checkpoint folder: both reads then see the same partitions,
and a lost executor cannot reshuffle them differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscope.session import ensure_checkpoint_dir

#: Versions of one model that are sorted together where their ordinals make the buckets.
SORTED_VERSIONS = 100_000

_PID = "__rk_pid"
_LOCAL = "__rk_local"
_FIRST = "__rk_first"
_OFFSET = "__rk_offset"
_COUNT = "__rk_count"


def _sort_exprs(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_row_number(
    df: DataFrame,
    order: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "row_no",
    base: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the position of each row within its ``partition_by`` group in ``order``.

    Positions start at ``base`` and are dense and unique.  ``order`` must be a total
    order within each group for the result to be deterministic.
    """
    keys = [F.col(k).asc() for k in partition_by] + _sort_exprs(order)
    n = _partitions(df, num_partitions)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        # monotonically_increasing_id is (partition << 33) + position in the partition.
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
        .checkpoint(eager=True)
    )
    group = [_PID, *partition_by]
    counts = ranged.groupBy(*group).agg(F.count(F.lit(1)).alias(_COUNT), F.min(_LOCAL).alias(_FIRST))
    before = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, _FIRST, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    if not partition_by:
        # One row per task: small by construction.
        offsets = F.broadcast(offsets)
    out = ranged.join(offsets, on=group, how="inner")
    pos = F.col(_OFFSET) + (F.col(_LOCAL) - F.col(_FIRST)) + F.lit(base)
    return out.withColumn(name, pos.cast("bigint")).drop(_PID, _LOCAL, _FIRST, _OFFSET)


def bucketed_total(df: DataFrame, bucket: Column, order: Sequence[str | Column], partition_by: Sequence[str] = (),
                   weight: str | None = None, name: str = "row_no", base: int = 0, descending: bool = False) -> DataFrame:
    """Add ``name``: the rows of the group up to and including this one, or the sum of their ``weight``, plus ``base``.

    For rows whose order follows a ``bucket`` of bounded size, such as the hour of a time: buckets rise
    with ``order``, or fall if ``descending``.  Each bucket is sorted on its own, and starts from what the
    buckets before it hold in all.  Nothing is sampled or written, so the same rows always get the
    same numbers.
    """
    marked = df.withColumn(_PID, bucket)
    group = [*partition_by, _PID]
    one = F.lit(1) if weight is None else F.col(weight)
    before = Window.partitionBy(*partition_by).orderBy(F.desc(_PID) if descending else F.asc(_PID)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = marked.groupBy(*group).agg(F.sum(one).alias(_COUNT)).select(*group, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    within = Window.partitionBy(*group).orderBy(*_sort_exprs(order)).rowsBetween(Window.unboundedPreceding, 0)
    total = marked.withColumn(_LOCAL, F.sum(one).over(within)).join(offsets, group)
    return total.withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + F.lit(base)).cast("bigint")).drop(_PID, _LOCAL, _OFFSET)


def latest_so_far(df: DataFrame, bucket: Column, order: str, partition_by: Sequence[str], value: str) -> DataFrame:
    """Replace ``value`` by the last one of the group, up to and including this row, that is not NULL.

    Buckets are as in :func:`bucketed_total`: each is sorted on its own and starts from what the ones before it left.
    """
    marked = df.withColumn(_PID, bucket)
    group = [*partition_by, _PID]
    left = F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias(_OFFSET)
    before = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy(*group).agg(left).withColumn(_OFFSET, F.last(_OFFSET, ignorenulls=True).over(before))
    within = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    known = marked.withColumn(value, F.last(value, ignorenulls=True).over(within)).join(carried, group)
    return known.withColumn(value, F.coalesce(value, _OFFSET)).drop(_PID, _OFFSET)


def running_total(
    df: DataFrame,
    order: Sequence[str | Column],
    weight: str,
    partition_by: Sequence[str] = (),
    name: str = "running_total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows of the group up to and including this one.

    Like :func:`dense_row_number`, rows are range-partitioned on (group, order) so a
    large group is split across tasks: each task sums its slice with a window over
    (task, group), and the totals of earlier tasks are added from a small table.
    """
    keys = [F.col(k).asc() for k in partition_by] + _sort_exprs(order)
    n = _partitions(df, num_partitions)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *keys)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    group = [_PID, *partition_by]
    local = Window.partitionBy(*group).orderBy(*_sort_exprs(order)).rowsBetween(Window.unboundedPreceding, 0)
    with_local = ranged.withColumn(_LOCAL, F.sum(weight).over(local))
    totals = ranged.groupBy(*group).agg(F.sum(weight).alias(_COUNT))
    before = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    if not partition_by:
        offsets = F.broadcast(offsets)
    out = with_local.join(offsets, on=group, how="inner")
    return out.withColumn(name, F.col(_OFFSET) + F.col(_LOCAL)).drop(_PID, _LOCAL, _OFFSET)
