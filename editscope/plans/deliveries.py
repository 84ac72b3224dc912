"""A history store that grows by deliveries of commits.

The store has three tables.  ``triples`` only ever gains the triples of new versions.  ``versions`` and
``models`` gain the rows of every model with new saves; a model's current rows are those of its latest
delivery, so models without new saves stay as stored.

A table is cut into parts by delivery, and each part into buckets of models.  A delivery reads and
writes the buckets of the models it touches and no others.  After every ``MERGED`` deliveries, all
parts so far are written once more as a single one, without the rows that later ones replaced, so
that reading never has to open more than ``MERGED`` + 1 parts.  The parts that went into it stay
where they are; nothing reads them any more once the next delivery is done.  A delivery that is run
again replaces its own parts only.
"""

from __future__ import annotations

import os
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.operators import annotations as ann
from editscope.operators import diff, timeline
from editscope.operators.ranking import bucketed_total
from editscope.plans.history import EditHistory

#: Groups of models that are stored and read together.
BUCKETS = 64
#: Deliveries after which parts are merged.
MERGED = 16

SCHEMAS = {
    "versions": "version_id bigint, model_id string, sha string, commit_time timestamp, blob_oid string, ord bigint, model_idx bigint, "
                "n_triples bigint, triples_added bigint, triples_removed bigint, came_with int, delivery int",
    "triples": "version_id bigint, subject string, predicate string, object string, obj_is_literal boolean, delivery int",
    "models": "model_id string, title string, state string, n_versions bigint, first_seen timestamp, last_seen timestamp, "
              "max_triples bigint, delivery int",
}


def model_bucket() -> Column:
    return F.pmod(F.xxhash64("model_id"), F.lit(BUCKETS)).cast("int")


def _buckets(rows: DataFrame) -> list[int]:
    return sorted(r[0] for r in rows.select(model_bucket()).distinct().collect())


def _part(root: str, name: str, first: int, last: int) -> str:
    return os.path.join(root, name, f"part={first}_{last}")


def stored_rows(spark: SparkSession, root: str, name: str, last: int, buckets: Collection[int] | None = None) -> DataFrame:
    """All rows that deliveries up to ``last`` brought, of some buckets or of all."""
    merged = last // MERGED * MERGED
    spans = ([(0, merged - 1)] if merged else []) + [(k, k) for k in range(merged, last + 1)]
    rows = spark.read.schema(f"{SCHEMAS[name]}, bucket int").option("basePath", os.path.join(root, name)) \
        .parquet(*[_part(root, name, *span) for span in spans]).drop("part")
    return rows if buckets is None else rows.where(F.col("bucket").isin(list(buckets)))


def _latest_rows(log: DataFrame) -> DataFrame:
    latest = log.groupBy("model_id").agg(F.max("delivery").alias("delivery"))
    return log.join(latest, ["model_id", "delivery"], "left_semi")


def current_rows(spark: SparkSession, root: str, name: str, last: int, buckets: Collection[int] | None = None) -> DataFrame:
    """The table ``versions`` or ``models`` as it stands after delivery ``last``, of some buckets or of all."""
    return _latest_rows(stored_rows(spark, root, name, last, buckets)).drop("delivery", "bucket")


@contextmanager
def written_unsorted(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a file open for each of their buckets, where Spark would first sort all rows of a task by bucket."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BUCKETS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _write(rows: DataFrame, path: str, together: bool = False) -> None:
    """Write rows by bucket; a bucket with many rows is split into several files.

    ``together`` says that the rows of a bucket already lie in few tasks.
    """
    placed = rows if together else rows.hint("rebalance", F.col("bucket"))
    with written_unsorted(rows.sparkSession):
        placed.write.mode("overwrite").partitionBy("bucket").parquet(path)


def _merge(spark: SparkSession, root: str, last: int) -> None:
    for name in SCHEMAS:
        rows = stored_rows(spark, root, name, last)
        _write(rows if name == "triples" else _latest_rows(rows), _part(root, name, 0, last))


def deliver(spark: SparkSession, root: str, delivery: int, history: EditHistory) -> DataFrame:
    """Bring the store at ``root`` up to date with the commits of ``history``; return its versions.

    Deliveries are numbered from 0 and may overlap or bring earlier saves later.  Versions are
    compared again only where a save is new or follows a new one.  ``came_with`` is the delivery that
    brought a version.
    """
    if delivery:
        if delivery % MERGED == 0:
            _merge(spark, root, delivery - 1)
        known = current_rows(spark, root, "versions", delivery - 1, _buckets(history.saves))
        next_id, next_index = spark.read.parquet(_part(root, "next_numbers", delivery - 1, delivery - 1)).first()
    else:
        known = spark.createDataFrame([], SCHEMAS["versions"]).drop("delivery")
        next_id, next_index = 0, 1
    new = history.continued(known.select("sha", "model_id"), first_version_id=next_id)
    came = new.version_ids.withColumn("came_with", F.lit(delivery)).checkpoint()
    touched = _buckets(came)

    def write(name: str, rows: DataFrame, together: bool = False) -> None:
        _write(rows.withColumn("delivery", F.lit(delivery)), _part(root, name, delivery, delivery), together)

    write("triples", new.triples_by_bucket(came.select("version_id", "blob_oid", model_bucket().alias("bucket"))), together=True)

    models = came.select("model_id").distinct()
    stored = known.join(models, "model_id", "left_semi")
    indexed = stored.select("model_id", "model_idx").distinct()
    first_seen = timeline.model_index(models.join(indexed, "model_id", "left_anti"), next_index)
    both = stored.drop("ord", "model_idx").unionByName(came, allowMissingColumns=True)
    day = F.floor(F.unix_seconds("commit_time") / 86400)
    ordered = bucketed_total(both, day, ["commit_time", "sha", "blob_oid"], ["model_id"], name="ord") \
        .join(indexed.unionByName(first_seen), "model_id").checkpoint()

    def around_new(*steps: int) -> DataFrame:
        places = F.explode(F.array(*[F.col("ord") + k for k in steps])).alias("ord")
        return ordered.where(F.col("came_with") == delivery).select("model_id", places).distinct()

    place = ["model_id", "ord"]
    triples = stored_rows(spark, root, "triples", delivery, touched)
    near = ordered.join(around_new(-1, 0, 1), place, "left_semi")
    # Triples meet the versions to compare as hashes.  An inner join, as Spark would move a semi join before the hashing.
    keys = triples.select("version_id", F.xxhash64(*diff.TRIPLE).alias("key")).join(near.select("version_id"), "version_id")
    sets = diff.key_sets(keys, "version_id").checkpoint()
    counts = diff.neighbour_counts(near, sets, doc_key="version_id")
    measures = ["n_triples", "triples_added", "triples_removed"]
    changed = diff.version_metrics(ordered.join(around_new(0, 1), place, "left_semi").drop(*measures), counts)
    same = ordered.join(around_new(0, 1), place, "left_anti")
    write("versions", changed.unionByName(same).withColumn("bucket", model_bucket()))

    versions = stored_rows(spark, root, "versions", delivery, touched).where(F.col("delivery") == delivery)
    named = triples.where(F.col("predicate").isin(ann.TITLE_PREDICATE, ann.STATE_PREDICATE)).join(
        versions.select("version_id", *place), "version_id")
    titles = ann.model_annotations(versions, ann.latest_annotation(ann.own_annotations(named)))
    write("models", ann.model_rollup(versions, titles).withColumn("bucket", model_bucket()))

    numbers = [(next_id + came.count(), next_index + first_seen.count())]
    spark.createDataFrame(numbers, "version_id bigint, model_idx bigint").coalesce(1).write.mode("overwrite") \
        .parquet(_part(root, "next_numbers", delivery, delivery))
    return current_rows(spark, root, "versions", delivery)
