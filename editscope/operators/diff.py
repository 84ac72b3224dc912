"""What each save changed: the triples of each version against the version before.

For a model, S(o) is the set of distinct (subject, predicate, object) of its version with ordinal o.
Every triple is counted at its own ordinal and, as the earlier state, at the next one.  Grouped by
(model, triple, ordinal), the two counts say whether the save kept, added or removed the triple, for
set semantics and for bag semantics (``compat``: duplicate copies counted).  No group grows with the
number of versions, so a triple that a busy model never drops is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRIPLE = ["subject", "predicate", "object"]


def triple_presence(history: DataFrame, model: str = "model_id") -> DataFrame:
    """One row per model, triple and ordinal holding it: copies, prev_ord and next_ord.

    ``history`` needs model, ord, version_id, subject, predicate, object and
    obj_is_literal.  A single hash exchange on (model, triple) serves both the
    grouping and the window.
    """
    key = [model, *TRIPLE]
    grouped = (
        history.repartition(*[F.col(c) for c in key])
        .groupBy(*key, "ord")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("version_id").alias("version_id"),
            F.max("obj_is_literal").alias("obj_is_literal"),
        )
    )
    w = Window.partitionBy(*key).orderBy("ord")
    return grouped.select(
        *key, "ord", "version_id", "copies", "obj_is_literal",
        F.lag("ord").over(w).alias("prev_ord"),
        F.lead("ord").over(w).alias("next_ord"),
    )


def triple_steps(history: DataFrame, model: str = "model_id", fingerprint: bool = False) -> DataFrame:
    """One row per model, triple and ordinal that holds the triple or follows one that does.

    ``copies`` counts the triple's rows at this ordinal, ``prev_copies`` those at the one before.
    Steps past a model's last version are included; joins to the versions drop them.  With
    ``fingerprint``, two 64-bit hashes stand for the triple: for jobs that only count, the exchange
    then moves numbers instead of three strings, and two triples are mixed up only with negligible
    probability.
    """
    if fingerprint:
        keys = [F.xxhash64(*TRIPLE).alias("k1"), F.xxhash64(*TRIPLE[::-1]).alias("k2")]
        names, extra = ["k1", "k2"], []
    else:
        keys, names, extra = [F.col(c) for c in TRIPLE], TRIPLE, ["version_id", "obj_is_literal"]
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = F.array(F.struct(F.col("ord"), one.alias("here"), none.alias("before")),
                   F.struct((F.col("ord") + 1).alias("ord"), none.alias("here"), one.alias("before")))
    sides = history.select(model, *keys, *extra, F.explode(both).alias("s")).select(model, *names, *extra, "s.*")
    sums = [F.sum("here").alias("copies"), F.sum("before").alias("prev_copies")]
    if extra:
        sums += [F.max(F.when(F.col("here") > 0, F.col("version_id"))).alias("version_id"),
                 F.max(F.when(F.col("before") > 0, F.col("version_id"))).alias("prev_version_id"),
                 F.max("obj_is_literal").alias("obj_is_literal")]
    return sides.groupBy(model, *names, "ord").agg(*sums)


def triple_sets(triples: DataFrame, doc_key: str = "blob_oid") -> DataFrame:
    """Per document: its rows ``n_rows``, and ``keys``, the hashes of its distinct triples.

    Two triples of the compared documents share a 64-bit hash with negligible probability.
    """
    return key_sets(triples.select(doc_key, F.xxhash64(*TRIPLE).alias("key")), doc_key)


def key_sets(keys: DataFrame, doc_key: str = "blob_oid") -> DataFrame:
    """The same from rows that have the hash of a triple as ``key``."""
    # Copies go from the finished list, where numbers are compared as such.
    listed = keys.groupBy(doc_key).agg(F.collect_list("key").alias("keys"))
    return listed.select(doc_key, F.size("keys").cast("long").alias("n_rows"), F.array_distinct("keys").alias("keys"))


def neighbour_counts(versions: DataFrame, sets: DataFrame, model: str = "model_id", doc_key: str = "blob_oid") -> DataFrame:
    """The columns of :func:`version_counts`, from comparing each version's document with the one before.

    A document travels as one row of hashes, however many versions use it.  A version that brings
    back the same document as the one before it sends none.
    """
    steps = versions.select(model, "ord", F.col(doc_key).alias("doc"))
    pairs = steps.join(steps.select(model, (F.col("ord") + 1).alias("ord"), F.col("doc").alias("prev_doc")), [model, "ord"], "left")
    sized = sets.select(F.col(doc_key).alias("doc"), "n_rows", F.size("keys").alias("n_set"), "keys")
    same = F.col("doc").eqNullSafe(F.col("prev_doc"))
    own = pairs.join(sized, "doc", "left").select(model, "ord", "n_rows", "n_set", same.alias("same"),
                                                  F.when(~same, F.col("prev_doc")).alias("prev_doc"), F.when(~same, F.col("keys")).alias("keys"))
    earlier = own.join(sized.toDF("prev_doc", "prev_rows", "prev_set", "prev_keys"), "prev_doc", "left")
    none = F.lit(0)
    n_set, n_rows = (F.coalesce(c, none) for c in ("n_set", "n_rows"))
    prev_set, prev_rows = (F.when(F.col("same"), now).otherwise(F.coalesce(then, none)) for now, then in ((n_set, "prev_set"), (n_rows, "prev_rows")))
    new = F.size(F.array_except("keys", F.coalesce("prev_keys", F.array().cast("array<bigint>"))))
    n_added = F.when(F.col("same") | F.col("keys").isNull(), none).otherwise(new)
    counted = earlier.select(model, "ord", n_set.alias("n_set"), n_rows.alias("n_rows"), n_added.alias("n_added"), prev_set.alias("prev_set"), prev_rows.alias("prev_rows"))
    # What both have is n_set - n_added.
    return counted.withColumn("n_removed", F.col("prev_set") - F.col("n_set") + F.col("n_added"))


def with_times(rows: DataFrame, versions: DataFrame, model: str = "model_id") -> DataFrame:
    """Rows that have the ``ord`` of a version, with its ``commit_time`` and the ordinal of its model's last version, ``last_ord``."""
    last = versions.groupBy(model).agg(F.max("ord").alias("last_ord"))
    return rows.join(versions.select(model, "ord", "commit_time").join(last, model), [model, "ord"])


def changed_keys(versions: DataFrame, sets: DataFrame, model: str = "model_id", doc_key: str = "blob_oid") -> DataFrame:
    """Per version: the hashes of the triples it ``added`` and ``removed``, from its document and the one before.

    Versions come with their times, see :func:`with_times`, while they are still small rows.
    ``sets`` come from :func:`triple_sets`.  Versions that bring back the document before them are left out.
    """
    steps = with_times(versions.select(model, "ord", "version_id", F.col(doc_key).alias("doc")), versions)
    before = versions.select(model, (F.col("ord") + 1).alias("ord"), F.col("version_id").alias("prev_version_id"), F.col(doc_key).alias("prev_doc"))
    pairs = steps.join(before, [model, "ord"], "left").where(~F.col("doc").eqNullSafe(F.col("prev_doc")))
    keys = sets.select(F.col(doc_key).alias("doc"), "keys")
    # First versions have no document before them: they meet their own hashes last, so that these don't gather in one task.
    both = pairs.join(keys.toDF("prev_doc", "prev_keys"), "prev_doc", "left").join(keys, "doc", "left")
    now, then = (F.coalesce(c, F.array().cast("array<bigint>")) for c in ("keys", "prev_keys"))
    return both.select(model, "ord", "version_id", "prev_version_id", "doc", "prev_doc", "commit_time", "last_ord",
                       F.array_except(now, then).alias("added"), F.array_except(then, now).alias("removed"))


def key_steps(changed: DataFrame, model: str = "model_id") -> DataFrame:
    """One row per triple that a version added or removed, as :func:`triple_steps` has them, with a hash for the triple."""
    side = lambda name, here: F.transform(name, lambda k: F.struct(
        k.alias("k1"), F.lit(here).cast("long").alias("copies"), F.lit(1 - here).cast("long").alias("prev_copies")))
    return changed.select(model, "ord", F.inline_outer(F.concat(side("added", 1), side("removed", 0)))).where("k1 is not null")


def changes_by_document(changed: DataFrame, model: str = "model_id") -> DataFrame:
    """Per version and its document: which of its triples it ``added``, and which the next version ``removed``.

    ``added_at`` and ``removed_at`` are the times of these two versions.
    """
    none, never = F.lit(None).cast("array<bigint>"), F.lit(None).cast("timestamp")
    sides = F.array(
        F.struct(F.col("doc").alias("blob_oid"), F.col("version_id").alias("version_id"), F.col("ord").alias("ord"), F.col("added").alias("added"), none.alias("removed"),
                 F.col("commit_time").alias("added_at"), never.alias("removed_at")),
        F.struct(F.col("prev_doc").alias("blob_oid"), F.col("prev_version_id").alias("version_id"), (F.col("ord") - 1).alias("ord"), none.alias("added"), F.col("removed").alias("removed"),
                 never.alias("added_at"), F.col("commit_time").alias("removed_at")))
    held = changed.select(model, "last_ord", F.inline_outer(sides)).where("size(added) > 0 or size(removed) > 0")
    # Dealt out by document, as they meet the documents next.
    return held.repartition("blob_oid").groupBy("blob_oid", model, "ord", "version_id", "last_ord").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("added", "removed", "added_at", "removed_at")])


def changed_triples(triples: DataFrame, held: str, model: str = "model_id") -> DataFrame:
    """The rows of :func:`triple_steps` for triples that a version added or removed, with times as in :func:`with_times`.

    ``triples`` are those of the documents of :func:`changes_by_document`, whose columns ``held`` has.
    """
    key, one, none = F.xxhash64(*TRIPLE), F.lit(1).cast("long"), F.lit(0).cast("long")
    version, no_version = F.col(f"{held}.version_id"), F.lit(None).cast("long")

    def step(keys: str, after: int, here: Column, before: Column, version_id: Column, prev_version_id: Column) -> Column:
        return F.when(F.array_contains(f"{held}.{keys}", key), F.struct(
            F.col(f"{held}.{model}").alias(model), (F.col(f"{held}.ord") + after).alias("ord"), here.alias("copies"), before.alias("prev_copies"),
            version_id.alias("version_id"), prev_version_id.alias("prev_version_id"),
            F.col(f"{held}.{keys}_at").alias("commit_time"), F.col(f"{held}.last_ord").alias("last_ord")))

    steps = F.array(step("added", 0, one, none, version, no_version), step("removed", 1, none, one, no_version, version))
    rows = triples.select(*TRIPLE, "obj_is_literal", F.explode_outer(steps).alias("step")).where("step is not null").select(*TRIPLE, "obj_is_literal", "step.*")
    # Tasks that cut documents pass on what changed and gather nothing.  All steps of a triple then come to one task, in order.
    # A document may state a triple more than once.
    repeats = Window.partitionBy(model, *TRIPLE, "ord", "copies").orderBy(F.desc("obj_is_literal"))
    return rows.hint("rebalance", model, *TRIPLE).withColumn("_nth", F.row_number().over(repeats)).where("_nth = 1").drop("_nth")


_ADDED = "copies > 0 and prev_copies = 0"
_REMOVED = "copies = 0 and prev_copies > 0"


def version_counts(steps: DataFrame, model: str = "model_id") -> DataFrame:
    """Per (model, ord): set size, bag size, additions, removals, and the previous version's sizes."""
    return steps.groupBy(model, "ord").agg(
        F.count_if(F.col("copies") > 0).alias("n_set"),
        F.sum("copies").alias("n_rows"),
        F.count_if(F.expr(_ADDED)).alias("n_added"),
        F.count_if(F.expr(_REMOVED)).alias("n_removed"),
        F.count_if(F.col("prev_copies") > 0).alias("prev_set"),
        F.sum("prev_copies").alias("prev_rows"),
    )


def version_metrics(versions: DataFrame, counts: DataFrame, compat: bool = False,
                    model: str = "model_id") -> DataFrame:
    """Versions with n_triples, triples_added and triples_removed.

    Default (set semantics): sizes are distinct triples and an empty version has
    size 0 and counts its removals, so n(o) = n(o-1) + added(o) - removed(o).
    ``compat=True`` counts as a bag-based build does: the size is the bag size, every
    duplicate copy in the previous version counts as a removal, and a version with
    no triple rows gets NULL in all three columns.
    """
    j = versions.join(counts, [model, "ord"], "left")
    has_rows = F.col("n_rows").isNotNull() & (F.col("n_rows") > 0)
    if compat:
        n = F.when(has_rows, F.col("n_rows"))
        added = F.when(has_rows, F.col("n_added"))
        removed = F.when(has_rows, F.coalesce("n_removed", F.lit(0))
                         + F.coalesce("prev_rows", F.lit(0)) - F.coalesce("prev_set", F.lit(0)))
    else:
        n = F.coalesce("n_set", F.lit(0))
        added = F.coalesce("n_added", F.lit(0))
        removed = F.coalesce("n_removed", F.lit(0))
    cols = [c for c in versions.columns]
    return j.select(*cols, n.cast("bigint").alias("n_triples"), added.cast("bigint").alias("triples_added"),
                    removed.cast("bigint").alias("triples_removed"))


def version_size(versions: DataFrame, counts: DataFrame, model: str = "model_id") -> DataFrame:
    j = versions.join(counts, [model, "ord"], "left")
    return j.select("version_id", F.coalesce("n_set", F.lit(0)).cast("bigint").alias("n_triples"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def successor_rows(steps: DataFrame, versions: DataFrame, model: str = "model_id") -> DataFrame:
    """One row per triple that vanishes, charged to the next version of its model."""
    gone = steps.where(_REMOVED).select(model, "ord", "prev_version_id", *TRIPLE, "obj_is_literal")
    return gone.join(versions.select(model, "ord", "version_id"), [model, "ord"])


def triple_diff(steps: DataFrame, versions: DataFrame, model: str = "model_id") -> DataFrame:
    """Triples each version added and removed, one row per change."""
    change = F.when(F.expr(_ADDED), "added").when(F.expr(_REMOVED), "removed").alias("change")
    changes = steps.where(f"({_ADDED}) or ({_REMOVED})").select(model, "ord", change, *TRIPLE, "obj_is_literal")
    return changes.join(versions.select(model, "ord", "version_id"), [model, "ord"]).select(
        "version_id", model, "ord", "change", *TRIPLE, "obj_is_literal")


def predicate_churn(changes: DataFrame) -> DataFrame:
    """Per version and predicate: triples added and removed, from the triple diff rows.

    Separates structural edits (relations between individuals) from annotation
    edits (dates, contributors, evidence).  Per version the sums equal the version's
    triples_added and triples_removed.
    """
    return changes.groupBy("version_id", "model_id", "ord", "predicate").agg(
        F.count_if(F.col("change") == "added").cast("bigint").alias("triples_added"),
        F.count_if(F.col("change") == "removed").cast("bigint").alias("triples_removed"),
    )
