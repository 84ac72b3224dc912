"""From edited to published: which versions are fit for the catalog, what that took, and what a release holds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from editscope.functions.expressions import BASE_IRI, EVIDENCE_PREDICATE, STATE_PREDICATE, git_blob_oid, round_tenths, strip_quotes
from editscope.operators.collection import PRODUCTION
from editscope.operators.effort import save_gaps
from editscope.operators.ranking import SORTED_VERSIONS, latest_so_far
from editscope.operators.timeline import PATH_PREFIX, PATH_SUFFIX, native_path_regex


def connected_groups(one: Iterable[int], other: Iterable[int]) -> int:
    """Number of groups that links between nodes leave; ``one`` and ``other`` are the links' ends."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in zip(one, other):
        parent[top(a)] = top(b)
    return sum(node == above for node, above in parent.items())


@F.pandas_udf(LongType())
def _n_groups(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([connected_groups(a, b) for a, b in zip(one, other)], dtype="int64")


def state_so_far(versions: DataFrame, own: DataFrame, state: str = STATE_PREDICATE) -> DataFrame:
    """Each version with the ``state`` that its model last had, as of that version; NULL before the first one."""
    stated = own.where(F.col("predicate") == state).groupBy("model_id", "ord").agg(F.max(strip_quotes("object")).alias("state"))
    return latest_so_far(versions.join(stated, ["model_id", "ord"], "left"), F.floor(F.col("ord") / SORTED_VERSIONS), "ord", ["model_id"], "state")


def publishable_versions(versions: DataFrame, statements: DataFrame, own: DataFrame, base_iri: str = BASE_IRI) -> DataFrame:
    """Hold every version against the catalog's rule: in production, one connected graph of activities, and evidence.

    A relation links two of the model's own individuals, which are then activities.  Its direction and
    predicate do not matter for the graph.  Each document is looked at once per model that uses it.
    """
    own_iri = F.concat(F.lit(base_iri), F.col("model_id"), F.lit("/"))
    evidence = F.col("pred") == EVIDENCE_PREDICATE
    may_link = ~F.col("subj_is_bnode") & ~F.col("obj_is_literal") & F.col("subj").startswith(base_iri) & F.col("obj").startswith(base_iri)
    links = may_link & F.col("subj").startswith(own_iri) & F.col("obj").startswith(own_iri)
    relation = F.struct(F.xxhash64("subj").alias("a"), F.xxhash64("obj").alias("b"), F.xxhash64("pred").alias("p"))
    documents = versions.select("model_id", "blob_oid").distinct()
    graphs = documents.join(statements.where(may_link | evidence), "blob_oid").groupBy("model_id", "blob_oid").agg(
        F.collect_set(F.when(links, relation)).alias("relations"), F.bool_or(evidence).alias("evidence"))
    counted = graphs.select("model_id", "blob_oid", "evidence", F.size("relations").alias("relations"),
                            F.size(F.array_union("relations.a", "relations.b")).alias("activities"), _n_groups("relations.a", "relations.b").alias("groups"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(f"n_{name}")
    found = state_so_far(versions, own).join(counted, ["model_id", "blob_oid"], "left").select(
        "version_id", "model_id", "ord", "state", number("relations"), number("activities"), number("groups"),
        F.coalesce("evidence", F.lit(False)).alias("has_evidence"))
    fit = (F.col("state") == PRODUCTION) & (F.col("n_groups") == 1) & F.col("has_evidence")
    return found.withColumn("is_publishable", F.coalesce(fit, F.lit(False)))


def effort_to_publishable(versions: DataFrame, judged: DataFrame, changes: DataFrame) -> DataFrame:
    """Per model: saves and active minutes up to its first publishable version, and since.

    ``judged`` comes from :func:`publishable_versions` and is read twice.  A model that was never
    publishable has all its saves in the first group.  ``from_start`` says that the history holds the
    commit that added the model; without it, earlier work is not counted.
    """
    steps = save_gaps(versions).join(judged.select("model_id", "ord", "is_publishable"), ["model_id", "ord"])
    first = F.min(F.when(F.col("is_publishable"), F.struct("ord", "commit_time")))
    goals = steps.groupBy("model_id").agg(first.alias("first"), F.max_by("is_publishable", "ord").alias("is_publishable_now")) \
        .select("model_id", F.col("first.ord").alias("first_ord"), F.col("first.commit_time").alias("first_time"), "is_publishable_now")
    after = F.coalesce(F.col("ord") > F.col("first_ord"), F.lit(False))
    active = F.when(F.col("gap_us") <= 3_600_000_000, F.col("gap_us")).otherwise(0)
    minutes = lambda group: round_tenths(F.sum(F.when(group, active).otherwise(0)) / 60_000_000)
    totals = steps.join(goals.select("model_id", "first_ord"), "model_id").groupBy("model_id").agg(
        F.count_if(~after).alias("n_saves_to"), F.count_if(after).alias("n_saves_after"),
        minutes(~after).alias("active_min_to"), minutes(after).alias("active_min_after"))
    path = F.concat(F.lit(PATH_PREFIX), F.col("model_id"), F.lit(PATH_SUFFIX)).alias("path")
    added = versions.where("ord = 1").select("model_id", "sha", path).join(changes.where("status = 'A'"), ["sha", "path"], "left_semi") \
        .select("model_id", F.lit(True).alias("added"))
    return goals.join(totals, "model_id").join(added, "model_id", "left").select(
        "model_id", F.coalesce("added", F.lit(False)).alias("from_start"), "first_ord", "first_time", "n_saves_to", "n_saves_after",
        "active_min_to", "active_min_after", "is_publishable_now")


def released(standing: DataFrame, changes: DataFrame, when: dt.datetime) -> DataFrame:
    """The versions in ``standing`` whose model was not deleted between that version and ``when``."""
    deletions = changes.where(F.col("status").startswith("D") & (F.col("commit_time") <= F.lit(when)) & F.col("path").rlike(native_path_regex())) \
        .groupBy(F.regexp_extract("path", native_path_regex(), 1).alias("model_id")).agg(F.max("commit_time").alias("deleted"))
    return standing.join(deletions, "model_id", "left").where("deleted is null or deleted <= commit_time").drop("deleted")


def canonical_documents(versions: DataFrame, triples: DataFrame) -> DataFrame:
    """One document per version, the same for equal triples: each distinct triple on its own line, in binary order.

    ``triples`` are those of the versions' documents, with ``blob_oid``.  Returns ``model_id``, ``ord``,
    ``n_triples``, ``blob_oid`` (the id of the new document) and ``content``, empty without triples.
    """
    value = F.when(F.col("obj_is_literal"), F.col("object")).otherwise(F.concat(F.lit("<"), F.col("object"), F.lit(">")))
    line = F.concat(F.lit("<"), F.col("subject"), F.lit("> <"), F.col("predicate"), F.lit("> "), value, F.lit(" .\n"))
    written = triples.groupBy("blob_oid").agg(F.sort_array(F.collect_set(line)).alias("lines"))
    out = versions.select("model_id", "ord", "blob_oid").join(written, "blob_oid", "left").select(
        "model_id", "ord", F.coalesce(F.size("lines"), F.lit(0)).cast("bigint").alias("n_triples"),
        F.coalesce(F.array_join("lines", ""), F.lit("")).alias("content"))
    return out.select("model_id", "ord", "n_triples", git_blob_oid(F.col("content").cast("binary")).alias("blob_oid"), "content")
