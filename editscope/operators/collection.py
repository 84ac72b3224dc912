"""The collection of models as a whole: its growth, its releases, and how well it is kept."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscope.functions.expressions import (
    BASE_IRI,
    EVIDENCE_PREDICATE,
    OWL_ANNOTATED_PROPERTY,
    OWL_ANNOTATED_SOURCE,
    OWL_ANNOTATED_TARGET,
    TERM_IRI,
    local_wall_clock,
)
from editscope.operators.annotations import latest_annotation, model_annotations
from editscope.operators.diff import TRIPLE

PRODUCTION = "production"


def corpus_growth(metrics: DataFrame, transitions: DataFrame) -> DataFrame:
    """Month by month (UTC): the collection's size at the month's end and the editing within it.

    ``metrics`` is the versions table with sizes and deltas, ``transitions`` the changes of state.
    Months without saves have a row.  Sizes are running totals of the monthly changes.
    """
    month = F.trunc(F.to_date(local_wall_clock("commit_time", "UTC")), "month").alias("month")
    # One row per model and month first: the distinct models then need no second pass over the saves.
    per_model = metrics.groupBy(month, "model_id").agg(
        F.count(F.lit(1)).alias("n_saves"), F.min("ord").alias("first_ord"),
        F.sum("triples_added").alias("triples_added"), F.sum("triples_removed").alias("triples_removed"))
    edits = per_model.groupBy("month").agg(
        F.count_if(F.col("first_ord") == 1).alias("n_new_models"), F.count(F.lit(1)).alias("n_active_models"),
        *[F.sum(c).alias(c) for c in ("n_saves", "triples_added", "triples_removed")])
    now, before = F.col("to_state") == PRODUCTION, F.coalesce(F.col("from_state") == PRODUCTION, F.lit(False))
    released = transitions.groupBy(month).agg(F.sum(now.cast("int") - before.cast("int")).alias("production"))
    months = edits.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    joined = months.join(edits, "month", "left").join(released, "month", "left").na.fill(0)
    # One row per month of the whole history: a single task holds them easily.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    flows = ["n_new_models", "n_active_models", "n_saves", "triples_added", "triples_removed"]
    return joined.select(
        "month", F.sum("n_new_models").over(so_far).alias("n_models"), F.sum("production").over(so_far).alias("n_production"),
        F.sum(F.col("triples_added") - F.col("triples_removed")).over(so_far).alias("n_triples"), *flows)


def standing_at(versions: DataFrame, when: dt.datetime) -> DataFrame:
    """Each model's latest version committed up to ``when``."""
    latest = F.max_by(F.struct("version_id", "blob_oid", "commit_time"), "ord")
    return versions.where(F.col("commit_time") <= F.lit(when)).groupBy("model_id").agg(
        F.max("ord").alias("ord"), latest.alias("v")).select("model_id", "ord", "v.*")


def release_notes(versions: DataFrame, own: DataFrame, triples: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Models that are new or differ between two releases, with net edits, titles and states.

    ``old`` and ``new`` hold the version of each model at either release (:func:`standing_at`), ``own``
    the title and state triples of all versions, and ``triples`` those of the releases' versions, with
    ``blob_oid``.  Edits undone between the releases do not count.
    """
    pair = new.select("model_id", F.col("ord").alias("new_ord"), F.col("blob_oid").alias("new_oid")).join(
        old.select("model_id", F.col("ord").alias("old_ord"), F.col("blob_oid").alias("old_oid")), "model_id", "left")
    # Equal documents hold equal triples.
    differing = pair.where("old_oid is null or old_oid != new_oid")
    sides = F.explode(F.array(F.struct(F.col("new_oid").alias("blob_oid"), F.lit(True).alias("is_new")),
                              F.struct(F.col("old_oid").alias("blob_oid"), F.lit(False).alias("is_new")))).alias("s")
    held = differing.select("model_id", sides).select("model_id", "s.*").join(triples, "blob_oid")
    key = [F.xxhash64("subject", "predicate", "object").alias("k1"), F.xxhash64("object", "predicate", "subject").alias("k2")]
    per_triple = held.groupBy("model_id", *key).agg(F.bool_or("is_new").alias("now"), F.bool_or(~F.col("is_new")).alias("before"))
    net = per_triple.groupBy("model_id").agg(F.count_if(F.expr("now and not before")).alias("n_added"),
                                             F.count_if(F.expr("before and not now")).alias("n_removed"))
    saves = versions.join(pair, "model_id").where("ord <= new_ord and ord > coalesce(old_ord, 0)") \
        .groupBy("model_id").agg(F.count(F.lit(1)).alias("n_saves"))

    def named(at: DataFrame, when: str) -> DataFrame:
        so_far = own.join(at.select("model_id", F.col("ord").alias("last")), "model_id").where("ord <= last")
        return model_annotations(at, latest_annotation(so_far)).withColumnsRenamed(
            {"title": f"title_{when}", "state": f"state_{when}"})

    changes = differing.join(net, "model_id", "left").na.fill(0, ["n_added", "n_removed"]) \
        .where("old_ord is null or n_added + n_removed > 0")
    return changes.join(saves, "model_id").join(named(new, "new"), "model_id").join(named(old, "old"), "model_id", "left").select(
        "model_id", F.when(F.col("old_ord").isNull(), "new").otherwise("changed").alias("change"), "n_saves", "n_added", "n_removed",
        "title_old", "title_new", "state_old", "state_new")


def evidence_audit(statements: DataFrame, base_iri: str = BASE_IRI, evidence: str = EVIDENCE_PREDICATE) -> DataFrame:
    """Relations without evidence, and annotations of statements that are gone.

    ``statements`` are those of each model's latest version, with ``model_id``.  A relation links two
    of the model's own individuals.  Annotations that lack a source, property or target are ignored.
    """
    part = lambda pred: F.max(F.when(F.col("pred") == pred, F.col("obj")))
    axioms = statements.where("subj_is_bnode").groupBy("model_id", F.col("subj").alias("bnode")).agg(
        part(OWL_ANNOTATED_SOURCE).alias("subject"), part(OWL_ANNOTATED_PROPERTY).alias("predicate"),
        part(OWL_ANNOTATED_TARGET).alias("object"), F.bool_or(F.col("pred") == evidence).alias("proven")).na.drop()
    own = F.concat(F.lit(base_iri), F.col("model_id"), F.lit("/"))
    relation = ~F.col("subj_is_bnode") & ~F.col("obj_is_literal") & F.col("subj").startswith(own) & F.col("obj").startswith(own)
    no, yes = F.lit(False), F.lit(True)
    key = ["model_id", "subject", "predicate", "object"]
    held = statements.select("model_id", F.col("subj").alias("subject"), F.col("pred").alias("predicate"), F.col("obj").alias("object"),
                             yes.alias("held"), relation.alias("relation"), no.alias("proven"))
    noted = axioms.select(*key, no.alias("held"), no.alias("relation"), "proven")
    found = held.unionByName(noted).groupBy(*key).agg(*[F.bool_or(c).alias(c) for c in ("held", "relation", "proven")])
    finding = F.when(~F.col("held"), "orphan_annotation").when(F.expr("relation and not proven"), "no_evidence")
    return found.select(*key, finding.alias("finding")).where("finding is not null")


def _written_date(text: str) -> Column:
    """A date written YYYY-MM-DD, else NULL."""
    return F.when(F.col(text).rlike(r"^\d{4}-\d\d-\d\d\z"), F.col(text).try_cast("date"))


def catalog_audit(models: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hold the published catalog against the edit history; one row per model in either.

    ``models`` has each edited model's ``state`` and ``last_seen``.  The first finding that applies
    stands: no_saves, unpublished, draft, not_production, outdated, current.
    """
    edited = models.select("model_id", F.lit(True).alias("edited"), "state", "last_seen")
    listed = catalog.select("model_id", F.lit(True).alias("listed"), "date_modified")
    in_production = F.coalesce(F.col("state") == PRODUCTION, F.lit(False))
    outdated = F.to_date(local_wall_clock("last_seen", "UTC")) > _written_date("date_modified")
    finding = (F.when(F.col("edited").isNull(), "no_saves")
               .when(F.col("listed").isNull() & in_production, "unpublished").when(F.col("listed").isNull(), "draft")
               .when(~in_production, "not_production").when(outdated, "outdated").otherwise("current"))
    return edited.join(listed, "model_id", "full").select(
        "model_id", F.col("listed").isNotNull().alias("in_catalog"), F.col("edited").isNotNull().alias("has_saves"),
        "state", "last_seen", "date_modified", finding.alias("finding"))


def term_index(versions: DataFrame, triples: DataFrame, catalog: DataFrame, term_iri: str = TERM_IRI) -> DataFrame:
    """Every vocabulary term and each model that uses it or used to.

    A triple uses a term as its predicate or its object.  ``n_uses`` counts the distinct triples in the
    model's latest version.  ``dropped`` is the time of the version that follows the last use, NULL
    while the term is in use; absences in between do not show.  ``triples`` has ``blob_oid``.
    """
    term = lambda name, fits=F.lit(True): F.when(fits & F.col(name).startswith(term_iri), F.col(name))
    terms = F.array_distinct(F.array_compact(F.array(term("predicate"), term("object", ~F.col("obj_is_literal")))))
    uses = triples.select("blob_oid", F.explode(terms).alias("term"), F.xxhash64(*TRIPLE).alias("triple"))         .groupBy("blob_oid", "term").agg(F.count_distinct("triple").alias("n_uses"))
    # A document counts once per model, however many of its versions hold it.
    spans = versions.groupBy("model_id", "blob_oid").agg(F.min(F.struct("ord", "commit_time")).alias("first"), F.max("ord").alias("last"))
    found = spans.join(uses, "blob_oid").groupBy("term", "model_id").agg(
        F.min("first").alias("first"), F.max(F.struct("last", "n_uses")).alias("latest")).select("term", "model_id", "first", "latest.*")
    after = versions.select("model_id", (F.col("ord") - 1).alias("last"), F.col("commit_time").alias("dropped"))
    listed = catalog.select("model_id", F.lit(True).alias("listed"))
    return found.join(after, ["model_id", "last"], "left").join(listed, "model_id", "left").select(
        "term", "model_id", F.when(F.col("dropped").isNull(), F.col("n_uses")).otherwise(0).alias("n_uses"),
        F.col("first.commit_time").alias("first_used"), "dropped", F.coalesce("listed", F.lit(False)).alias("in_catalog"))
