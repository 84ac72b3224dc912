"""Stable identities for blank subjects.

A blank node's label differs in every save, so it is replaced by an id derived
from the edge it annotates (source, property, target).  The work is done once per
stored document, before documents fan out to the versions that use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscope.functions.expressions import (
    OWL_ANNOTATED_PROPERTY,
    OWL_ANNOTATED_SOURCE,
    OWL_ANNOTATED_TARGET,
    skolem_id,
)

KEY_PREDICATES = (OWL_ANNOTATED_SOURCE, OWL_ANNOTATED_PROPERTY, OWL_ANNOTATED_TARGET)


def _key_part(pred: str):
    return F.max(F.when(F.col("pred") == pred, F.col("obj")))


def axiom_pivot(statements: DataFrame, doc_key: str = "blob_oid") -> DataFrame:
    """Per document and blank subject: the greatest source, property and target objects."""
    src, prop, tgt = (_key_part(p) for p in KEY_PREDICATES)
    return (
        statements.where("subj_is_bnode")
        .groupBy(doc_key, F.col("subj").alias("bnode"))
        .agg(src.alias("src"), prop.alias("prop"), tgt.alias("tgt"))
    )


def skolem_map(pivot: DataFrame, doc_key: str = "blob_oid") -> DataFrame:
    return pivot.select(doc_key, "bnode", skolem_id("src", "prop", "tgt").alias("skolem"))


def skolem_rewrite(statements: DataFrame, doc_key: str = "blob_oid") -> DataFrame:
    """Blank-subject rows with the subject replaced by its skolem id; duplicates kept.

    The key parts are taken with a window over (document, blank node), which keeps
    this to one shuffle of the blank-subject rows and no join.
    """
    node = Window.partitionBy(doc_key, "subj")
    src, prop, tgt = (_key_part(p).over(node) for p in KEY_PREDICATES)
    return statements.where("subj_is_bnode").select(
        doc_key,
        skolem_id(src, prop, tgt).alias("subject"),
        F.col("pred").alias("predicate"),
        F.col("obj").alias("object"),
        "obj_is_literal",
    )


def _rest() -> list[Column]:
    return [F.col("pred").alias("predicate"), F.col("obj").alias("object"), F.col("obj_is_literal")]


def skolemized_triples(statements: DataFrame, scattered: DataFrame, doc_key: str = "blob_oid") -> DataFrame:
    """All triples of the documents with blank subjects replaced, kept as a bag.

    ``statements`` are for :func:`whole_triples`, ``scattered`` for :func:`scattered_triples`.
    """
    return whole_triples(statements, doc_key).unionByName(scattered_triples(scattered, doc_key))


def whole_triples(statements: DataFrame, doc_key: str = "blob_oid") -> DataFrame:
    """Triples of documents where no other statement adds to a blank node, from an array of ``triples`` per statement.

    A node's id then follows from the statement alone, and nothing is brought together.
    """
    def greatest(predicate: str) -> Column:
        return F.array_max(F.transform(F.filter("triples", lambda t: t["pred"] == predicate), lambda t: t["obj"]))

    node = F.when(F.col("triples")[0]["subj_is_bnode"], skolem_id(*map(greatest, KEY_PREDICATES)))
    # No statement is without triples.  The outer form keeps Spark from testing for it, which would build the array once more for each use.
    # Ids come in a step of their own: beside the generator, Spark would work them out for each of its rows.
    rows = statements.select(doc_key, node.alias("node"), "triples").select(doc_key, "node", F.inline_outer("triples"))
    return rows.select(doc_key, F.coalesce("node", "subj").alias("subject"), *_rest())


def scattered_triples(rows: DataFrame, doc_key: str = "blob_oid") -> DataFrame:
    """Triples of the other documents, from a row per triple."""
    joined = Window.partitionBy(doc_key, "subj_is_bnode", "subj")
    shared = F.when(F.col("subj_is_bnode"), skolem_id(*[_key_part(p).over(joined) for p in KEY_PREDICATES]))
    return rows.select(doc_key, F.coalesce(shared, "subj").alias("subject"), *_rest())
