"""Catalog membership and the catalog's graph statistics per model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_flag(models: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each model with versions, flagged true when its id is in the catalog; never NULL."""
    ids = catalog.select("model_id").distinct().withColumn("_member", F.lit(True))
    return models.select("model_id").distinct().join(ids, "model_id", "left").select(
        "model_id", F.coalesce("_member", F.lit(False)).alias("in_catalog"))


def catalog_enrich(models: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each model with versions with the catalog's activity count, taxon and longest path."""
    cat = catalog.select("model_id", "n_activities", "taxon", "longest_path")
    return models.select("model_id").distinct().join(cat, "model_id", "left")


def with_catalog(per_model: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add in_catalog, n_activities, taxon and longest_path to a per-model table in one join.

    ``catalog`` must hold one row per model_id (see the catalog reader).
    """
    cat = catalog.select("model_id", F.lit(True).alias("_member"), "n_activities", "taxon", "longest_path")
    return per_model.join(cat, "model_id", "left").withColumn(
        "in_catalog", F.coalesce("_member", F.lit(False))).drop("_member")
