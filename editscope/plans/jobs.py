"""Jobs over a data folder holding ``commit_log``, ``blobs`` and ``catalog_entries`` Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that persist
tables write them under a fresh folder inside the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.operators import annotations as ann
from editscope.operators import approx, collection, diff, effort, graph, lifespans, outcomes, publishing, report, timeline
from editscope.operators import catalog as cat
from editscope.plans.deliveries import deliver
from editscope.plans.history import EditHistory, StoredHistory
from editscope.session import ensure_checkpoint_dir, work_path
from editscope.sources import blobs as blob_src
from editscope.sources import catalog as catalog_src
from editscope.sources import commit_log as log_src
from editscope.sources import sinks, turtle
from editscope.streaming.documents import run_document_ingest
from editscope.streaming.effort import run_session_effort
from editscope.streaming.saves import run_saves


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_history(spark: SparkSession, data_dir: str, **kwargs) -> EditHistory:
    return EditHistory(
        log_src.read_commit_log(spark, table_path(data_dir, "commit_log")),
        blob_src.read_blobs(spark, table_path(data_dir, "blobs")),
        catalog_src.read_catalog_entries(spark, table_path(data_dir, "catalog_entries")),
        placed_blobs=blob_src.read_blobs(spark, table_path(data_dir, "blobs"), placed=True),
        **kwargs,
    )


# -- commit log and saves -----------------------------------------------------------------------------
def commit_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows of every distinct commit; records with a bad header go to a rejects table."""
    h = load_history(spark, data_dir)
    log_src.rejected_records(h.commits).write.mode("overwrite").parquet(work_path(spark, "commit-rejects"))
    return h.changes


def commit_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_src.rejected_records(load_history(spark, data_dir).commits)


def changes_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.changes_in_window(load_history(spark, data_dir).changes)


def drop_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.drop_deletions(changes_in_window(spark, data_dir))


def drop_bulk_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.drop_bulk_commits(drop_deletions(spark, data_dir))


def native_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).saves


def commit_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.commit_fan_out(log_src.valid_commits(load_history(spark, data_dir).commits))


def blob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return blob_src.blob_scan(blob_src.read_blobs(spark, table_path(data_dir, "blobs"), placed=True))


def missing_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of saves whose document is not stored, written for a fetcher and read back."""
    h = load_history(spark, data_dir)
    path = work_path(spark, "manifest")
    sinks.write_manifest(timeline.missing_blobs(h.saves, h.blobs), path)
    return spark.read.parquet(path)


def available_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).available


def blob_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.blob_locations(load_history(spark, data_dir).saves)


# -- documents ----------------------------------------------------------------------------------------
def rdf_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).raw


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents outside the long-form subset, written to a quarantine table and read back."""
    path = work_path(spark, "quarantine")
    load_history(spark, data_dir, checkpoint_parse=False).rejected_documents.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def raw_triples_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_path(spark, "raw")
    n = sinks.write_raw(load_history(spark, data_dir).raw, out)
    return spark.createDataFrame([(n,)], "n_rows bigint")


# -- versions -----------------------------------------------------------------------------------------
def version_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).version_ids


def version_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).versions.select("version_id", "model_id", "commit_time", "ord")


def model_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).model_index


# -- identity and triples -----------------------------------------------------------------------------
def axiom_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).axiom_pivot


def skolem_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).skolem_map


def skolem_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).skolem_rewrite


def skolemized_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).triples


def triple_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).history


def triple_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).presence.select(
        "model_id", "subject", "predicate", "object", "ord", "copies", "prev_ord", "next_ord")


def version_size(spark: SparkSession, data_dir: str) -> DataFrame:
    h = load_history(spark, data_dir)
    return diff.version_size(h.versions, h.counts)


def triples_added(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).version_metrics().select("version_id", "triples_added")


def triples_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).version_metrics().select("version_id", "triples_removed")


def successor_join(spark: SparkSession, data_dir: str) -> DataFrame:
    h = load_history(spark, data_dir)
    return diff.successor_rows(h.steps, h.versions).select(
        "version_id", "prev_version_id", "subject", "predicate", "object")


def version_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).version_metrics()


def version_metrics_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).version_metrics(compat=True)


def triple_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    h = load_history(spark, data_dir)
    return diff.triple_diff(h.steps, h.versions).select(
        "version_id", "model_id", "ord", "change", "subject", "predicate", "object", "obj_is_literal")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves, unavailable and rejected saves, versions, models and raw statement rows of one build."""
    return load_history(spark, data_dir).ingest_counts()


def predicate_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples added and removed per version and predicate."""
    h = load_history(spark, data_dir)
    return diff.predicate_churn(diff.triple_diff(h.steps, h.versions))


def build_history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.build_store(load_history(spark, data_dir), work_path(spark, "store"))


def incremental_store_update(spark: SparkSession, data_dir: str, cut: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Build a store from the commits before ``cut``, then bring it up to date with the later ones."""
    root = work_path(spark, "deliveries")
    deliver(spark, root, 0, load_history(spark, data_dir, until=cut))
    versions = deliver(spark, root, 1, load_history(spark, data_dir, since=cut))
    return versions.select("model_id", "ord", "sha", "commit_time", "blob_oid", "n_triples", "triples_added", "triples_removed",
                           (versions["came_with"] == 1).alias("is_new"))


def store_queries_from_written_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store with the catalog, open it anew and answer all reports from its tables."""
    root = work_path(spark, "store")
    history = load_history(spark, data_dir)
    sinks.write_tables(history, root)
    history.catalog.write.mode("overwrite").parquet(f"{root}/catalog")
    catalog = spark.read.parquet(f"{root}/catalog")
    stored = StoredHistory(spark, root, catalog=catalog)
    return report.store_report(stored.store | {"catalog": catalog}, stored.curation_metrics, stored.report)


def triple_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole history with one row per triple and stay, written as a table and read back."""
    h = load_history(spark, data_dir)
    path = work_path(spark, "lifespans")
    lifespans.triple_lifespans(h.steps, h.versions).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- annotations and models ---------------------------------------------------------------------------
def own_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).own_annotations


def latest_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).latest_annotation


def model_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).model_annotations


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions where a model's state changes (for example development to production)."""
    h = load_history(spark, data_dir)
    return ann.state_transitions(h.own_annotations, h.versions)


def model_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).model_rollup()


def model_rollup_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).model_rollup(compat=True)


# -- catalog ------------------------------------------------------------------------------------------
def catalog_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed catalog, kept as a Parquet copy (with a rejects table) until a refresh is forced."""
    source = table_path(data_dir, "catalog_entries")
    copy = f"{ensure_checkpoint_dir(spark)}/catalog-{hashlib.md5(source.encode()).hexdigest()}"
    return catalog_src.load_catalog(spark, source, copy_path=copy)


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries that are not JSON objects or have no id."""
    return catalog_src.rejected_entries(catalog_src.read_catalog_entries(spark, table_path(data_dir, "catalog_entries")))


def catalog_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    h = load_history(spark, data_dir)
    return cat.catalog_flag(h.usable, h.catalog)


def catalog_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    h = load_history(spark, data_dir)
    return cat.catalog_enrich(h.usable, h.catalog)


# -- effort -------------------------------------------------------------------------------------------
def active_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return effort.active_dates(load_history(spark, data_dir).usable)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return effort.activity_rollup(load_history(spark, data_dir).usable)


def churn_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return effort.churn_rollup(load_history(spark, data_dir).version_metrics())


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    return effort.sessionize(load_history(spark, data_dir).versions)


def session_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    return effort.session_effort(load_history(spark, data_dir).versions)


def campaign_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return effort.campaign_count(effort.active_dates(load_history(spark, data_dir).versions))


def curation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-model effort table, exported with the versions table as Parquet and read back."""
    return sinks.export_metrics(load_history(spark, data_dir), work_path(spark, "export"))


def contributor_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who carries the editing effort: models, saves, sessions and active minutes per curator."""
    h = load_history(spark, data_dir)
    return effort.contributor_effort(h.steps, h.history)


def session_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of what each work session added lasted, was corrected at once, or was undone later."""
    h = load_history(spark, data_dir)
    return lifespans.session_yield(diff.key_steps(h.changed_keys), h.versions)


def save_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which saves changed nothing, were undone as a whole or brought back an earlier state, and the time they took."""
    h = load_history(spark, data_dir)
    return outcomes.save_outcomes(h.versions, diff.triple_sets(h.document_triples))


# -- the collection -----------------------------------------------------------------------------------
def corpus_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models, production models and triples at each month's end, and the editing that led there."""
    h = load_history(spark, data_dir)
    return collection.corpus_growth(h.version_metrics(), ann.state_transitions(h.own_annotations, h.versions))


def release_notes(spark: SparkSession, data_dir: str, old: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc),
                  new: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """What changed in the collection between two release dates."""
    h = load_history(spark, data_dir)
    at_old, at_new = (collection.standing_at(h.versions, when) for when in (old, new))
    triples = h.triples_of(at_old.unionByName(at_new))
    return collection.release_notes(h.versions, h.own_annotations, triples, at_old, at_new)


def evidence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations in each model's latest version that lack evidence, and annotations left behind."""
    h = load_history(spark, data_dir)
    latest = h.latest_versions.select("model_id", "blob_oid")
    return collection.evidence_audit(latest.join(h.statements_of(latest), "blob_oid"))


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the published catalog and the edit history disagree."""
    h = load_history(spark, data_dir)
    seen = h.versions.groupBy("model_id").agg(F.max("commit_time").alias("last_seen"))
    return collection.catalog_audit(seen.join(h.model_annotations, "model_id"), h.catalog)


def term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models that use a vocabulary term or used to: what to review when the term is retired."""
    h = load_history(spark, data_dir)
    return collection.term_index(h.versions, h.document_triples, h.catalog)


def catalog_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost of every catalog entry in minutes, measured or estimated from its size."""
    h = load_history(spark, data_dir)
    return effort.catalog_effort(h.versions, h.catalog)


# -- publishing ---------------------------------------------------------------------------------------
def _judged_versions(h: EditHistory) -> DataFrame:
    return publishing.publishable_versions(h.versions, turtle.statement_rows(h.parsed), h.own_annotations)


def publishable_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which versions are fit for the catalog: in production, one connected graph, and evidence."""
    return _judged_versions(load_history(spark, data_dir))


def effort_to_publishable(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each model took to become publishable, and its upkeep since."""
    h = load_history(spark, data_dir)
    return publishing.effort_to_publishable(h.versions, _judged_versions(h).checkpoint(), h.changes)


def release_snapshot(spark: SparkSession, data_dir: str, when: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The collection as it stood at a release date, written as one document per model."""
    h = load_history(spark, data_dir)
    standing = publishing.released(collection.standing_at(h.versions, when), h.changes, when)
    return sinks.write_snapshot(publishing.canonical_documents(standing, h.triples_of(standing)), work_path(spark, "release"))


# -- reports ------------------------------------------------------------------------------------------
def edit_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.edit_pattern(load_history(spark, data_dir).curation_metrics)


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.cohort_members(load_history(spark, data_dir).curation_metrics)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.cohort_summary(load_history(spark, data_dir).curation_metrics)


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    h = load_history(spark, data_dir)
    root = work_path(spark, "report")
    h.write_versions(f"{root}/versions")
    models, _ = sinks.publish_report(h.report, h.report_versions, root)
    return models


def report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).report_versions


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.report_summary(load_history(spark, data_dir).report)


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.coverage_counts(load_history(spark, data_dir).report)


def explorer_filter(spark: SparkSession, data_dir: str, **filters: int | str | None) -> DataFrame:
    """Reported models; ``filters`` are min_saves, search (a title pattern) and pattern."""
    return report.explorer_filter(load_history(spark, data_dir).report, **filters)


def explorer_page(spark: SparkSession, data_dir: str, page: int = 1, **filters: int | str | None) -> DataFrame:
    """One page of the filtered models; see :func:`explorer_filter`."""
    return report.explorer_page(explorer_filter(spark, data_dir, **filters), page)


def edit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    h = load_history(spark, data_dir)
    return report.edit_timeline(h.version_metrics(), h.report)


def pattern_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.pattern_exemplars(load_history(spark, data_dir).report)


def effort_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.effort_histogram(load_history(spark, data_dir).report)


# -- sketches and graph statistics --------------------------------------------------------------------
def approx_cohort_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.cohort_quantiles(load_history(spark, data_dir).curation_metrics)


def approx_distinct_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    h = load_history(spark, data_dir)
    return approx.distinct_triples(h.changed_keys.select("model_id", F.explode("added").alias("key")), h.versions)


def causal_graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    h = load_history(spark, data_dir)
    latest = h.latest_versions
    current = latest.join(h.triples_of(latest), "blob_oid")
    return graph.causal_graph_stats(current, latest, h.catalog)


# -- streaming ----------------------------------------------------------------------------------------
def streaming_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_saves(spark, table_path(data_dir, "commit_log"), work_path(spark, "streaming-saves"))


def streaming_session_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_session_effort(spark, table_path(data_dir, "commit_log"), work_path(spark, "streaming-effort"))


def streaming_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_document_ingest(spark, table_path(data_dir, "blobs"), work_path(spark, "streaming-ingest"))
