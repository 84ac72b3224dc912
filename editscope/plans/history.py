"""The edit-history build as one lazily composed set of DataFrames.

commit log -> commits -> saves -> available -> versions (ids, ordinals)
document store -> distinct used documents -> parsed (checkpointed once) -> statements
statements -> skolemized per document -> joined to versions -> triple history
documents of neighbouring versions -> per-version counts -> version metrics -> models
triple history -> steps between versions -> the triples that each save added and removed

Each property is built on first use and reused, so a job that needs several tables
plans them over shared inputs.  Documents are parsed and skolemized once per stored
object, before they fan out to the versions that use them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.operators import annotations as ann
from editscope.operators import diff, effort, report, skolem, timeline
from editscope.sources import blobs as blob_src
from editscope.sources import catalog as catalog_src
from editscope.sources import commit_log as log_src
from editscope.session import ensure_checkpoint_dir
from editscope.sources import turtle


class EditHistory:
    """All tables of the model, derived from the three raw inputs.

    ``checkpoint_parse`` materializes the parsed documents with ``checkpoint()``
    (in the session's checkpoint folder), because both the version numbering and
    the statement rows read them.  ``placed_blobs`` are the same blobs with their places,
    by which copies are told apart without sorting documents.
    """

    def __init__(self, commit_log: DataFrame, blobs: DataFrame, catalog_entries: DataFrame | None = None,
                 since=timeline.SINCE, tz: str = "UTC", checkpoint_parse: bool = True, catalog: DataFrame | None = None,
                 until: str | None = None, placed_blobs: DataFrame | None = None):
        self.commit_log = commit_log
        self.blobs = blobs
        self.placed_blobs = placed_blobs
        self.catalog_entries = catalog_entries
        self.since = since
        self.tz = tz
        self.checkpoint_parse = checkpoint_parse
        self.until = until
        self._catalog = catalog
        self._known: DataFrame | None = None
        self._first_version_id = 0
        self._written_versions: DataFrame | None = None

    def continued(self, known: DataFrame, first_version_id: int) -> EditHistory:
        """The same history without the saves in ``known`` (sha, model_id), numbered from the given id."""
        rest = EditHistory(self.commit_log, self.blobs, self.catalog_entries, self.since, self.tz, self.checkpoint_parse,
                           self._catalog, self.until, self.placed_blobs)
        rest._known, rest._first_version_id = known, first_version_id
        return rest

    # -- commit log ---------------------------------------------------------------------------------
    @cached_property
    def commits(self) -> DataFrame:
        return log_src.parse_commits(self.commit_log)

    @cached_property
    def changes(self) -> DataFrame:
        return log_src.change_rows(self.commits)

    @cached_property
    def saves(self) -> DataFrame:
        saves = timeline.select_saves(log_src.valid_commits(self.commits), since=self.since)
        if self.until is not None:
            saves = saves.where(F.col("commit_time") < F.to_timestamp(F.lit(self.until)))
        if self._known is not None:
            saves = saves.join(self._known, ["sha", "model_id"], "left_anti").select(saves.columns)
        return saves

    @cached_property
    def available(self) -> DataFrame:
        return timeline.available_versions(self.saves, self.blobs)

    @cached_property
    def _kept_available(self) -> DataFrame:
        """The same, written once: the documents to parse and the versions to number both start from it."""
        if not self.checkpoint_parse:
            return self.available
        ensure_checkpoint_dir(self.available.sparkSession)
        return self.available.checkpoint()

    # -- documents ----------------------------------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        stored = self.blobs if self.placed_blobs is None else self.placed_blobs
        # Parts of bounded size: what a later task gathers from its documents does not grow with the store.
        # The hash deals the documents of each task out anew; without a column, Spark would sort them by content.
        docs = blob_src.documents_for(stored, self._kept_available).withColumn("part", F.xxhash64("blob_oid")).hint("rebalance", F.col("part"))
        parsed = turtle.parse_documents(docs)
        if not self.checkpoint_parse:
            return parsed
        ensure_checkpoint_dir(parsed.sparkSession)
        return parsed.checkpoint(eager=True)

    @cached_property
    def statements(self) -> DataFrame:
        """Per stored document: one row per statement occurrence (blob_oid, subj, ...).

        Hash-partitioned on blob_oid, which serves the per-document skolem window and
        the join to versions without further exchanges of the statement rows.
        """
        return turtle.statement_rows(self.parsed).repartition("blob_oid")

    @cached_property
    def rejected_documents(self) -> DataFrame:
        bad = turtle.rejected(self.parsed)
        uses = self._kept_available.groupBy("blob_oid").agg(F.count(F.lit(1)).alias("n_saves"))
        return bad.join(uses, "blob_oid").select("blob_oid", F.col("n_saves").cast("bigint"), "reason")

    # -- versions -----------------------------------------------------------------------------------
    @cached_property
    def usable(self) -> DataFrame:
        ok = self.parsed.where("accepted").select("blob_oid")
        return self._kept_available.join(ok, "blob_oid", "left_semi")

    @cached_property
    def version_ids(self) -> DataFrame:
        return timeline.number_versions(self.usable, self._first_version_id)

    @cached_property
    def versions(self) -> DataFrame:
        """version_id, model_id, sha, commit_time, blob_oid, ord; kept in the checkpoint folder, as most tables start from it."""
        numbered = timeline.version_ordinal(self.version_ids).select(
            "version_id", "model_id", "sha", "commit_time", "blob_oid", "ord")
        ensure_checkpoint_dir(numbered.sparkSession)
        return numbered.checkpoint()

    @cached_property
    def model_index(self) -> DataFrame:
        return timeline.model_index(self.versions)

    # -- triples ------------------------------------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        """The statements of every version, duplicates kept."""
        v = self.version_ids.select("version_id", "blob_oid")
        return v.join(self.statements, "blob_oid").select(
            "version_id", "subj", "subj_is_bnode", "pred", "obj", "obj_is_literal")

    @cached_property
    def axiom_pivot(self) -> DataFrame:
        v = self.version_ids.select("version_id", "blob_oid")
        return v.join(skolem.axiom_pivot(self.statements), "blob_oid").select(
            "version_id", "bnode", "src", "prop", "tgt")

    @cached_property
    def skolem_map(self) -> DataFrame:
        v = self.version_ids.select("version_id", "blob_oid")
        m = skolem.skolem_map(skolem.axiom_pivot(self.statements))
        return v.join(m, "blob_oid").select("version_id", "bnode", "skolem")

    @cached_property
    def skolem_rewrite(self) -> DataFrame:
        v = self.version_ids.select("version_id", "blob_oid")
        return v.join(skolem.skolem_rewrite(self.statements), "blob_oid").select(
            "version_id", "subject", "predicate", "object", "obj_is_literal")

    @cached_property
    def document_triples(self) -> DataFrame:
        return self._triples_in(self.parsed)

    @staticmethod
    def _triples_in(parsed: DataFrame) -> DataFrame:
        return skolem.skolemized_triples(turtle.statement_triples(parsed.where("not scattered")), turtle.statement_rows(parsed.where("scattered")))

    def keep_statements(self) -> None:
        """Cut the documents into triples once, for builds that go through all of them several times.

        Each document meets the versions that hold it while it is still a single row, so neither its
        statements nor its triples are shuffled or sorted for that.
        """
        holders = self.versions.groupBy("blob_oid").agg(F.collect_list("version_id").alias("version_ids"))
        documents = self.parsed.join(holders.hint("shuffle_hash"), "blob_oid")
        kept = turtle.statement_triples(documents, carried=["scattered", "version_ids"]).checkpoint()

        def triples(statements: DataFrame, key: str) -> DataFrame:
            return skolem.skolemized_triples(
                statements.where("not scattered"), statements.where("scattered").select(key, F.inline_outer("triples")), key)

        by_version = kept.select(F.explode("version_ids").alias("version_id"), "scattered", "triples")
        self.raw = by_version.select("version_id", F.inline_outer("triples"))
        self.triples = triples(by_version, "version_id").select("version_id", "subject", "predicate", "object", "obj_is_literal")
        self.document_triples = triples(kept, "blob_oid")

    def triples_by_bucket(self, held: DataFrame) -> DataFrame:
        """The triples of some versions with their ``bucket``, each bucket's brought together.

        ``held`` has blob_oid, bucket and version_id.  Documents meet their versions and buckets as single rows and are
        cut into triples where these are used.
        """
        versions = held.groupBy("blob_oid", "bucket").agg(F.collect_list("version_id").alias("version_ids"))
        documents = self.parsed.join(versions.hint("shuffle_hash"), "blob_oid").withColumn("blob_oid", F.struct("bucket", "version_ids"))
        bucket = F.col("blob_oid.bucket")
        whole = skolem.whole_triples(turtle.statement_triples(documents.where("not scattered").hint("rebalance", bucket)))
        # Blank nodes are brought together by themselves, which spreads the document again.
        scattered = skolem.scattered_triples(turtle.statement_rows(documents.where("scattered"))).hint("rebalance", bucket)
        return whole.unionByName(scattered).select(
            bucket.alias("bucket"), F.explode("blob_oid.version_ids").alias("version_id"), "subject", "predicate", "object", "obj_is_literal")

    def _documents_of(self, versions: DataFrame) -> DataFrame:
        return self.parsed.join(versions.select("blob_oid"), "blob_oid", "left_semi")

    def triples_of(self, versions: DataFrame) -> DataFrame:
        """The triples of the documents of some versions only."""
        return self._triples_in(self._documents_of(versions))

    def statements_of(self, versions: DataFrame) -> DataFrame:
        """The statements of the documents of some versions only."""
        return turtle.statement_rows(self._documents_of(versions)).repartition("blob_oid")

    @cached_property
    def latest_versions(self) -> DataFrame:
        """Each model's version of greatest ordinal."""
        last = F.max_by(F.struct("version_id", "blob_oid", "commit_time"), "ord")
        return self.versions.groupBy("model_id").agg(F.max("ord").alias("ord"), last.alias("v")).select("model_id", "ord", "v.*")

    @cached_property
    def history(self) -> DataFrame:
        """Every triple row with its version's model, ordinal and time (the store over time)."""
        v = self.versions.select("version_id", "blob_oid", "model_id", "ord", "commit_time")
        return v.join(self.document_triples, "blob_oid").select(
            "version_id", "model_id", "ord", "commit_time", "subject", "predicate", "object", "obj_is_literal")

    @cached_property
    def triples(self) -> DataFrame:
        return self.history.select("version_id", "subject", "predicate", "object", "obj_is_literal")

    @cached_property
    def presence(self) -> DataFrame:
        return diff.triple_presence(self.history)

    @cached_property
    def steps(self) -> DataFrame:
        """Which triples each save added or removed.

        Versions are compared by hashes; only the triples that changed are then brought together as text.
        """
        held = diff.changes_by_document(self.changed_keys)
        documents = self.parsed.join(held.hint("shuffle_hash"), "blob_oid")
        # The triples of a document go with the version that holds it.
        return diff.changed_triples(self._triples_in(documents.withColumn("blob_oid", F.struct(*held.columns))), "blob_oid")

    @cached_property
    def changed_keys(self) -> DataFrame:
        """Hashes of the triples that each save added and removed."""
        return diff.changed_keys(self.versions, diff.triple_sets(self.document_triples))

    @cached_property
    def counts(self) -> DataFrame:
        """Per-version sizes and deltas, from the documents of neighbouring versions."""
        return diff.neighbour_counts(self.versions, diff.triple_sets(self.document_triples))

    def write_versions(self, path: str) -> DataFrame:
        """Write the versions table; tables built afterwards read it instead of comparing the versions again."""
        self.version_metrics().write.mode("overwrite").parquet(path)
        self._written_versions = self.versions.sparkSession.read.parquet(path)
        return self._written_versions

    def version_metrics(self, compat: bool = False) -> DataFrame:
        if self._written_versions is not None and not compat:
            return self._written_versions
        v = self.versions.join(self.model_index, "model_id").select(
            "version_id", "model_id", "sha", "commit_time", "blob_oid", "ord", "model_idx")
        return diff.version_metrics(v, self.counts, compat=compat)

    # -- annotations and models ---------------------------------------------------------------------
    @cached_property
    def own_annotations(self) -> DataFrame:
        """Title and state triples of each model's own IRI.

        Only statements that mention the title or state predicate are tokenized; both
        are IRI-subject triples, so no skolem ids are needed.
        """
        preds = [f"<{ann.TITLE_PREDICATE}>", f"<{ann.STATE_PREDICATE}>"]
        rows = turtle.statement_rows(self.parsed, mentioning=preds).where(~F.col("subj_is_bnode")).select(
            "blob_oid", F.col("subj").alias("subject"), F.col("pred").alias("predicate"),
            F.col("obj").alias("object"))
        v = self.versions.select("version_id", "blob_oid", "model_id", "ord")
        return ann.own_annotations(v.join(rows, "blob_oid"))

    @cached_property
    def latest_annotation(self) -> DataFrame:
        return ann.latest_annotation(self.own_annotations)

    @cached_property
    def model_annotations(self) -> DataFrame:
        return ann.model_annotations(self.versions, self.latest_annotation)

    def model_rollup(self, compat: bool = False) -> DataFrame:
        return ann.model_rollup(self.version_metrics(compat), self.model_annotations, compat=compat)

    # -- catalog and effort -------------------------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        if self._catalog is not None:
            return self._catalog
        if self.catalog_entries is None:
            raise ValueError("no catalog given")
        return catalog_src.parse_catalog(self.catalog_entries)

    @cached_property
    def curation_metrics(self) -> DataFrame:
        return effort.curation_metrics(self.versions, self.version_metrics(), self.model_annotations, self.catalog,
                                       tz=self.tz)

    @cached_property
    def report(self) -> DataFrame:
        return report.report_rows(self.curation_metrics)

    @cached_property
    def report_versions(self) -> DataFrame:
        return report.report_versions(self.version_metrics(), self.report)

    def ingest_counts(self) -> DataFrame:
        """Saves, unavailable saves, rejected saves, versions, models and raw statement rows."""
        k = F.lit(1).alias("k")
        n_saves = self.saves.agg(k, F.count(F.lit(1)).alias("n_saves"))
        n_unavail = timeline.missing_blobs(self.saves, self.blobs).agg(k, F.count(F.lit(1)).alias("n_unavailable"))
        n_rej = self.rejected_documents.agg(k, F.coalesce(F.sum("n_saves"), F.lit(0)).alias("n_rejected"))
        n_ver = self.versions.agg(k, F.count(F.lit(1)).alias("n_versions"),
                                  F.count_distinct("model_id").alias("n_models"))
        n_raw = self.raw.agg(k, F.count(F.lit(1)).alias("n_raw_triples"))
        # Each side is a single aggregate row, joined on a constant key.
        one = n_saves.join(n_unavail, "k").join(n_rej, "k").join(n_ver, "k").join(n_raw, "k")
        return one.select(*[F.col(c).cast("bigint").alias(c) for c in
                            ("n_saves", "n_unavailable", "n_rejected", "n_versions", "n_models", "n_raw_triples")])


class StoredHistory(EditHistory):
    """The same tables served from a store written by :func:`editscope.sources.sinks.build_store`.

    Reports and effort metrics then read the persisted versions and triples instead
    of parsing documents again.  Tables that only exist during a build (commits,
    saves, parsed documents, bag-semantics metrics) are not available here.
    """

    def __init__(self, spark, root: str, catalog_entries: DataFrame | None = None, tz: str = "UTC",
                 catalog: DataFrame | None = None):
        from editscope.sources.sinks import open_store

        self.store = open_store(spark, root, ("versions", "triples", "models"))
        self._raw_path = f"{root}/raw"
        super().__init__(None, None, catalog_entries, tz=tz, checkpoint_parse=False, catalog=catalog)

    @cached_property
    def versions(self) -> DataFrame:
        return self.store["versions"].select("version_id", "model_id", "sha", "commit_time", "blob_oid", "ord")

    @cached_property
    def model_index(self) -> DataFrame:
        return self.store["versions"].select("model_id", "model_idx").distinct()

    def version_metrics(self, compat: bool = False) -> DataFrame:
        if compat:
            raise ValueError("the store keeps set-semantics metrics only")
        return self.store["versions"]

    @cached_property
    def triples(self) -> DataFrame:
        return self.store["triples"]

    @cached_property
    def raw(self) -> DataFrame:
        return self.store["versions"].sparkSession.read.parquet(self._raw_path)

    @cached_property
    def history(self) -> DataFrame:
        v = self.versions.select("version_id", "model_id", "ord", "commit_time")
        return self.triples.join(v, "version_id").select(
            "version_id", "model_id", "ord", "commit_time", "subject", "predicate", "object", "obj_is_literal")

    @cached_property
    def steps(self) -> DataFrame:
        return diff.triple_steps(self.history)

    @cached_property
    def own_annotations(self) -> DataFrame:
        return ann.own_annotations(self.history)
