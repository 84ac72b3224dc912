"""Quality scores from gradient-boosted trees over document statistics.

The statistics describe whole texts in a few numbers: which kinds of characters they use, how long
words and lines are, and how much of them repeats.  They are computed where the documents are;
only the statistics of a bounded sample of labelled documents reach the driver, where the trees
are fitted (see ``boosting``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.llm import boosting
from editscope.llm import tokens as tk
from editscope.session import ensure_checkpoint_dir

#: Most labelled documents that the trees are fitted on; beyond it, a fixed pseudo-random choice.
TRAINING_ROWS = 20_000

#: Kinds of bytes whose shares are measured; bytes outside all of them form one more kind.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:", "!?", "#*$%&|<>", "()[]{}\"'-", "@/\\_=+~^`")
_KIND = np.full(256, len(KINDS), dtype=np.int64)
for _k, _characters in enumerate(KINDS):
    _KIND[np.frombuffer(_characters.encode(), dtype=np.uint8)] = _k
_KIND[0x80:] = len(KINDS) + 1
_N_KINDS = len(KINDS) + 2
_NOT_NEWLINE = np.arange(256) != 0x0A


def _distinct(hashes: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each document of a block has."""
    marked = np.unique((document.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    return np.bincount((marked >> np.uint64(40)).astype(np.int64), minlength=n)


def statistics(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of numbers per text; an empty text has all zeros."""
    out = []
    for block in tk.blocks(texts):
        n, size = len(block), np.diff(block.offsets)
        owner = np.repeat(np.arange(n) * _N_KINDS, size)
        kinds = np.bincount(owner + _KIND[block.data], minlength=n * _N_KINDS).reshape(n, _N_KINDS)
        found, lines = tk.words(block), tk.words(block, _NOT_NEWLINE)
        starts, document = tk.window_starts(found.counts, found.bounds, 5)
        windows = tk.span_hashes(found.hashes, starts, starts + 5)
        part = lambda a, b: a / np.maximum(b, 1)
        out.append(np.column_stack([
            part(kinds, size[:, None]), np.log1p(size), np.log1p(found.counts), part(size, found.counts), part(found.counts, lines.counts),
            part(_distinct(found.hashes, found.documents(), n), found.counts),
            part(_distinct(windows, document, n), np.bincount(document, minlength=n)),
            part(_distinct(lines.hashes, lines.documents(), n), lines.counts)]))
    return np.concatenate(out) if out else np.zeros((0, _N_KINDS + 7))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = statistics(batch["text"]).astype(np.float32)
        values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch["id"], values], ["id", "stats"])


def quality_scores(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                   training_rows: int = TRAINING_ROWS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every document between 0 and 1; higher means that label 1 is likelier.

    Returns the id, the columns named in ``keep`` and ``score``, one row per document.  The trees learn from the documents that
    ``labels`` names by id with 0 or 1; other and missing labels are ignored, and an id with
    several labels counts once for each.  Null and empty texts get a score like any other; without
    usable labels, every score is the same.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    id_type = documents.schema[id_col].dataType.simpleString()
    measured = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(_measure, f"id {id_type}, stats array<float>").checkpoint()
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    chosen = known.join(measured, "id").orderBy(F.xxhash64("id"), "label", "id").select("label", "stats").limit(training_rows).toArrow()
    width = statistics(pa.array([""])).shape[1]
    rows = chosen["stats"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    shared = spark.sparkContext.broadcast(boosting.fit(rows, chosen["label"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = batch["stats"].flatten().to_numpy().reshape(-1, width)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(shared.value.scores(stats))], [id_col, "score"])

    if not keep:
        return measured.mapInArrow(score, f"`{id_col}` {id_type}, score double")

    # Measuring once more costs less than storing whole rows or joining scores to them.
    carried = list(dict.fromkeys((id_col, *keep)))

    def measure_and_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = statistics(batch[text_col]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in carried), pa.array(shared.value.scores(stats))], [*carried, "score"])

    schema = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in carried)
    return documents.select(*dict.fromkeys((*carried, text_col))).mapInArrow(measure_and_score, f"{schema}, score double")


def is_held_out(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """A fixed share of documents, kept out of training to measure accuracy."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def scored_documents(spark: SparkSession, data_dir: str, documents: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet") if documents is None else documents
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out(5, 0))
    scores = quality_scores(documents, labels, keep=keep)
    return scores.select("doc_id", *keep, is_held_out(5, 0).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
