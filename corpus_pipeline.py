"""Prepare a training corpus: from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before it kept.
All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.llm.benchmark_overlap import benchmark_matches, is_contaminated
from editscope.llm.encode import default_tokenizer
from editscope.llm.near_duplicates import near_duplicates
from editscope.llm.packing import pack, token_pieces
from editscope.llm.quality import scored_documents
from editscope.llm.repeated_passages import remove_repeated_passages
from editscope.session import work_path

#: Words of a passage that counts as repeated; shorter ones are common phrases and notices.
PASSAGE_WORDS = 50
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
ROW = "__row"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number per row, written once so that every read finds the same numbers.

    Ids can be missing or repeated; with the numbers, a decision holds for the row it was made on.
    """
    path = work_path(spark, "numbered")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def _own_names(docs: DataFrame) -> dict[str, str]:
    """Names for all columns but the id and the text that no operator's result has."""
    return {c: f"own_{k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")}


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their first names."""
    names = _own_names(docs)
    return found.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose number is not in ``dropped``."""
    return numbered.join(dropped.select(ROW), ROW, "left_anti").select([c for c in numbered.columns if c != ROW])


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    names = _own_names(docs)
    found = scored_documents(spark, data_dir, docs.withColumnsRenamed(names), keep=(*names.values(), "text"))
    return _restored(found.where("predicted = 1"), docs)


def different_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of near duplicates; rows without an id come last."""
    numbered = _numbered(spark, docs)
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col(ROW).alias("row"))
    found = near_duplicates(numbered.select(key.alias("key"), "text"), id_col="key")
    return _without(numbered, found.where("not kept").select(F.col("key.row").alias(ROW)))


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing else go.

    Smaller ids are earlier, rows without an id earliest; rows that share an id are documents of their own.
    A document that loses words has the rest joined by single spaces, and ``n_chars`` follows.
    """
    names = _own_names(docs)
    numbered = _numbered(spark, docs).withColumnsRenamed(names)
    cut = remove_repeated_passages(numbered, window=PASSAGE_WORDS, keep=(*names.values(), "text"), row_col=ROW)
    changed = F.col("n_removed") > 0
    out = cut.where("n_removed = 0 or n_removed < n_words").withColumn("text", F.when(changed, F.col("kept_text")).otherwise(F.col("text")))
    if "n_chars" in names:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn(names["n_chars"], F.when(changed, F.length("text").cast(kind)).otherwise(F.col(names["n_chars"])))
    return _restored(out, docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that largely consist of benchmark text."""
    found = benchmark_matches(docs.withColumnsRenamed(_own_names(docs)), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _restored(found.where(~is_contaminated()), docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of every document in training sequences, token ids included; see ``packing.token_pieces``."""
    return pack(token_pieces(docs, default_tokenizer(), END_OF_DOCUMENT, SEQUENCE_TOKENS, with_ids=True), SEQUENCE_TOKENS)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", different_documents),
    ("repeated passages", new_passages),
    ("benchmark text", uncontaminated_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
