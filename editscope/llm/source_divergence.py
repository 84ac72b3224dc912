"""How much the sources of each language differ in their words, and by which words.

One table for ``bytes.translate`` lowers letters and blanks separators in a single pass, so that
``bytes.split`` yields the terms of a text.  A ``Counter`` per document gives its frequencies;
tasks add them up by language and source before anything is shuffled.  From there on only sparse
counts travel: a term's row names the sources that use it, and terms that a source never uses are
reckoned from its totals.

Two sources are compared by the triangular discrimination of their smoothed term shares, in whole
billionths, so that results do not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editscope.session import ensure_checkpoint_dir

#: Terms with fewer documents of a language say little about a source.
MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Distinct terms that a task holds before it passes its sums on.
HELD_TERMS = 1 << 19
#: Term counts that one task compares, and sources on either side of a comparison.
BUCKET_COUNTS, BLOCK_SOURCES = 1 << 20, 256

#: Letters and the bytes of non-ASCII characters stay, A-Z lower-cased; all else separates terms.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))

_COUNTS = "lang string, source string, term string, n long, documents long"


def _sums(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (n, documents) in held.items():
        terms = [None, *n]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
             pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *n.values()], pa.int64()),
             pa.array([0, *(documents[t] for t in n)], pa.int64())], ["lang", "source", "term", "n", "documents"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; a row without a term names each pair."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    size = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            n, documents = held[lang, source]
            size -= len(n)
            found = Counter(text.as_buffer().to_pybytes().translate(_TERM_BYTES).split())
            n.update(found)
            documents.update(found.keys())
            size += len(n)
            if size > HELD_TERMS:
                yield from _sums(held)
                held.clear()
                size = 0
    yield from _sums(held)


def term_counts(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One row per language and term with its occurrences ``n`` and its ``sources``, an array of (source, own).

    Terms with fewer than ``min_documents`` documents of the language are left out.  A row without
    a term names all sources of the language, each with ``own`` = 0.
    """
    column = lambda name, alias: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(alias)
    read = documents.select(column(lang_col, "lang"), column(source_col, "source"), column(text_col, "text"))
    # One exchange serves both sums: all rows of a term are already together.
    by_source = read.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term") \
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("own"), F.sum("documents").alias("documents"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("own").alias("n"), F.collect_list(F.struct("source", "own")).alias("sources"))
    return by_term.where(F.col("term").isNull() | (F.col("documents") >= min_documents)).drop("documents")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A count's smoothed share of all counts, in billionths, at least 1; null without terms."""
    return F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(10 ** 9), F.nullif((total + 2 * terms).cast("decimal(20,0)"), F.lit(0))) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Divergence of each two sources of a tile, over the terms that any of them uses in this bucket.

    Terms that neither source uses are left out here; ``unused`` is what each of them would add.
    """
    lang, _, low, high = (k.as_py() for k in key)
    named = table["term"].is_null().to_numpy()
    block, share = table["block"].to_numpy(), table["p"].to_numpy()
    sources = table["source"].combine_chunks().dictionary_encode()
    terms = table["term"].combine_chunks().dictionary_encode()
    names, number, term = sources.dictionary, sources.indices.to_numpy(), terms.indices.fill_null(-1).to_numpy()
    n_terms = len(terms.dictionary)
    base, side = np.zeros(len(names), dtype=np.int64), np.zeros(len(names), dtype=np.int64)
    base[number[named]], side[number[named]] = share[named], block[named]
    left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
    unused = (base[left, None] - base[right]) ** 2 // np.maximum(base[left, None] + base[right], 1)
    total = np.zeros_like(unused)
    order = np.argsort(term[~named], kind="stable")
    term, number, share = term[~named][order], number[~named][order], share[~named][order]
    for at in range(0, n_terms, 1024):
        own = slice(*np.searchsorted(term, [at, at + 1024]))
        p = np.tile(base, (min(1024, n_terms - at), 1))
        p[term[own] - at, number[own]] = share[own]
        q = p[:, right]
        for k, source in enumerate(left):
            one = p[:, source, None]
            total[k] += ((one - q) ** 2 // (one + q)).sum(axis=0)
    a, b = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
    different = a < b if low == high else np.ones(len(a), dtype=bool)
    return pa.table({
        "lang": pa.array([lang] * int(different.sum()), pa.string()), "a": names.take(pa.array(a[different])), "b": names.take(pa.array(b[different])),
        "value": (total - n_terms * unused).ravel()[different], "unused": unused.ravel()[different]})


def _pairs(used: DataFrame, langs: DataFrame, buckets: int) -> DataFrame:
    """Divergence of each source from every other one of its language, over all kept terms."""
    own_bucket = F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int")
    placed = used.withColumn("blocks", F.ceil(F.col("n_sources") / BLOCK_SOURCES).cast("int")).select(
        "lang", "source", "term", "p", "blocks", F.pmod(F.xxhash64("source"), "blocks").cast("int").alias("block"),
        F.explode(F.when(F.col("term").isNull(), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(own_bucket))).alias("bucket"))
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "lang", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "source", "term", "p")
    partial = tiles.groupBy("lang", "bucket", "low", "high").applyInArrow(_compare, "lang string, a string, b string, value long, unused long")
    # Which source a bucket names first follows the order of its rows.
    summed = partial.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value"), F.first("unused").alias("unused")).join(langs, "lang")
    either = lambda one, other: F.struct(F.col(one).alias("source"), F.col(other).alias("item"))
    return summed.select("lang", F.inline(F.array(either("a", "b"), either("b", "a"))), (F.col("value") + F.col("unused") * F.col("n_terms")).alias("value"))


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rank, for each source of each language, the other sources and its own terms by divergence.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` names every
    other source of the language, the most different first.  Part ``term`` names up to ``top_terms``
    terms that the source uses more than the language as a whole.  Ties go by the item's bytes.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased; a term counts if at least
    ``min_documents`` documents of the language have it.  Null texts, languages and sources count
    as empty ones, and repeated rows as often as they occur.  A source without terms is compared
    like any other; where a language keeps no term, all its sources are alike (0).
    """
    ensure_checkpoint_dir(documents.sparkSession)
    counts = term_counts(documents, text_col, lang_col, source_col, min_documents).checkpoint()
    langs = counts.groupBy("lang").agg(F.count("term").alias("n_terms"), F.sum("n").alias("lang_total"),
                                       F.max(F.when(F.col("term").isNull(), F.size("sources"))).alias("n_sources"))
    entries = counts.select("lang", "term", "n", F.inline("sources"))
    totals = entries.groupBy("lang", "source").agg(F.sum("own").alias("total"))
    used = entries.join(totals, ["lang", "source"]).join(langs, "lang") \
        .withColumn("p", F.coalesce(_share(F.col("own"), F.col("total"), F.col("n_terms")), F.lit(0).cast("long")))
    size = counts.agg(F.sum(F.size("sources"))).first()[0] or 0
    pairs = _pairs(used, langs.select("lang", "n_terms"), max(1, math.ceil(size / BUCKET_COUNTS)))

    q = _share(F.col("n"), F.col("lang_total"), F.col("n_terms"))
    terms = used.where("own > 0").withColumn("q", q).where("p > q").select("lang", "source", F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))
    return _ranked(pairs, "pair").unionByName(_ranked(terms, "term").where(F.col("rank") <= top_terms))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources differ most, language by language, and the terms that set each apart."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
