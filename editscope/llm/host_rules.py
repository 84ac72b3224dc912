"""Quality rules for documents, and for the hosts that they come from.

Each document is held against simple rules.  The share of failures per host says how far the rest
of that host can be trusted.  A host with few documents says little, so its share is shrunk
towards that of all hosts by a beta prior fitted to the hosts themselves.  Documents of a host
that fails are dropped even if they pass the rules on their own.

All steps are column expressions.  A document's words stay in its row, so nothing is shuffled but
a few numbers per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.session import ensure_checkpoint_dir

_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 5
#: Parts that a host's documents are spread over to meet its verdict.
_PARTS = 32


def _repeated_words(places: Column) -> Column:
    """Words covered by windows that start at ``places``, which are in ascending order."""
    start = F.struct(F.lit(-_WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
    add = lambda so_far, at: F.struct(at.alias("last"), (so_far.n + F.least(F.lit(_WINDOW), at - so_far.last)).alias("n"))
    return F.aggregate(places, start, add, lambda so_far: so_far.n)


def text_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs without ASCII white space.  ``word_chars`` counts their characters, ``n_symbols``
    those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in five-word windows that occur twice or more in the text.  A null
    text has none of them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, lines, windows, ordered = map(F.col, ("__words", "__lines", "__windows", "__ordered"))
    split = documents.withColumns({
        "__symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "__lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "__words": F.filter(F.split(text, _SPACE), lambda x: x != ""),
    }).drop(text_col)
    hashed = split.withColumn("__windows", F.when(F.size(words) >= _WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(_WINDOW)]))))
    # Windows in hash order stand beside their equals; only texts that repeat one need the order.
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    sorted_ = hashed.withColumn("__ordered", F.when(repeats, F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    equal = lambda x, i: (F.get(ordered, i - 1).hash == x.hash) | (F.get(ordered, i + 1).hash == x.hash)
    places = F.sort_array(F.transform(F.filter(ordered, lambda x, i: F.coalesce(equal(x, i), F.lit(False))), lambda x: x["at"]))
    return sorted_.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.col("__symbols").cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.coalesce(_repeated_words(places), F.lit(0)).cast("long"),
    }).drop("__symbols", "__words", "__lines", "__windows", "__ordered")


def fails_rules() -> Column:
    """Under ten words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def prior_weight(mean: float, spread: float, inverse: float) -> float:
    """Documents that the rate of all hosts counts for, from the mean and variance of the hosts' shares.

    Shares also differ by chance, the more the fewer documents a host has (``inverse``: the mean of 1 / n).  Only
    what is left of the variance tells hosts apart.  Where nothing is left, they share one rate.
    """
    chance = mean * (1 - mean)
    real = (spread - chance * inverse) / (1 - inverse) if inverse < 1 else 0.0
    return min(max(chance / real - 1, 0.0), 1e9) if real > 0 else 1e9


def failing_hosts(judged: DataFrame, limit: float) -> DataFrame:
    """Hosts whose shrunk share of failures is above ``limit``; ``judged`` has ``host`` and ``base_failed``."""
    hosts = judged.where("host is not null").groupBy("host").agg(F.count("host").alias("n"), F.count_if("base_failed").alias("failed"))
    share = F.col("failed") / F.col("n")
    rates = hosts.agg(F.avg(share).alias("mean"), F.var_samp(share).alias("spread"), F.avg(1 / F.col("n")).alias("inverse")).first()
    weight = prior_weight(rates["mean"] or 0.0, rates["spread"] or 0.0, rates["inverse"] or 1.0)
    mean = rates["mean"] or 0.0
    shrunk = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    return hosts.withColumn("failure_rate", shrunk).where(F.col("failure_rate") > limit)


def judge_hosts(documents: DataFrame, limit: float = 0.5, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Return each document's id, its statistics, ``base_failed`` (by the rules) and ``kept``.

    A document is kept if it passes the rules and its host does not fail on more than ``limit`` of
    its documents, shrunk towards the rate of all hosts.  Documents without a host are judged on
    their own.  Repeated rows count as often as they occur.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    own = documents.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    judged = text_statistics(own).withColumn("base_failed", fails_rules()).checkpoint()
    # A host can hold a large share of all documents, so its verdict goes to every part of them.
    failing = failing_hosts(judged, limit).select("host", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"), F.lit(True).alias("host_failed"))
    judged = judged.withColumn("part", F.pmod(F.xxhash64("id", "n_words", "word_chars"), F.lit(_PARTS)).cast("int"))
    kept = ~F.col("base_failed") & F.col("host_failed").isNull()
    return judged.join(failing, ["host", "part"], "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))


def host_judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it and its host pass."""
    return judge_hosts(spark.read.parquet(f"{data_dir}/documents.parquet"))
