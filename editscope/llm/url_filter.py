"""Allow or block pages by their address.

Explicit rules come first.  Where none fits, a logistic regression over hashed character n-grams
of host and path decides.  It is trained from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.session import work_path

BLOCK, ALLOW = "block", "allow"

#: Verdict and address part; the longest rule that fits a page decides.
RULES = ((BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/"))

#: Typical host names of unwanted pages (gambling, medicine, advertising, adult, fraud, link farms), made up as training examples.
UNWANTED_HOSTS = (
    "casino-royal", "best-casino", "win-casino", "online-casino-win", "casino-slots", "lucky-slots", "poker-win", "win-big", "jackpot-win",
    "bets-online", "sports-bets", "free-spins", "pills-online", "discount-pills", "cheap-meds", "diet-pills",
    "track-clicks", "ads-server", "popup-ads", "click-track", "free-ads", "xxx-videos", "hot-singles", "adult-cams",
    "cheap-loans", "fast-cash", "free-money", "replica-watches", "cheap-replica", "link-farm", "content-farm", "spam-links",
    "spam-blog",
)
#: Host names of ordinary pages, made up as training examples.
ORDINARY_HOSTS = (
    "library", "university", "citynews", "weather", "gardening", "thinking", "recipes", "history", "the-times", "mathematics", "physics",
    "parliament", "museum", "bicycle", "orchestra", "station", "nation", "traveller", "another", "together", "weathering", "literature",
    "north-shore", "open-data", "the-herald", "astronomy", "healthcare", "translation", "education", "theatre", "handwork", "winter",
    "farming", "harbour", "linguistics", "adulthood",
)
_SITES = ("{}.example.com", "www.{}.example.net", "m.{}.example.org", "blog.{}.example.com")
#: Paths that say nothing, and paths typical of unwanted and of ordinary pages, made up as training examples.
_PATHS = ("/en/1234", "/de/77.html", "/fr/905/", "/es/3")
UNWANTED_PATHS = ("/claim-your-bonus", "/signup/free-spins", "/buy-now/no-prescription", "/go/click-here", "/win/prize-draw", "/loan/instant-approval")
ORDINARY_PATHS = ("/articles/spring-walks", "/about/staff", "/research/papers", "/lessons/grammar", "/archive/council", "/recipes/bread")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table of addresses (host, path) with label 1 for unwanted ones.

    Each host stands with paths that say nothing, and once with a path of its own kind; these also stand on hosts that say nothing.
    """
    rows = []
    for label, names, paths in ((1.0, UNWANTED_HOSTS, UNWANTED_PATHS), (0.0, ORDINARY_HOSTS, ORDINARY_PATHS)):
        rows += [(site.format(name), path, label) for name in names for site, path in zip(_SITES, _PATHS)]
        rows += [(_SITES[k % 4].format(name), paths[k % len(paths)], label) for k, name in enumerate(names)]
        rows += [(f"site{k}.example.com", path, label) for path in paths for k in range(4)]
    return spark.createDataFrame(rows, "host string, path string, label double").coalesce(1)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none fits.

    A rule fits its host and all subdomains where the path starts with the rule's path.  Rules are
    part of the expression, so keep to some hundreds of them.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _grams(host: Column, path: Column, sizes: Sequence[int]) -> Column:
    """Character n-grams of the host, its ends marked, and of the path; these start with another mark."""
    def of(text: Column, mark: str, size: int) -> Column:
        last = F.length(text) - size + 1
        cut = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size))))
        return F.when(last >= 1, cut).otherwise(F.array().cast("array<string>"))

    ends = F.concat(F.lit("."), host, F.lit("."))
    return F.concat(*[of(ends, "h", n) for n in sizes], *[of(path, "p", n) for n in sizes])


def train(labelled: DataFrame, sizes: Sequence[int] = (3, 4), features: int = 1 << 14) -> PipelineModel:
    """Fit the regression on columns host, path and label (1: unwanted)."""
    spark = labelled.sparkSession
    table = labelled.select(_grams(F.col("host"), F.col("path"), sizes).alias("__grams"), F.col("label").alias("__label"))
    fitted = Pipeline(stages=[
        HashingTF(inputCol="__grams", outputCol="__features", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="__features", labelCol="__label", probabilityCol="__probability", rawPredictionCol="__raw",
                           predictionCol="__prediction", regParam=0.01, maxIter=40, standardization=False)]).fit(table)
    # A fitted model holds on to its session, which cannot be sent to tasks once the session has observed a query; a stored one does not.
    path = work_path(spark, "url-model")
    fitted.write().save(path)
    return PipelineModel.load(path)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url",
               sizes: Sequence[int] = (3, 4)) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict`` and ``unwanted`` (the model's probability).

    ``rule`` is null where the model decides.  A page without a host has nothing to judge and is
    allowed.  Repeated pages are judged alike.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("__id"), host.alias("host"), path.alias("path"))
    scored = model.transform(parts.withColumn("__grams", _grams(F.col("host"), F.col("path"), sizes)))
    unwanted = vector_to_array("__probability")[1]
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    modelled = F.when((unwanted > 0.5) & (F.col("host") != ""), BLOCK).otherwise(ALLOW)
    return scored.select(F.col("__id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(verdict, modelled).alias("verdict"), unwanted.alias("unwanted"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their address."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), train(labelled_urls(spark)))
