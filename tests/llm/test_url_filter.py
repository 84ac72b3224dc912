"""Address parts, rules and the model's verdicts."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from editscope.llm import url_filter

# Made-up addresses: url, host, path, rule.
CASES = [
    ("http://Www.Shop.Example.NET/en/1?x=/de/", "www.shop.example.net", "/en/1", "example.net/en/"),
    ("https://a.net/en/", "a.net", "/en/", "net/"),
    ("https://a.net", "a.net", "", None),
    ("https://xexample.net/en/", "xexample.net", "/en/", "net/"),
    ("ftp://example.com/de/a#b", "example.com", "/de/a", "example.com/de/"),
    ("http://example.com/DE/", "example.com", "/DE/", None),
    ("http://example.org/fr/http://b.net/", "example.org", "/fr/http://b.net/", "org/fr/"),
    ("http://ÄB.org?x/fr/", "Äb.org", "", None),
    ("://x/y", "x", "/y", None), ("a.net/en/", "", "", None), ("", "", "", None), (None, "", "", None), ("http://", "", "", None),
]


def test_parts_and_rules(spark):
    rows = [(i, c[0], "x", "y") for i, c in enumerate(CASES)] + [(0, CASES[0][0], "x", "y"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, __grams string")
    got = url_filter.judge_urls(pages, url_filter.train(url_filter.labelled_urls(spark))).collect()
    assert len(got) == len(rows)
    verdicts = {text: says for says, text in url_filter.RULES}
    for r in got:
        if r.page_id is not None:
            assert (r.host, r.path, r.rule) == CASES[r.page_id][1:]
        assert r.verdict == verdicts.get(r.rule, r.verdict) and r.verdict in ("allow", "block")
        assert r.host or r.verdict == "allow"


def test_unseen_hosts(spark):
    unwanted = ["mega-casino", "free-bets-now", "pills-cheap", "track-ads"]
    ordinary = ["philosophy", "the-river", "tionther", "ballooning"]
    pages = spark.createDataFrame([(i, f"https://{h}.example.com/en/{i}") for i, h in enumerate(unwanted + ordinary)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.train(url_filter.labelled_urls(spark))).collect()}
    assert [got[i] for i in range(8)] == ["block"] * 4 + ["allow"] * 4


def test_path_decides_on_a_host_that_says_nothing(spark):
    pages = spark.createDataFrame([(0, "https://site9.example.com/bonus-spins/claim"), (1, "https://site9.example.com/papers/grammar")], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.train(url_filter.labelled_urls(spark))).collect()}
    assert got == {0: "block", 1: "allow"}


def test_after_an_observed_query(spark):
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    pages = spark.createDataFrame([(1, "https://library.example.com/")], "page_id long, url string")
    model = url_filter.train(url_filter.labelled_urls(spark))
    assert url_filter.judge_urls(pages, model).first().verdict == "allow"
    assert url_filter.judge_urls(pages.limit(0), model).collect() == []
