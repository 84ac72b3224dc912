"""Divergence of sources against a direct calculation with Python's own whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from editscope.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = set()
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        own = {s: c for (x, s), c in counts.items() if x == lang}
        whole = sum(own.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (c[t] + 2) // total for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(c) for s, c in own.items()}, shares(whole)
        for s in own:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in own if o != s]
            terms = [(t, f(p[s][t], q[t])) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def made_up_rows():
    rng = random.Random(7)
    words = ["the", "The", "river", "naïve", "Ünder", "ünder", "日本", "a1b", "x-y", " ", "rare", "it's", "Z", "é"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(12))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "é", None])) for _ in range(300)]
    return rows + [(None, "en", "silent"), ("", "fr", "a"), ("once", "fr", "b"), (None, None, None), ("the " * 5000, "en", "s1")] + rows[:20]


@pytest.mark.parametrize("held, bucket, block", [(1 << 19, 1 << 20, 256), (3, 7, 2)])
def test_values_and_ranks(spark, monkeypatch, held, bucket, block):
    monkeypatch.setattr(sd, "HELD_TERMS", held)
    monkeypatch.setattr(sd, "BUCKET_COUNTS", bucket)
    monkeypatch.setattr(sd, "BLOCK_SOURCES", block)
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    got = [tuple(r) for r in sd.source_divergence(df, top_terms=3).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, sd.MIN_DOCUMENTS, 3)


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_pairs_do_not_depend_on_the_order_of_rows(spark):
    rows = [("en", s, f"t{i}", 1000 * (i + 1) * (1 + (s == "b"))) for i in range(40) for s in ("ab" if i % 2 else "ba")] + [("en", "a", None, 1), ("en", "b", None, 1)]
    used = spark.createDataFrame([(*r, 2) for r in rows], "lang string, source string, term string, p long, n_sources int").coalesce(1)
    value = sum((1000 * i) ** 2 // (3000 * i) for i in range(1, 41))
    langs = spark.createDataFrame([("en", 41)], "lang string, n_terms long")
    assert sorted(map(tuple, sd._pairs(used, langs, 8).collect())) == [("en", "a", "b", value), ("en", "b", "a", value)]
