"""Scores against probabilities worked out n-gram by n-gram, and what they add up to."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from editscope.llm import ngram_model as nm

END = object()


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [END]


class Direct:
    """The same smoothing, written as a recursion over words."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(tuple(t[i:i + k]) for t in map(tokens, texts) for k in range(1, order + 1) for i in range(len(t) - k + 1))
        self.n = sum(len(tokens(t)) for t in texts)
        self.types = sum(len(g) == 1 for g in self.counts)

    def chance(self, history, word):
        if not history:
            c = self.counts[word,]
            return (c - nm.DISCOUNT) / self.n if c else nm.DISCOUNT * self.types / self.n if self.n else 1.0
        rest = self.chance(history[1:], word)
        return (self.counts[*history, word] + nm.PRIOR * rest) / (self.counts[history] + nm.PRIOR)

    def score(self, text):
        t = tokens(text)
        return sum(math.log10(self.chance(tuple(t[max(0, i - self.order + 1):i]), w)) for i, w in enumerate(t))

    def base(self, text):
        return sum(math.log10((self.counts[w,] + 1) / (self.n + self.types + 1)) for w in tokens(text))


def made_up_rows():
    rng = random.Random(3)
    words = ["the", "The", "river", "runs", "é", "日本", "a.", "b", "c\x1cd"]
    texts = [rng.choice(["", " "]) + "".join(rng.choice(words) + rng.choice([" ", "\n", "  "]) for _ in range(rng.randrange(15))) for _ in range(60)]
    texts += [None, "", " \t", "never seen", "never seen", "long " * 30000 + "text"]
    return [(k % 50 if k % 9 else None, t, k % 4 != 0 and t != "never seen") for k, t in enumerate(texts)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores(spark, order):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, training boolean, n_tokens int, id string")
    model = Direct([t for _, t, training in rows if training], order)
    got = sorted(tuple(r) for r in nm.score_texts(df.withColumnRenamed("id", "own"), "training", order=order, chunk_bytes=500)
                 .select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").fillna(-1).collect())
    want = sorted((-1 if i is None else i, len(tokens(t)), sum(model.counts[w,] > 0 for w in tokens(t)), model.n, model.base(t), model.score(t)) for i, t, _ in rows)
    assert len(got) == len(want)
    for one, other in zip(got, want):
        assert one == pytest.approx(other, rel=1e-9)


def test_chances_add_up():
    model = Direct([t for _, t, training in made_up_rows() if training], 3)
    words = [g[0] for g in model.counts if len(g) == 1] + ["unknown"]
    for history in [(), ("the",), ("the", "river"), ("nowhere", "the")]:
        assert sum(model.chance(history, w) for w in words) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b", None), (2, None, False)], "doc_id long, text string, training boolean")
    assert sorted(map(tuple, nm.score_texts(df, "training").collect())) == [(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)]
    assert nm.score_texts(df.limit(0), "training").collect() == []
