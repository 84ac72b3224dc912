"""Code lengths against a plain reading of the model, and accuracy on unseen documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from editscope.llm import language


def expected_bits(training, text):
    """Escape to shorter contexts until the byte is known, one byte after another."""
    followers = defaultdict(Counter)
    for t in training:
        data = b"\n\n\n" + t.encode().lower()
        for k in range(3, len(data)):
            for order in range(4):
                followers[order, data[k - order:k]][data[k]] += 1
    bits, data = 0.0, b"\n\n\n" + text.encode().lower()
    for k in range(3, len(data)):
        for order in (3, 2, 1, 0, -1):
            seen = followers.get((order, data[k - order:k])) if order >= 0 else None
            if order < 0:
                bits += 8
            elif seen and data[k] in seen:
                bits -= math.log2(seen[data[k]] / (seen.total() + len(seen)))
                break
            elif seen:
                bits -= math.log2(len(seen) / (seen.total() + len(seen)))
    return bits


def test_code_lengths(spark):
    # Made-up sentences in three languages.
    training = {"en": ["the cat sat on the mat", "then it left"], "fr": ["le chat est là", "où est-il"], "de": ["die Katze schläft", "Über"]}
    rows = [(lang, t, 1) for lang, texts in training.items() for t in texts] + [(None, "zzz", 1), ("en", None, 1), ("fr", "", 1)]
    model = language.learn(spark.createDataFrame(rows, "lang string, text string, gram int"))
    texts = ["the chat schläft", "", "qqq 日本", "a", "là où"]
    got = model.texts(pa.array(texts))
    assert model.languages == ["de", "en", "fr"]
    for text, row in zip(texts, got):
        assert np.allclose(row, [expected_bits(training[lang], text) for lang in model.languages], atol=1e-3)


def test_unseen_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang", "text")
    found = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(documents, "doc_id").where("lang is not null").collect()
    assert len(found) > 200
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "été"), (4, "été"), (None, "the")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = language.learn(spark.createDataFrame([("en", "the end"), ("fr", "un été")], "lang string, text string"))
    got = sorted((str(r.doc_id), r.lang_pred) for r in language.identify_languages(documents, model).collect())
    assert got == [("1", "und"), ("2", "und"), ("3", "und"), ("4", "fr"), ("4", "fr"), ("None", "en")]
    nothing = language.learn(spark.createDataFrame([], "lang string, text string"))
    assert nothing is None
    assert {r.lang_pred for r in language.identify_languages(documents, nothing).collect()} == {"und"}


def test_parts_keep_every_gram(spark):
    # Made-up sentences in three languages.
    training = {"en": "the cat sat on the mat", "fr": "le chat est là", "de": "die Katze schläft"}
    rows = spark.createDataFrame(list(training.items()), "lang string, text string")
    parts = list(language.learn_in_parts(rows, part_values=4))
    assert [p.languages for p in parts] == [["de"], ["en"], ["fr"]]
    for part in parts:
        text = training[part.languages[0]]
        assert np.allclose(part.texts(pa.array([text])), expected_bits([text], text), atol=1e-3)
    documents = spark.createDataFrame(enumerate([*training.values(), "qqq", "12", None]), "doc_id long, text string")
    whole, split = (sorted(map(tuple, language.identify_languages(documents, m).collect())) for m in (language.learn(rows), parts))
    assert [r[:2] for r in whole] == [r[:2] for r in split]
    assert np.allclose([r[2] for r in whole], [r[2] for r in split])
