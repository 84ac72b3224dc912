"""The quality classifier learns a rule, holds up on unseen documents and takes odd rows."""

from __future__ import annotations

import numpy as np

from editscope.llm import boosting, quality


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 2] > 0.3)).astype(int)
    trees = boosting.fit(rows[:3000], labels[:3000])
    assert ((trees.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_flat_arrays_walk_like_a_tree():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 5, (300, 2)).astype(float)
    trees = boosting.fit(rows, (rows.sum(axis=1) > 4).astype(int), trees=3, depth=2)
    for row, score in zip(rows[:50], trees.scores(rows[:50])):
        total = trees.base
        for features, limits, leaves in zip(trees.features, trees.limits, trees.leaves):
            node = 0
            while node < len(features):
                node = 2 * node + (1 if row[features[node]] <= limits[node] else 2)
            total += leaves[node - len(features)]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12


def test_one_label_or_none_gives_the_prior():
    for labels in ([], [1, 1, 1]):
        trees = boosting.fit(np.zeros((len(labels), 2)), np.array(labels))
        assert np.allclose(trees.scores(np.ones((2, 2))), (sum(labels) + 1) / (len(labels) + 2))


def test_held_out_accuracy(spark, data_root):
    found = quality.scored_documents(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    unseen = found.where("held_out").join(labels, "doc_id").collect()
    assert len(unseen) > 50
    assert np.mean([r.predicted == r.quality for r in unseen]) > 0.93


def test_odd_rows(spark):
    rows = [(1, "good words here", "x"), (1, "good words here", "x"), (2, None, "y"), (3, "", None), (None, "$$$ ###", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (3, 7), (None, 1), (9, 0)], "doc_id long, quality int")
    got = quality.quality_scores(documents, labels).collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "2", "3", "None"] and all(0 <= r.score <= 1 for r in got)
    assert quality.quality_scores(documents.limit(0), labels.limit(0)).collect() == []


def test_statistics_of_a_text():
    import pyarrow as pa

    row = quality.statistics(pa.array(["ab AB\nab\nab"]))[0]
    assert np.allclose(row[:5], [6 / 11, 2 / 11, 0, 1 / 11, 2 / 11])
    assert np.allclose(row[-7:], [np.log(12), np.log(5), 11 / 4, 4 / 3, 2 / 4, 0, 2 / 3])
    assert not quality.statistics(pa.array([None], pa.string()))[0].any()
