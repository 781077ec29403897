"""The classifier on texts and labels made up for the tests, judged by held-out accuracy."""

import random

import numpy as np
import pyarrow as pa

from spokewise.llm import quality


def made_up(count, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 200))]
        good = rng.random() < 0.7
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 2 else words[:5] * 20
        rows.append((i, " ".join(words), int(good)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up(900)
    odd = [(10_000, None), (10_001, ""), (10_002, "x" * 100_000), (None, "no id"), (10_003, " \n ")]
    documents = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").repartition(5)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(None, 1), (10_001, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(documents, labels).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got.values())
    held_out = [(got[i].predicted, y) for i, _, y in rows if i % 3 == 0]
    assert np.mean([a == b for a, b in held_out]) > 0.97


def test_learns_an_interaction():
    rng = np.random.default_rng(2)
    x = rng.random((6000, 4)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.AdditiveModel().fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.9
    alone = quality.AdditiveModel(pairs=1, rounds=3).fit(x[:4000], y[:4000])
    assert list(alone.pairs) == [(0, 1)]


def test_features_do_not_depend_on_neighbours():
    texts = ["One two two. Three!", "", None, "a b c d e f a b c d", "É 12\n\nx"]
    together = quality.features_of(pa.array(texts))
    for k, text in enumerate(texts):
        assert (quality.features_of(pa.array([text], pa.string()))[0] == together[k]).all()


def test_one_kind_of_label_and_empty_table(spark):
    documents = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {r.predicted for r in quality.score_quality(documents, labels).collect()} == {1}
    assert quality.score_quality(documents.limit(0), labels.limit(0)).count() == 0
