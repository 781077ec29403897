"""Neighbours against brute force; the vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm import neighbours


def brute_force(rows, queries, count):
    out = {}
    for q in queries:
        scores = sorted((float(np.sqrt(((np.float64(v) - np.float64(rows[q])) ** 2).sum())), i) for i, v in rows.items() if i != q)
        out[q] = scores[:count]
    return out


@pytest.mark.parametrize("cell_rows", [20_000, 150])
def test_recall_and_exact_scores(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 24))
    rows = {i: (centres[i % 12] + rng.standard_normal(24) * 0.4).astype(np.float32).tolist() for i in range(1500)}
    rows |= {i: rows[i - 1500] for i in range(1500, 1520)}
    odd = [(9000, None), (9100, [0.0] * 24), (9200, [float("nan")] * 24), (9300, [1.0]), (None, rows[1]), (9400, [None] * 24)]
    df = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<float>").repartition(6)
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    want = brute_force(rows, [i for i in rows if i % 50 == 0], 10)
    assert got.keys() == want.keys()
    exact = {q: dict((i, s) for s, i in brute_force(rows, [q], len(rows))[q]) for q in want}
    assert all(s == pytest.approx(exact[q][i], abs=1e-12) for q, own in got.items() for s, i in own)
    assert all(own == sorted(own) and len(own) == 10 for own in got.values())
    assert np.mean([i in dict((j, s) for s, j in got[q]) for q in want for _, i in want[q]]) > 0.97


def test_copies_of_one_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 50)
    rng = np.random.default_rng(6)
    rows = {i: rng.standard_normal(8).tolist() for i in range(600)}
    rows |= {i: rows[0] for i in range(0, 600, 3)}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<double>").repartition(6)
    kept = neighbours.candidates(df, 4)
    assert sorted(r.vec_id for r in kept.collect()) == sorted([*range(0, 15, 3), *(i for i in rows if i % 3)])
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 30 == 0, 4, vector="vector").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got == brute_force(rows, range(0, 600, 30), 4)


def test_vectors_of_two_lengths(spark):
    rng = np.random.default_rng(7)
    sizes = {i: 12 if i % 3 else 5 for i in range(240)}
    rows = {i: rng.standard_normal(n).tolist() for i, n in sizes.items()}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>").repartition(4)
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0, 3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    for size in (12, 5):
        own = {i: x for i, x in rows.items() if sizes[i] == size}
        want = brute_force(own, [i for i in own if i % 10 == 0], 3)
        assert {q: [i for _, i in got[q]] for q in want} == {q: [i for _, i in x] for q, x in want.items()}


def test_few_candidates_and_empty_table(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [2.0, 2.0])], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") == 0).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, 1, 1, 0.0), (0, 2, 2, 1.0)]
    assert neighbours.nearest_neighbours(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_chi_square_quantile():
    draws = (np.random.default_rng(1).standard_normal((200_000, 8)) ** 2).sum(1)
    assert (draws < neighbours.chi_square(0.95, 8)).mean() == pytest.approx(0.95, abs=0.003)
