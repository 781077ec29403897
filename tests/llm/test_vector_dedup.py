"""Links and components of vectors against brute force; the vectors are made up for the tests."""

import numpy as np
import pytest

from spokewise.llm import vector_dedup


def brute_force(rows, threshold=0.93):
    ids, vectors, labels = zip(*rows, strict=True)
    unit = np.array(vectors, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= threshold) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(close, False)
    least = np.array(ids)
    while True:
        new = np.minimum(least, np.where(close, least, np.iinfo(np.int64).max).min(1))
        if (new == least).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, close.sum(1), least, strict=True)}
        least = new


def made_up(seed, groups=(2, 3, 7, 60, 150), singles=700, size=32):
    rng = np.random.default_rng(seed)
    rows = [(rng.standard_normal(size), k % 3) for k in range(singles)]
    for k, count in enumerate(groups):
        centre = rng.standard_normal(size)
        rows += [(centre + rng.standard_normal(size) * 0.08, k % 2) for _ in range(count)]
    rows += [rows[5]] * 9 + [(rows[6][0] * 3, rows[6][1]), (rows[7][0], (rows[7][1] + 1) % 3)]
    order = rng.permutation(len(rows))
    return [(int(i), rows[k][0].tolist(), rows[k][1]) for i, k in enumerate(order)]


@pytest.mark.parametrize("shard_rows", [2000, 100])
def test_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 40)
    rows = made_up(shard_rows)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(df).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert np.mean([got[i] == want[i] for i in want]) > 0.99


def test_vectors_of_two_lengths(spark):
    long, short = made_up(3, (5, 20), 60), made_up(4, (2, 9), 30, size=6)
    short = [(i + 1000, vector, label) for i, vector, label in short]
    df = spark.createDataFrame(long + short, "vec_id long, embedding array<double>, label int").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert got == brute_force(long) | brute_force(short)


def test_clumps_larger_than_the_beam_are_joined(spark):
    rng = np.random.default_rng(8)
    size, count = 64, 2 * vector_dedup.BEAM + 4
    first, apart, elsewhere = np.linalg.qr(rng.standard_normal((size, 3)))[0].T
    second = 0.95 * first + (1 - 0.95**2) ** 0.5 * apart
    noise = lambda: rng.standard_normal(size) * 0.03 / size**0.5
    rows = [(c + noise()).tolist() for c in (first, second, elsewhere, elsewhere) for _ in range(count)]
    rows = [(i, v, 0) for i, v in enumerate(rows)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert got == brute_force(rows)
    assert got[0] == (2 * count - 1, 0) and got[count][1] == 0


def test_isolated_pairs_beside_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 20)
    rng = np.random.default_rng(9)
    unit = lambda v: v / np.linalg.norm(v)
    rows = [unit(rng.standard_normal(64)) for _ in range(400)]
    rows += [unit(0.94 * v + (1 - 0.94**2) ** 0.5 * unit(w - (w @ v) * v)) for v, w in zip(rows, rng.standard_normal((400, 64)), strict=True)]
    rows += [rows[0] + rng.standard_normal(64) * 0.005 for _ in range(300)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(rows)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(df).collect()}
    want = brute_force(rows)
    assert np.mean([got[i] == want[i] for i in range(1, 400)]) > 0.98
    monkeypatch.setattr(vector_dedup, "OVERLAPS", (1,))
    monkeypatch.setattr(vector_dedup, "MEETING", 0)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 300)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert got == want


def test_search_joins_all_in_range(monkeypatch):
    rows = [(i, v, 0) for i, v, _ in made_up(5, (5, 20, 150), 400)]
    graph = vector_dedup.Graph(vector_dedup.unit(np.array([v for _, v, _ in rows]))).build()
    want = [component for _, component in brute_force(rows).values()]
    assert graph.linked(0.93).tolist() == want
    monkeypatch.setattr(vector_dedup.Graph, "search", lambda self, rows: np.full((len(rows), 1), -1))
    assert graph.linked(0.93).tolist() == list(range(len(rows)))


def test_small_label_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 20)
    monkeypatch.setattr(vector_dedup, "SAMPLE", 60)
    rows = [(i, v, int(i % 30 == 0)) for i, v, _ in made_up(6, (40, 90), 800)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(df).collect()}
    want = brute_force(rows)
    assert np.mean([got[i] == want[i] for i in want]) > 0.99
    assert all(got[i] == want[i] for i, _, label in rows if label)


def test_odd_rows(spark):
    v = [1.0, 2.0, 3.0]
    rows = [(1, v, 0), (2, v, None), (3, None, 0), (4, [0.0] * 3, 0), (5, [1.0, float("nan"), 1.0], 0), (6, [1.0], 0), (7, [2e300, 4e300, 6e300], 0), (None, v, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert got.pop(1) == (1, 1, True) and got.pop(7) == (1, 1, False)
    assert all(got[i] == (0, i, True) for i in got)
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).count() == 0
