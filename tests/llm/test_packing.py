"""Length buckets against all choices, and batches that hold every text once."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm import packing


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 60), st.integers(1, 9), min_size=1, max_size=9), st.integers(1, 5))
def test_limits_have_least_padding(histogram, buckets):
    lengths = sorted(histogram)
    cost = lambda limits: sum(n * min(x for x in limits if x >= size) for size, n in histogram.items())
    every = [(*c, lengths[-1]) for k in range(min(buckets, len(lengths))) for c in combinations(lengths[:-1], k)]
    got = packing.bucket_limits(np.array(lengths), np.array([histogram[x] for x in lengths]), buckets)
    assert len(got) <= buckets and got == sorted(set(got)) and got[-1] == lengths[-1]
    assert cost(got) == min(map(cost, every))


def test_batches(spark, monkeypatch):
    monkeypatch.setattr(packing, "PART_ROWS", 50)
    rows = [(k, (k * 37) % 300, "x") for k in range(900)] + [(5, 7, "y"), (None, None, "z"), (901, 5000, "long"), (5, 7, "y")]
    df = spark.createDataFrame(rows, "doc_id long, n_tokens long, batch string").withColumnRenamed("batch", "row")
    got = packing.pack_batches(df, budget=1000, buckets=6).collect()
    assert Counter((r.doc_id, r.n_tokens, r.row) for r in got) == Counter(rows)
    batches = defaultdict(list)
    for r in got:
        assert (r.n_tokens or 0) <= r.padded_length
        batches[r.padded_length, r.batch].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(len(slots) == 1 or len(slots) * size <= 1000 for (size, _), slots in batches.items())
    for size in {size for size, _ in batches}:  # only the last batch of a bucket may have room left
        own = [len(batches[size, k]) for k in range(sum(s == size for s, _ in batches))]
        assert all(n == max(1, 1000 // max(1, size)) for n in own[:-1])


def test_length_classes_ascend(spark):
    df = spark.range(0, 70_000).select("id", packing.length_class(packing.F.col("id")).alias("c")).orderBy("id")
    classes = [r.c for r in df.collect()]
    assert classes == sorted(classes) and len(set(classes[:128])) == 128 and len(set(classes)) < 900


def test_documents_and_empty_table(spark):
    rows = [(1, None, "src"), (2, "one two three", "src"), (3, "", None)]
    got = {r.doc_id: r.n_tokens for r in packing.packed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {1: 0, 2: 3, 3: 0}
    assert packing.packed_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
