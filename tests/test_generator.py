"""The generator, its documents and export, the weight intervals, rider loading and samples.

Statistical checks allow 4 binomial standard errors; exact laws (round trips,
repeatability, interval arithmetic) are checked exactly.
"""

import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokewise.jobs import analytics, pipeline
from spokewise.jobs import tables as T
from spokewise.operators.sampling import sample_rows
from spokewise.plans.trips import TYPED_COLUMNS, trips_typed

N = 20_000
SEED = 7


def within(count, n, p, k=4.0):
    return abs(count - n * p) <= k * math.sqrt(n * p * (1 - p)) + 1


def test_weight_intervals_brute_force(spark, sf001):
    got = pipeline.weight_intervals_job(spark, sf001).toPandas()
    order = {
        "week": ("weight_week", ["wk"]),
        "weekday": ("weight_weekday", ["dow"]),
        "hour": ("weight_hour", ["dow", "hod"]),
        "route": ("weight_route", ["start_station_id", "end_station_id", "duration"]),
        "payment": ("weight_payment", ["payment_type"]),
    }
    for dim, (table, cols) in order.items():
        w = pd.read_parquet(os.path.join(sf001, f"{table}.parquet")).sort_values(cols)
        grp = w.dow if dim == "hour" else pd.Series(0, index=w.index)
        m = (w.weight * 1_000_000).round().astype("int64")
        hi = m.groupby(grp).cumsum()
        lo = hi - m
        mine = got[got.dimension == dim].sort_values(["grp", "lo"])
        assert sorted(zip(grp, lo, hi)) == sorted(zip(mine.grp, mine.lo, mine.hi))
        consistent = ((w.cum_weight * 1_000_000).round().astype("int64") - hi).abs() <= 1000
        assert sorted(zip(lo, hi, consistent)) == sorted(zip(mine.lo, mine.hi, mine.consistent))


def test_load_riders_keeps_every_row(spark, sf001):
    got = pipeline.load_riders_job(spark, sf001).toPandas()
    raw = pd.read_parquet(os.path.join(sf001, "riders.parquet"))
    assert len(got) == len(raw)
    dob = pd.to_datetime(raw.dob, format="%Y-%m-%d %H:%M:%S +0000", errors="coerce").dt.date
    key = lambda df: sorted(map(str, zip(df.riderid, df.email, df.member_type, df.last_name)))
    assert key(got) == key(raw)
    assert sorted(map(str, got.dob)) == sorted(map(str, dob.where(dob.notna(), None)))


def test_sample_is_exact_distinct_and_partition_free(spark, sf001):
    lines = T.trip_lines(spark, sf001)
    a = analytics.sample_trips_job(spark, sf001, n=300, seed=3)
    assert a.count() == 300
    assert a.select("source_file", "line_no").distinct().count() == 300
    assert a.exceptAll(trips_typed(lines)).count() == 0
    shuffled = trips_typed(lines.repartition(5))
    again = sample_rows(shuffled, 300, 3, ["source_file", "line_no"]).select(*TYPED_COLUMNS)
    assert a.exceptAll(again).count() == 0
    everything = analytics.sample_trips_job(spark, sf001, n=10**9, seed=3)
    assert everything.count() == shuffled.count()


@pytest.mark.parametrize("n", [1, 37, 500, 4999, 5000, 7000])
def test_bucketed_sample_equals_top_k(spark, n):
    # Forcing the bucket path with tiny limits must give exactly the top-k sample.
    df = spark.range(0, 5000).selectExpr("id", "id % 7 AS g")
    want = sample_rows(df, n, 11, ["id"], topk_max=10**9)
    got = sample_rows(df, n, 11, ["id"], topk_max=3, buckets=4)
    assert got.count() == min(n, 5000)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
