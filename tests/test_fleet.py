"""Bikes in use at once against a count at every moment; the trips are made up for the test."""

import datetime as dt
import random

import pytest

from spokewise.plans.fleet import fleet_peaks

SCHEMA = "bikeid string, starttime timestamp_ntz, endtime timestamp_ntz"
STEP = dt.timedelta(minutes=30)


def test_equals_a_count_at_every_moment(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 30)
    trips = []
    for _ in range(150):
        at = start + STEP * rng.randrange(150)
        end = at + STEP * rng.choice([-1, 0, 1, 1, 2, 3, 7, 60])
        trips.append((rng.choice(["a", "a", "A", "a ", "b", "c", "d", None]), at if rng.random() < 0.95 else None, end if rng.random() < 0.95 else None))
    trips += trips[:20]
    trips.append(("x", start + STEP * 480, start + STEP * 528))  # one whole day, up to midnight
    want = {}
    for k in range(600):
        at = start + STEP * k
        bikes = len({b for b, s, e in trips if b and s and e and s <= at < e})
        want.setdefault(at.date(), []).append((bikes, at))
    want = {day: (*max(x, key=lambda y: (y[0], start - y[1])), sum(n for n, _ in x) / 48) for day, x in want.items() if any(n for n, _ in x)}
    got = {r.use_date: (r.peak_bikes, r.peak_at, pytest.approx(r.mean_bikes)) for r in fleet_peaks(spark.createDataFrame(trips, SCHEMA).repartition(4)).collect()}
    assert got == want and len(want) > 4
    assert fleet_peaks(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fractions_of_a_second(spark):
    at = dt.datetime(2024, 1, 1, 23, 58, 59, 123000)
    row = fleet_peaks(spark.createDataFrame([("a", at, at + dt.timedelta(milliseconds=864))], SCHEMA)).first()
    assert (row.peak_bikes, row.peak_at) == (1, at) and row.mean_bikes == pytest.approx(1e-5)
