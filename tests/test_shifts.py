"""Level shifts against a search through all ways to cut short series; trips are made up for the test."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from spokewise.plans.shifts import best_cuts, demand_shifts


def total(series, cuts, penalty):
    parts = np.split(np.array(series), cuts)
    return penalty * len(cuts) + sum(2 * p.sum() * math.log(len(p) / p.sum()) if p.sum() else 0 for p in parts)


def test_no_other_cuts_cost_less():
    rng = np.random.default_rng(1)
    found = 0
    for _ in range(60):
        size, shortest, penalty = int(rng.integers(1, 15)), int(rng.integers(1, 4)), float(rng.choice([0.5, 3, 25]))
        series = rng.poisson(rng.choice([0, 1, 6, 20], 3).repeat(5)[:size])
        ways = [
            cuts
            for n in range(size)
            for cuts in itertools.combinations(range(1, size), n)
            if n == 0 or min(np.diff([0, *cuts, size])) >= shortest
        ]
        own = best_cuts(series, shortest, penalty)
        assert tuple(own) in ways
        assert total(series, own, penalty) == pytest.approx(min(total(series, x, penalty) for x in ways), abs=1e-9)
        found += len(own)
    assert found > 30


def test_planted_shift(spark):
    day = dt.datetime(2024, 1, 1, 12)
    trips = [(day + dt.timedelta(days=k), 1) for k in range(200) for _ in range(2 if k < 90 else 9)]
    trips += [(day + dt.timedelta(days=k), 2) for k in range(0, 200, 2)] + [(day, None), (None, 1)]
    rows = demand_shifts(spark.createDataFrame(trips, "starttime timestamp_ntz, start_station_id long")).collect()
    assert [tuple(r) for r in rows] == [(1, dt.date(2024, 3, 31), 2.0, 9.0)]
    assert demand_shifts(spark.createDataFrame([], "starttime timestamp_ntz, start_station_id long")).count() == 0
