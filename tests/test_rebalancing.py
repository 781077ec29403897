"""Every night's plan keeps its limits and has no move that a swap would shorten."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from spokewise.jobs import tables as T
from spokewise.plans.alternatives import metres
from spokewise.plans.rebalancing import plan_moves, rebalancing_plan
from spokewise.plans.stations import station_records
from spokewise.streaming.outages import STATUS_SCHEMA


def check_night(moves, give, take, away):
    """``moves``: {(from, to): bikes}; ``give`` and ``take``: bikes by station; ``away``: distance of two stations."""
    given, taken = Counter(), Counter()
    for (a, b), bikes in moves.items():
        assert bikes >= 1
        given[a] += bikes
        taken[b] += bikes
    assert all(given[a] <= give.get(a, 0) for a in given) and all(taken[b] <= take.get(b, 0) for b in taken)
    assert sum(given.values()) == min(sum(give.values()), sum(take.values()))
    for (a, b), (c, d) in itertools.combinations(moves, 2):
        assert away(a, b) + away(c, d) <= away(a, d) + away(c, b) + 1
    for a, b in moves:
        assert all(away(a, b) <= away(c, b) + 1 for c in give if given[c] < give[c])
        assert all(away(a, b) <= away(a, d) + 1 for d in take if taken[d] < take[d])


def test_every_night_of_the_table(spark, sf001):
    status, stations = T.table(spark, sf001, "station_status"), station_records(T.spatial(spark, sf001))
    places = defaultdict(list)
    for r in stations.dropna(subset=["station_lat", "station_lon"]).collect():
        places[r.station_id].append((r.station_lat, r.station_lon))
    latest = {}
    for r in status.where("hour(reported_at) < 3").orderBy("reported_at").collect():
        latest[r.reported_at.date(), r.station_id] = r
    sides = defaultdict(lambda: ({}, {}))
    for (night, station), r in latest.items():
        if r.is_renting and None not in (r.num_bikes_available, r.num_docks_available) and station in places:
            surplus = r.num_bikes_available - (r.num_bikes_available + r.num_docks_available) // 2
            if surplus:
                sides[night][surplus < 0][station] = abs(surplus)
    plans = defaultdict(dict)
    away = lambda a, b: min(metres(*p, *q) for p in places[a] for q in places[b])
    for r in rebalancing_plan(status, stations).collect():
        assert abs(r.distance_m - away(r.from_station_id, r.to_station_id)) < 1e-6
        plans[r.plan_date][r.from_station_id, r.to_station_id] = r.bikes
    assert len(sides) > 5
    for night, (give, take) in sides.items():
        check_night(plans[night], give, take, away)


def test_many_stations_and_equal_distances():
    rng = np.random.default_rng(1)
    for givers, takers, spread in ((60, 45, 1e4), (30, 80, 1e4), (20, 20, 3)):
        points = rng.integers(0, int(spread), (givers + takers, 2)).astype(float)
        away = np.hypot(*(points[:givers, None] - points[None, givers:]).transpose(2, 0, 1))
        give, take = rng.integers(1, 30, givers), rng.integers(1, 30, takers)
        moves = plan_moves(away, give, take)
        check_night(moves, dict(enumerate(give.tolist())), dict(enumerate(take.tolist())), lambda a, b, away=away: away[a, b])


def test_nights_without_moves(spark):
    at = dt.datetime(2024, 6, 1, 1)
    rows = [(1, at, at, 9, 1, True), (2, at, at, 9, None, True), (3, at, at, 0, 9, False), (4, at + dt.timedelta(hours=2), at, 0, 9, True)]
    places = spark.createDataFrame([(k, 40.0, -74.0) for k in range(1, 5)], "station_id long, station_lat double, station_lon double")
    assert rebalancing_plan(spark.createDataFrame(rows, STATUS_SCHEMA), places).count() == 0


def test_nights_are_planned_side_by_side(spark):
    at = dt.datetime(2024, 6, 1, 1)
    rows = [(k, at + dt.timedelta(days=d), at, bikes, 9 - bikes, True) for d in range(12) for k, bikes in ((1, 9), (2, 0))]
    status = spark.createDataFrame(rows, STATUS_SCHEMA)
    places = spark.createDataFrame([(1, 40.0, -74.0), (2, 40.1, -74.0)], "station_id long, station_lat double, station_lon double")
    plan = rebalancing_plan(status, places).withColumn("task", F.spark_partition_id()).collect()
    assert len(plan) == 12 and all(r.bikes == 4 for r in plan)
    assert len({r.task for r in plan}) > 2
