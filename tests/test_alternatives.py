"""The nearest helping station against a search through all stations, on snapshots made up for the tests."""

import datetime as dt
import math
import random

import pytest

from spokewise.functions.geo import EARTH_RADIUS_M
from spokewise.plans.alternatives import outage_alternatives
from spokewise.plans.outages import dock_outages
from spokewise.streaming.outages import STATUS_SCHEMA

START = dt.datetime(2024, 6, 1)


def apart(a, b):
    (y1, x1), (y2, x2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def test_equals_search_through_all_stations(spark):
    rng = random.Random(1)
    spots = [(40.7 + rng.random() / 10, -74.0 + rng.random() / 10) for _ in range(25)]  # some stations stand at the same spot
    places = [(k, *rng.choice(spots)) for k in range(40)]
    places += [(3, 40.9, -74.2), (5, None, -74.0), (77, 40.7, -74.0), (50, None, None), places[4]]
    rows = []
    for station in [*range(40), 50, 60]:
        for k in range(60):
            if rng.random() < 0.6 or (station % 5 == 0 and k > 10):  # some fall silent for good
                continue
            at = START + dt.timedelta(minutes=30 * k + rng.randrange(3) * 10)
            rows.append((station, at, at, rng.choice([0, 0, 0, 0, 2, None]), rng.choice([0, 0, 0, 0, 3]), rng.choice([True, True, True, False, None])))
    latest = {}
    for r in rows:
        latest.setdefault(r[0], {})[r[1]] = r
    rows = [r for own in latest.values() for r in own.values()]
    status = spark.createDataFrame(rows + rows[:30], STATUS_SCHEMA)
    outages = dock_outages(status)
    positions = spark.createDataFrame(places, "station_id long, station_lat double, station_lon double")
    got = {(r.station_id, r.kind, r.started_at): (r.alt_station_id, r.distance_m) for r in outage_alternatives(outages, status, positions).collect()}
    expected = {}
    where = {}
    for k, lat, lon in places:
        if lat is not None and lon is not None:
            where.setdefault(k, []).append((lat, lon))
    for o in outages.collect():
        best = (math.inf, None)
        for other, own in latest.items():
            past = [t for t in own if t <= o.started_at]
            if other == o.station_id or not past:
                continue
            state = own[max(past)]
            if state[5] is True and (state[3 if o.kind == "no_bikes" else 4] or 0) > 0:
                for a in where.get(o.station_id, []):
                    best = min([best, *((apart(a, b), other) for b in where.get(other, []))])
        expected[o.station_id, o.kind, o.started_at] = best
    assert got.keys() == expected.keys() and sum(b[1] is None for b in expected.values()) > 2
    for key, (distance, other) in expected.items():
        assert got[key][0] == other and (other is None or got[key][1] == pytest.approx(distance, abs=1e-5))


def test_without_outages(spark):
    status = spark.createDataFrame([], STATUS_SCHEMA)
    positions = spark.createDataFrame([(1, 40.7, -74.0)], "station_id long, station_lat double, station_lon double")
    assert outage_alternatives(dock_outages(status), status, positions).count() == 0
