"""Unrecorded bike moves against a walk through each bike's trips, made up for the test."""

import datetime as dt
import random

from spokewise.plans.bikes import unrecorded_moves

SCHEMA = "bikeid string, starttime timestamp_ntz, endtime timestamp_ntz, start_station_id long, end_station_id long"


def test_equals_plain_walk(spark):
    rng = random.Random(1)
    start = dt.datetime(2024, 1, 1, 20)
    trips = []
    for _ in range(900):  # one bike has a third of all trips
        bike = rng.choice(["a", "a", "b", "c", "A", "a ", None])
        at = start + dt.timedelta(minutes=20 * rng.randrange(400))
        end = rng.choice([None, at - dt.timedelta(hours=1), *[at + dt.timedelta(minutes=20 * rng.randrange(6))] * 5])
        trips.append((bike, at if rng.random() < 0.97 else None, end, rng.choice([None, 1, 2, 3]), rng.choice([None, 1, 2, 3])))
    trips += trips[:50]
    ended = lambda t: max(t[1], t[2] or t[1])
    expected = set()
    for trip in trips:
        past = [t for t in trips if trip[0] and trip[1] and t[0] == trip[0] and t[1] and t[1] < trip[1]]
        if past:
            last = max(past, key=lambda t: (ended(t), t[4] is not None, -(t[4] or 0)))
            if ended(last) <= trip[1] and None not in (last[4], trip[3]) and last[4] != trip[3]:
                expected.add((trip[0], ended(last), last[4], trip[1], trip[3]))
    got = [tuple(r) for r in unrecorded_moves(spark.createDataFrame(trips, SCHEMA).repartition(5)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 100
