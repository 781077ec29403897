"""The forecast against a constant one, and its independence of trips after the cutoff."""

import datetime as dt
import math
import random

import pytest

from spokewise.jobs import operations
from spokewise.jobs import tables as T
from spokewise.plans.forecast import MEASURES, demand_forecast

CUTOFF = dt.date(2024, 1, 1)


def errors(rows, means):
    root = lambda values: math.sqrt(sum(v * v for v in values) / len(rows))
    return root([r.predicted_trips - r.num_trips for r in rows]), root([means[r.borough] - r.num_trips for r in rows])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_error_limits_hold_on_every_table(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    trips = T.enriched(spark, root, columns=["starttime", "start_station_id", "end_station_id"], with_weather=False)
    days = {r.observation_date for r in T.weather(spark, root).collect()}
    learned = [d for d in days if d < CUTOFF]
    rows = operations.demand_forecast_job(spark, root).collect()
    counts = {}
    for r in trips.selectExpr("coalesce(start_borough, 'Not in NY') b", "date(starttime) d").groupBy("b", "d").count().collect():
        counts[r.b, r.d] = r["count"]
    boroughs = {b for b, d in counts if d and d < CUTOFF}
    assert {(r.borough, r.forecast_date) for r in rows} == {(b, d) for b in boroughs for d in days if d >= CUTOFF}
    assert len(rows) == len(boroughs) * (len(days) - len(learned)) and all(r.predicted_trips >= 0 for r in rows)
    assert all(r.num_trips == counts.get((r.borough, r.forecast_date), 0) for r in rows)
    means = {b: sum(counts.get((b, d), 0) for d in learned) / len(learned) for b in boroughs}
    own, constant = errors(rows, means)
    assert own <= constant * (0.8 if sum(r.num_trips for r in rows) >= 3000 else 1.25)


def made_up(spark, seed, later):
    rng = random.Random(seed)
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=k) for k in range(500)]
    trips = [(dt.datetime.combine(d, dt.time(9)), rng.choice(["A", "A", None])) for d in days if d < CUTOFF or later for _ in range(rng.randrange(9))]
    weather = spark.createDataFrame([(d, 10.0, None, 5.0) for d in days], f"observation_date date, {', '.join(f'{m} double' for m in MEASURES)}")
    return spark.createDataFrame(trips, "starttime timestamp_ntz, start_borough string"), weather


def test_later_trips_change_no_forecast(spark):
    told = [
        {(r.borough, r.forecast_date): r.predicted_trips for r in demand_forecast(*made_up(spark, 3, later), CUTOFF).collect()}
        for later in (True, False)
    ]
    assert told[0] == pytest.approx(told[1]) and len(told[0]) == 2 * 135


def test_nothing_to_learn(spark):
    trips, weather = made_up(spark, 4, True)
    assert demand_forecast(trips.limit(0), weather, CUTOFF).count() == 0
    late = demand_forecast(trips, weather.where("observation_date >= '2024-01-01'"), CUTOFF)
    assert {r.predicted_trips for r in late.collect()} == {0.0}
