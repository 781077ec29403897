"""Cases that real tables rarely show; all rows are made up for the tests, some deliberately broken."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise.functions.columns import format_date, is_one_object
from spokewise.jobs import pipeline
from spokewise.plans import bikes, reports
from spokewise.sources.tables import RIDERS_SCHEMA, riders

LINES = "source_file string, line_no long, doc string"
at = lambda day, hour, minute=0: dt.datetime(2023, 1, day, hour, minute)


def test_only_real_json_is_an_object(spark):
    docs = ["{}", '{"a": 1.5}', "{'a': 1}", '{"a": NaN}', '{"a": +Infinity}', '{"a": -INF}']
    rows = spark.createDataFrame([(d,) for d in docs], "doc string").select(is_one_object("doc").alias("ok")).collect()
    assert [r.ok for r in rows] == [True, True, False, False, False, False]


def test_null_date_prints_as_null(spark):
    assert spark.range(1).select(format_date(F.lit(None).cast("date")).alias("d")).first().d is None


def test_impossible_birth_time_gives_no_date(spark):
    texts = ["2000-01-02 25:61:00 +0000", "2000-01-02 00:00:00 +0000", "2000-02-30 00:00:00 +0000"]
    order = [f.name for f in riders(spark.createDataFrame([], RIDERS_SCHEMA)).schema]
    rows = [tuple(k if c == "riderid" else text if c == "dob" else "x" for c in order) for k, text in enumerate(texts)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'riderid' else 'string'}" for c in order))
    got = {r.riderid: r.dob for r in riders(raw).collect()}
    assert got == {0: None, 1: dt.date(2000, 1, 2), 2: None}


def test_export_of_nothing_and_default_number_of_draws(spark, sf001):
    assert pipeline.export_trip_documents_job(spark, sf001, n=500, as_of="2010-01-01").count() == 0
    assert pipeline.DEFAULT_DRAWS == 50_000_000
    assert pipeline.generate_draws_job.__defaults__[0] == pipeline.DEFAULT_DRAWS


@pytest.mark.parametrize("partitions", [1, 64])
def test_quartile_at_the_border_does_not_depend_on_partitions(spark, partitions):
    trips = spark.range(0, 100_000, 1, partitions).select(
        F.lit("f").alias("source_file"), F.col("id").alias("line_no"), F.lit(1).alias("start_station_id"), F.lit(2).alias("end_station_id"),
        F.lit(at(1, 0)).alias("starttime"), F.when(F.col("id") == 7, 900).when(F.col("id") % 4 == 0, 5).otherwise(6).cast("long").alias("duration"),
    )
    rows = reports.route_duration_outliers(trips).collect()
    assert [(r.line_no, r.route_q1, r.route_q3) for r in rows] == [(7, 5, 6)]


def test_mean_trips_count_days_without_trips(spark):
    trips = spark.createDataFrame([(at(1, 5), "Bronx"), (at(1, 6), "Bronx"), (at(4, 5), "Bronx"), (at(2, 5), "Queens")], "starttime timestamp_ntz, start_borough string")
    days = [(dt.date(2023, 1, d), 2.0 if d != 3 else 12.0, 0.0) for d in range(1, 10)]
    weather = spark.createDataFrame(days, "observation_date date, temp_avg_c double, tot_precip_in double")
    got = {r.borough: (r.days, r.trips, r.trips_per_day) for r in reports.weather_effect_by_borough(trips, weather).collect()}
    assert got == {"Bronx": (3, 3, 1.0), "Queens": (3, 1, 1 / 3)}


def test_bike_usage(spark):
    rows = [("b", at(1, 8), at(1, 9), 60), ("b", at(1, 8, 30), at(1, 8, 40), 10), ("b", at(1, 10), None, None), ("b", at(2, 0), at(1, 1), 5), (None, at(1, 1), None, 1)]
    typed = spark.createDataFrame(rows, "bikeid string, starttime timestamp_ntz, endtime timestamp_ntz, duration long")
    got = {(r.bikeid, r.trip_date.day): (r.num_trips, r.ride_minutes, r.idle_minutes) for r in bikes.bike_usage(typed).collect()}
    assert got == {("b", 1): (3, 70, 60), ("b", 2): (1, 5, 840)}


def test_member_type_profiles(spark):
    typed = spark.createDataFrame([("a", at(1, 8)), ("a", at(2, 8)), (None, at(1, 9)), ("a", None)], "member_type string, starttime timestamp_ntz")
    got = {(r.member_type, r.profile, r.bucket): (r.num_trips, r.share) for r in reports.member_type_profiles(typed).collect()}
    assert got == {("a", "hour", 8): (2, 1.0), ("a", "weekday", 0): (1, 0.5), ("a", "weekday", 1): (1, 0.5), (None, "hour", 9): (1, 1.0), (None, "weekday", 0): (1, 1.0)}
