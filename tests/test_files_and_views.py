"""File audit, SQL views and station availability; the small rows are made up for the tests, some deliberately broken."""

import datetime as dt

import pytest

from spokewise.jobs import analytics
from spokewise.plans.availability import station_availability
from spokewise.plans.files import audit_files

GOOD = '{"STARTTIME": "2023-01-01 08:00:00.000", "START_STATION_ID": 1, "END_STATION_ID": 2}'
at = lambda day, hour=0, minute=0: dt.datetime(2023, 1, day, hour, minute)


def test_file_audit_traces_copies_by_content(spark):
    lines = [
        ("a", 1, at(2), GOOD), ("a", 1, at(2), GOOD), ("a", 2, at(2), "{cut off"),
        ("b", 1, at(1), GOOD), ("b", 2, at(1), "{cut off"),
        ("c", 1, at(1), "{cut off"), ("c", 2, at(1), GOOD),
        ("d", 1, at(1), GOOD), ("e", 1, at(1), GOOD),
    ]
    docs = spark.createDataFrame(lines, "source_file string, line_no long, file_modified timestamp_ntz, doc string")
    listing = spark.createDataFrame([("a",), ("b",), ("c",), ("_SUCCESS",)], "path string")
    got = {r.path: tuple(r)[1:] for r in audit_files(listing, docs).collect()}
    assert got == {
        "a": (True, 2, 1, "b"),
        "b": (True, 2, 1, None),
        "c": (True, 2, 1, None),
        "d": (False, 1, 0, None),
        "e": (False, 1, 0, "d"),
        "_SUCCESS": (True, 0, 0, None),
    }


def test_audited_trips_match_the_loaded_ones(spark, odd):
    audit = analytics.audit_trip_files_job(spark, odd)
    lines = spark.read.parquet(f"{odd}/trip_docs.parquet").select("source_file", "line_no").distinct()
    assert audit.agg({"num_lines": "sum"}).first()[0] == lines.count()


def test_availability_splits_at_midnight_and_skips_unknown_time(spark):
    rows = [
        (1, at(1, 23), True, 0, 10), (1, at(1, 23), True, 0, 10), (1, at(2, 1), True, 5, 0), (1, at(2, 2), None, 5, 5),
        (1, at(2, 3), True, 0, 0), (1, at(2, 4), True, 1, 3), (1, at(4), True, 1, 1), (2, at(1), True, 1, 1),
    ]
    status = spark.createDataFrame(
        rows, "station_id long, reported_at timestamp_ntz, is_renting boolean, num_bikes_available long, num_docks_available long"
    )
    got = {(r.station_id, r.status_date.day): tuple(r)[2:] for r in station_availability(status).collect()}
    assert got == {
        (1, 1): (60.0, 60.0, 0.0, 0.0),
        (1, 2): (60.0 + 60.0 + 1200.0, 60.0, 60.0, pytest.approx((60.0 + 300.0) / 1320.0)),
        (1, 3): (1440.0, 0.0, 0.0, 0.25),
    }


def test_views_and_temperature_functions_by_name(spark, odd):
    counts = {r.view_name: r.num_rows for r in analytics.sql_views_job(spark, odd).collect()}
    assert counts["trips_vw"] == analytics.trips_typed_job(spark, odd).count()
    assert counts["trips_stations_vw"] == counts["trips_stations_weather_vw"] >= counts["trips_vw"]
    assert counts["weather_vw"] == spark.sql("SELECT * FROM Weather_VW").count() > 0
    got = spark.sql("SELECT avg(degFtoC(f)), max(DEGKTOC(f + 273)), min(degKtoF(f + 273.15)), max(degFtoC(NULL)) FROM VALUES (32), (212) AS t(f)").first()
    assert tuple(got) == (50.0, pytest.approx(211.85), 89.6, None)


def test_preview_takes_distinct_typed_trips(spark, odd):
    typed = analytics.trips_typed_job(spark, odd)
    for n in (5, 10**7):
        some = analytics.preview_trips_job(spark, odd, n=n)
        assert some.count() == some.select("source_file", "line_no").distinct().count() == min(n, typed.count())
    assert analytics.preview_trips_job(spark, odd, n=50).join(typed, ["source_file", "line_no"], "left_anti").count() == 0
