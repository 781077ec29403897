"""Reports without a reference statement, checked against brute force on the typed trips."""

import math
import os

import pytest

from spokewise.jobs import tables as T
from spokewise.plans.reports import OUTLIER_IQRS, route_duration_outliers
from spokewise.plans.trips import trips_typed


def quartile(values, p):
    ordered = sorted(values)
    return ordered[max(0, math.ceil(p * len(ordered)) - 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_route_duration_outliers_brute_force(spark, data_root, folder):
    typed = trips_typed(T.trip_lines(spark, os.path.join(data_root, folder))).toPandas()
    judged = typed.dropna(subset=["duration", "start_station_id", "end_station_id"])
    want = set()
    for _, trips in judged.groupby(["start_station_id", "end_station_id"]):
        q1, q3 = quartile(trips.duration, 0.25), quartile(trips.duration, 0.75)
        low, high = q1 - OUTLIER_IQRS * (q3 - q1), q3 + OUTLIER_IQRS * (q3 - q1)
        for _, t in trips.iterrows():
            if t.duration < low or t.duration > high:
                want.add((t.source_file, int(t.line_no), int(q1), int(q3), len(trips)))
    got = route_duration_outliers(trips_typed(T.trip_lines(spark, os.path.join(data_root, folder)))).collect()
    assert {(r.source_file, r.line_no, r.route_q1, r.route_q3, r.route_trips) for r in got} == want
    assert len(got) == len(want)


def test_require_masked_rejects_a_clear_value(spark):
    from spokewise.plans.audit import require_masked

    schema = "riderid long, rider_name string, dob date, gender string, payment_type string, payment_num string"
    ok = spark.createDataFrame([(-999999, "**masked**", None, "**masked**", "**masked**", "**masked**")], schema)
    require_masked(ok)
    # Made-up rider values standing in for a leak.
    leak = spark.createDataFrame([(-999999, "Ann Lee", None, "**masked**", "**masked**", "**masked**")], schema)
    with pytest.raises(AssertionError, match="rider_name"):
        require_masked(leak)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_refresh_matches_the_single_reports(spark, data_root, folder):
    from spokewise.jobs import analytics as A
    from spokewise.jobs import pipeline as P

    root = os.path.join(data_root, folder)
    years = (2023,)
    got = {r.report: r.num_rows for r in P.dashboard_refresh_job(spark, root, years=years).collect()}
    want = {
        "years": A.distinct_years_job(spark, root),
        "total_trips": A.total_trips_for_years_job(spark, root, years),
        "start_borough_counts": A.start_borough_counts_job(spark, root, years),
        "end_borough_counts": A.end_borough_counts_job(spark, root, years),
        "weekday_borough_counts": A.weekday_borough_counts_job(spark, root, years),
        "hour_borough_counts": A.hour_borough_counts_job(spark, root, years),
        "trips_vs_temperature": A.trips_vs_temperature_job(spark, root, years),
        "popular_routes": A.popular_routes_job(spark, root, years),
    }
    assert got == {name: df.count() for name, df in want.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_named_station_profile_equals_the_busiest_station_default(spark, data_root, folder):
    from pyspark.sql import functions as F

    from spokewise.jobs import analytics as A

    root = os.path.join(data_root, folder)
    e = T.enriched(spark, root)
    top = (
        e.where(F.col("start_station").isNotNull())
        .groupBy("start_station")
        .count()
        .orderBy(F.desc("count"), "start_station")
        .first()["start_station"]
    )
    named = A.station_hourly_profile_job(spark, root, station=top)
    default = A.station_hourly_profile_job(spark, root)
    assert named.collect() == default.collect()
