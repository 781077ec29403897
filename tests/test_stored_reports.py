"""Reports give the same rows from the stored enriched table as from the raw trip lines."""

import pytest

from spokewise.jobs import analytics


@pytest.fixture(scope="module")
def stored(spark, odd):
    return analytics.enriched_trips_table_job(spark, odd)


@pytest.mark.parametrize(
    "name",
    ["popular_routes", "start_borough_counts", "hour_borough_counts", "total_trips_for_years", "daily_trips_weather", "orphan_count", "station_hourly_profile"],
)
def test_same_rows_from_the_stored_table(spark, odd, stored, name):
    report = getattr(analytics, f"{name}_job")
    rows = lambda frame: sorted(map(str, frame.collect()))
    assert rows(report(spark, odd, stored=stored)) == rows(report(spark, odd))


def test_only_the_chosen_years_are_read(stored, spark, odd, capsys):
    analytics.total_trips_for_years_job(spark, odd, years=[2023], stored=stored).explain("formatted")
    assert "PartitionFilters: [isnotnull(year" in capsys.readouterr().out
