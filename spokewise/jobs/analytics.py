"""Report and model jobs: each takes (spark, tables folder) and returns a DataFrame.

Parameters default to the values the dashboards use; pass others as keyword
arguments. Jobs that store a table write it under a fresh folder of the
session's checkpoint dir and return it as read back. Reports on enriched trips
take the table of ``enriched_trips_table_job`` as ``stored``, and then read only
the chosen years of it instead of the raw trip lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.temperature import register_sql_functions
from spokewise.jobs import tables as T
from spokewise.operators import quality
from spokewise.operators.sampling import TOPK_MAX, sample_rows
from spokewise.plans import reports
from spokewise.plans.activity import latest_event, recent_tagged_activity
from spokewise.plans.availability import station_availability
from spokewise.plans.enrich import register_views, with_stations, with_weather
from spokewise.plans.erasure import erase_from_documents
from spokewise.plans.files import audit_files
from spokewise.plans.stations import (
    neighborhood_records,
    region_records,
    station_neighborhoods,
    station_records,
)
from spokewise.plans.trips import TYPED_COLUMNS, trips_masked, trips_typed
from spokewise.plans.weather import coverage, temperature_conversions
from spokewise.sources import stage
from spokewise.sources.sinks import materialize_by_day, save_table
from spokewise.workspace import checkpoint_root, run_folder

DEFAULT_SEED = 20240601
# The trip columns the route, station, time and weather reports read.
REPORT_COLUMNS = ["starttime", "duration", "start_station_id", "end_station_id"]


# --- trips alone -----------------------------------------------------------------


def trips_typed_job(spark: SparkSession, root: str) -> DataFrame:
    return trips_typed(T.trip_lines(spark, root))


def trips_masked_job(spark: SparkSession, root: str, role: str = "developer") -> DataFrame:
    return trips_masked(T.trip_lines(spark, root), role=role)


def total_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_trips(trips_typed(T.trip_lines(spark, root), columns=[]))


def routes_by_id_job(spark: SparkSession, root: str, years: Sequence[int] = (2020,)) -> DataFrame:
    cols = ["starttime", "duration", "start_station_id", "end_station_id"]
    return reports.routes_by_id(trips_typed(T.trip_lines(spark, root), years=years, columns=cols), years)


def daily_timeline_job(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    return reports.timeline(trips_typed(T.trip_lines(spark, root), columns=["starttime"]), grain)


def start_station_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.station_counts(trips_typed(T.trip_lines(spark, root), columns=["start_station_id"]), "start")


def end_station_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.station_counts(trips_typed(T.trip_lines(spark, root), columns=["end_station_id"]), "end")


def weekday_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_counts(trips_typed(T.trip_lines(spark, root), columns=["starttime"]))


def hour_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.hour_counts(trips_typed(T.trip_lines(spark, root), columns=["starttime"]))


def sample_trips_job(spark: SparkSession, root: str, n: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    return sample_rows(trips_typed(T.trip_lines(spark, root)), n, seed, stage.LINE_KEY)


def station_daily_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """Bikes leaving and arriving per station and day, for rebalancing."""
    cols = ["starttime", "endtime", "start_station_id", "end_station_id"]
    return reports.station_daily_flow(trips_typed(T.trip_lines(spark, root), columns=cols))


def rider_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rider cohorts and the share of each cohort riding in later months."""
    return reports.rider_retention(trips_typed(T.trip_lines(spark, root), columns=["starttime", "riderid"]))


def route_duration_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips far longer or shorter than usual for their route."""
    cols = ["starttime", "duration", "start_station_id", "end_station_id"]
    return reports.route_duration_outliers(trips_typed(T.trip_lines(spark, root), columns=cols))


def member_type_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """How each member type's trips spread over hours and weekdays."""
    return reports.member_type_profiles(trips_typed(T.trip_lines(spark, root), columns=["starttime", "member_type"]))


def preview_trips_job(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """Any n typed trips, typed from a slice of the lines if that holds enough of them."""
    lines = T.trip_lines(spark, root)
    if n <= TOPK_MAX:
        checkpoint_root(spark)
        some = trips_typed(lines.limit(10 * n)).limit(n).checkpoint()
        if some.count() == n:
            return some
    return trips_typed(lines).limit(n)


def trim_future_job(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    from spokewise.plans.synth import trim_future

    return trim_future(trips_typed(T.trip_lines(spark, root)), as_of)


def validate_trip_docs_job(spark: SparkSession, root: str) -> DataFrame:
    """Check every line; quarantined lines are stored with their text and reason."""
    from spokewise.plans.trips import check_documents

    checked = check_documents(stage.distinct_lines(T.trip_lines(spark, root).select("source_file", "line_no", "doc")))
    folder = run_folder(spark, "validate")
    checked.select("status", "source_file", "line_no", "doc", "reason").write.partitionBy("status").parquet(folder)
    back = spark.read.parquet(folder)
    return back.select("source_file", "line_no", "status", "reason")


def materialize_trips_by_day_job(spark: SparkSession, root: str, role: str = "developer") -> DataFrame:
    table = materialize_by_day(trips_masked(T.trip_lines(spark, root), role=role), run_folder(spark, "trips_by_day"))
    return table.select(*TYPED_COLUMNS, "start_date", F.col("year").cast("int").alias("year"))


def masked_dev_copy_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the masked trips without the raw documents, as its own table, and check the stored copy."""
    from spokewise.plans.audit import require_masked

    copy = save_table(trips_masked(T.trip_lines(spark, root), role="developer"), run_folder(spark, "dev_copy"))
    require_masked(copy)
    return copy.select(*TYPED_COLUMNS)


def erase_riders_job(spark: SparkSession, root: str, rider_ids: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Write the trip documents and the rider table anew without the given riders' personal data; the typed trips after it."""
    folder = run_folder(spark, "erased")
    docs = save_table(erase_from_documents(T.trip_lines(spark, root), rider_ids), f"{folder}/trip_docs")
    others = T.table(spark, root, "riders").where(~F.col("riderid").isin([int(x) for x in rider_ids]))
    save_table(others, f"{folder}/riders")
    return trips_typed(docs)


# --- stage ----------------------------------------------------------------------


def stage_list_job(spark: SparkSession, root: str, prefix: str = "trips/json/") -> DataFrame:
    return stage.list_files(T.table(spark, root, "trip_files"), prefix)


def stage_stats_job(spark: SparkSession, root: str, prefix: str = "trips/json/") -> DataFrame:
    return stage.file_stats(stage.list_files(T.table(spark, root, "trip_files"), prefix))


def audit_trip_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every file, audit the delivered ones, and store the trips without re-sent copies beside the loaded ones.

    The loaded table stays whole: it is the record of which files were taken.
    """
    from spokewise.sources.loading import load_new_files

    store, lines = run_folder(spark, "audited_trips"), T.trip_lines(spark, root)
    loaded = load_new_files(spark, lines, store)
    audit = save_table(audit_files(T.table(spark, root, "trip_files"), lines), f"{store}-audit")
    copies = audit.where(F.col("copy_of").isNotNull()).select(F.col("path").alias("source_file"))
    save_table(loaded.join(copies, "source_file", "left_anti").select(*loaded.columns), f"{store}-originals")
    return audit


def station_availability_job(spark: SparkSession, root: str) -> DataFrame:
    """Minutes without bikes and without free docks per station and day, to find shortages."""
    return station_availability(T.table(spark, root, "station_status"))


def stage_peek_job(spark: SparkSession, root: str, prefix: str = "trips/json/2020/") -> DataFrame:
    return stage.peek(T.trip_lines(spark, root), prefix)


# --- feeds, stations, weather ------------------------------------------------------


def load_spatial_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    from spokewise.sources.feeds import spatial_rows

    return save_table(spatial_rows(T.table(spark, root, "geo_feeds")), run_folder(spark, "spatial_data"))


def extract_stations_job(spark: SparkSession, root: str) -> DataFrame:
    return station_records(T.spatial(spark, root)).select(
        "station_id",
        "region_id",
        "station_name",
        "station_lat",
        "station_lon",
        "station_type",
        "station_capacity",
        "rental_methods",
    )


def extract_regions_job(spark: SparkSession, root: str) -> DataFrame:
    return region_records(T.spatial(spark, root))


def extract_neighborhoods_job(spark: SparkSession, root: str) -> DataFrame:
    return neighborhood_records(T.spatial(spark, root))


def station_neighborhoods_job(spark: SparkSession, root: str) -> DataFrame:
    sp = T.spatial(spark, root)
    return station_neighborhoods(station_records(sp), neighborhood_records(sp)).select(
        "station_id", "nhood_name", "borough_name"
    )


def station_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Create or replace the stations table."""
    return save_table(T.stations(spark, root), run_folder(spark, "stations"))


def weather_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage(T.weather_history(spark, root))


def weather_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return T.weather(spark, root)


def scan_weather_history_job(spark: SparkSession, root: str) -> DataFrame:
    return T.weather_history(spark, root)


def temperature_conversions_job(spark: SparkSession, root: str) -> DataFrame:
    return temperature_conversions(T.weather_history(spark, root))


# --- enriched trips ----------------------------------------------------------------


def trips_stations_job(spark: SparkSession, root: str, role: str = "analyst") -> DataFrame:
    view = with_stations(trips_masked(T.trip_lines(spark, root), role=role), T.stations(spark, root))
    view.createOrReplaceTempView("trips_stations_vw")
    return view


def trips_stations_weather_job(spark: SparkSession, root: str, role: str = "analyst") -> DataFrame:
    view = with_weather(trips_stations_job(spark, root, role), T.weather(spark, root))
    view.createOrReplaceTempView("trips_stations_weather_vw")
    return view


def sql_views_job(spark: SparkSession, root: str, role: str = "analyst") -> DataFrame:
    """Name the trip, weather and enriched views and the temperature functions for SQL; counts the rows of each view.

    ``trips_vw``, ``trips_stations_vw`` and ``trips_stations_weather_vw`` show
    the trips as ``role`` sees them, ``weather_vw`` the city's daily weather.
    """
    trips, weather = trips_masked(T.trip_lines(spark, root), role=role), T.weather(spark, root)
    placed = with_stations(trips, T.stations(spark, root))
    views = {
        "trips_vw": trips,
        "weather_vw": weather,
        "trips_stations_vw": placed,
        "trips_stations_weather_vw": with_weather(placed, weather),
    }
    register_views(views)
    register_sql_functions(spark)
    return spark.sql(" UNION ALL ".join(f"SELECT '{v}' AS view_name, count(*) AS num_rows FROM {v}" for v in views))


def enriched_trips_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Create or replace the enriched table for dashboards: year folders, files clustered by start day."""
    table = materialize_by_day(T.enriched(spark, root), run_folder(spark, "enriched"))
    from spokewise.plans.enrich import WEATHER_VIEW_COLUMNS

    return table.select(*WEATHER_VIEW_COLUMNS, "start_date", F.col("year").cast("int").alias("year"))


def sample_enriched_trips_job(spark: SparkSession, root: str, n: int = 1000, seed: int = DEFAULT_SEED, stored: DataFrame | None = None) -> DataFrame:
    e = T.enriched(spark, root, stored=stored)
    # Overlapping neighborhoods repeat a trip line, so the row key adds both matched names.
    key = ["source_file", "line_no", "start_nhood", "end_nhood"]
    return sample_rows(e, n, seed, key)


def popular_routes_job(spark: SparkSession, root: str, years: Sequence[int] = (2020,), top: int | None = None, stored: DataFrame | None = None) -> DataFrame:
    return reports.popular_routes(T.enriched(spark, root, stored=stored, years=years, columns=REPORT_COLUMNS, with_weather=False), years, top)


def top_routes_job(spark: SparkSession, root: str, years: Sequence[int] = (2020,), stored: DataFrame | None = None) -> DataFrame:
    return popular_routes_job(spark, root, years, top=20, stored=stored)


def station_hourly_profile_job(spark: SparkSession, root: str, station: str | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Hourly profile of one start station; by default the busiest start station name.

    For the default, the trips are read once: the per-(station, hour) table is
    stored in the checkpoint folder, then ranked and filtered there.
    """
    if station is not None:
        # A name belongs to a few station ids; keeping only their trips before
        # the de-duplication shuffle leaves the shuffle one station's trips.
        ids = T.stations(spark, root).where(F.col("station_name") == station).select("station_id").distinct()
        ids = [r["station_id"] for r in ids.collect()]
        e = T.enriched(spark, root, stored=stored, columns=REPORT_COLUMNS, with_weather=False, where=F.col("start_station_id").isin(ids))
        return reports.station_hourly(e, station)
    e = T.enriched(spark, root, stored=stored, columns=REPORT_COLUMNS, with_weather=False)
    checkpoint_root(spark)
    return reports.busiest_station_hourly(reports.station_hours(e).checkpoint(eager=True))


def distinct_years_job(spark: SparkSession, root: str) -> DataFrame:
    """Start years of the enriched trips, for the year filter.

    Enrichment only left-joins stations and weather to the typed trips, so
    its start years are the typed trips' start years; reading those skips
    building the dimensions.
    """
    return reports.years(trips_typed(T.trip_lines(spark, root), columns=["starttime"]))


def start_borough_counts_job(spark: SparkSession, root: str, years: Sequence[int] = (2023,), stored: DataFrame | None = None) -> DataFrame:
    return reports.station_borough_counts(T.enriched(spark, root, stored=stored, years=years, columns=REPORT_COLUMNS, with_weather=False), "start", years)


def end_borough_counts_job(spark: SparkSession, root: str, years: Sequence[int] = (2023,), stored: DataFrame | None = None) -> DataFrame:
    return reports.station_borough_counts(T.enriched(spark, root, stored=stored, years=years, columns=REPORT_COLUMNS, with_weather=False), "end", years)


def total_trips_for_years_job(spark: SparkSession, root: str, years: Sequence[int] = (2023,), stored: DataFrame | None = None) -> DataFrame:
    return reports.total_trips(T.enriched(spark, root, stored=stored, years=years, columns=REPORT_COLUMNS, with_weather=False), years)


def weekday_borough_counts_job(spark: SparkSession, root: str, years: Sequence[int] = (2023,), stored: DataFrame | None = None) -> DataFrame:
    return reports.weekday_counts(T.enriched(spark, root, stored=stored, years=years, columns=REPORT_COLUMNS, with_weather=False), years, by_borough=True)


def hour_borough_counts_job(spark: SparkSession, root: str, years: Sequence[int] = (2023,), stored: DataFrame | None = None) -> DataFrame:
    return reports.hour_counts(T.enriched(spark, root, stored=stored, years=years, columns=REPORT_COLUMNS, with_weather=False), years, by_borough=True)


def trips_vs_temperature_job(
    spark: SparkSession, root: str, years: Sequence[int] = (2023,), grain: str = "week", stored: DataFrame | None = None
) -> DataFrame:
    return reports.trips_vs_temperature(T.enriched(spark, root, stored=stored, years=years, columns=REPORT_COLUMNS), years, grain)


def daily_trips_weather_job(spark: SparkSession, root: str, years: Sequence[int] = (2023,), stored: DataFrame | None = None) -> DataFrame:
    e = T.enriched(spark, root, stored=stored, years=years, columns=REPORT_COLUMNS)
    return reports.daily_trips_weather(e, T.weather(spark, root), years)


def weather_effect_by_borough_job(spark: SparkSession, root: str, stored: DataFrame | None = None) -> DataFrame:
    """Mean daily trips per start borough by temperature and rain band."""
    e = T.enriched(spark, root, stored=stored, columns=REPORT_COLUMNS, with_weather=False)
    return reports.weather_effect_by_borough(e, T.weather(spark, root))


# --- orphans ----------------------------------------------------------------------


def orphan_count_job(spark: SparkSession, root: str, stored: DataFrame | None = None) -> DataFrame:
    return quality.orphans(T.enriched(spark, root, stored=stored, columns=REPORT_COLUMNS, with_weather=False))


def orphan_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trip lines whose start or end station is unknown, with their text.

    Station ids are read from each line and tested against the known station
    ids, so the only shuffle is the removal of repeated lines, which runs
    after the orphan filter and so carries only orphan lines.
    """
    from spokewise.plans.trips import type_documents

    row = ["source_file", "line_no", "doc"]
    ids = ["start_station_id", "end_station_id"]
    trips = type_documents(T.trip_lines(spark, root), keep=row, columns=ids).select(*row, *ids)
    found = quality.touching_unknown(trips, quality.known_stations(T.stations(spark, root)))
    return stage.distinct_lines(found.select(*row))


def delete_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every file, record the orphan count, then write the cleaned trips table beside the loaded one.

    The count is stored as a one-row table next to the cleaned one. Removal
    keeps the loaded rows whose start and end stations are both known, so
    neither step shuffles the trips.
    """
    from spokewise.plans.trips import type_documents, typed_loaded_trips
    from spokewise.sources.loading import load_new_files

    store = run_folder(spark, "trips")
    loaded = load_new_files(spark, T.trip_lines(spark, root), store)
    stations = T.stations(spark, root)
    enriched = with_weather(with_stations(typed_loaded_trips(loaded).drop("tripid"), stations), T.weather(spark, root))
    save_table(quality.orphans(enriched), f"{store}-orphan-count")
    row = ["tripid", "source_file", "line_no", "v"]
    station_ids = ["start_station_id", "end_station_id"]
    ids = type_documents(loaded, doc_col="v", keep=row, columns=station_ids).select(*row, *station_ids)
    cleaned = quality.between_known(ids, quality.known_stations(stations)).select(*row)
    return save_table(cleaned, f"{store}-cleaned")


# --- masking audit ---------------------------------------------------------------


def masking_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Check the developer view of the trips shows no clear personal value; fail if it does."""
    from spokewise.plans.audit import audit_view, require_clean

    checkpoint_root(spark)
    result = audit_view(trips_typed(T.trip_lines(spark, root)), role="developer").checkpoint()
    require_clean(result)
    return result


# --- event log --------------------------------------------------------------------


def recent_tagged_activity_job(
    spark: SparkSession,
    root: str,
    user: int | None = None,
    tag: str | None = None,
    as_of: dt.datetime | None = None,
    minutes: int = 60,
    limit: int = 500,
) -> DataFrame:
    """A user's latest tagged events of the past hour.

    Unset parameters come from the newest event in the log: its user, its
    type and its time.
    """
    events = T.table(spark, root, "events")
    if user is None or tag is None or as_of is None:
        latest = latest_event(events)
        if latest is None:
            return events.select(*(F.col(c) for c in ("event_id", "ts", "user_id", "event_type"))).limit(0)
        user = latest["user_id"] if user is None else user
        tag = latest["event_type"] if tag is None else tag
        as_of = latest["ts"] if as_of is None else as_of
    return recent_tagged_activity(events, user, tag, as_of, minutes, limit)
