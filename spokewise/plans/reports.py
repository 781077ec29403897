"""Route, station, time and weather reports over typed or enriched trips.

Every report is a partial + final hash aggregate: each task folds its rows
into one row per group before the shuffle, so a hot group (one station with
a tenth of all trips) sends one row per task, not its trips. Ordered reports
break every tie on their key columns, so order and any top-n cut are fixed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.columns import bucket, in_years, to_integer, truncate, week_day
from spokewise.functions.geo import distance_m, point
from spokewise.operators.dimension import sized
from spokewise.workspace import checkpoint_root

# Borough label for stations outside every neighborhood.
OUTSIDE_BOROUGH = "Not in NY"


def _years(df: DataFrame, years: Iterable[int] | None) -> DataFrame:
    return df if years is None else df.where(in_years("starttime", years))


def total_trips(trips: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """One row: the number of trips (for the chosen years)."""
    return _years(trips, years).agg(F.count(F.lit(1)).alias("num_trips"))


def routes_by_id(trips: DataFrame, years: Iterable[int]) -> DataFrame:
    """Per station-id pair: trips and mean minutes cut to 2 decimals; busiest first."""
    return (
        _years(trips, years)
        .groupBy("start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("num_trips"), truncate(F.avg("duration"), 2).alias("avg_duration_mins"))
        .orderBy(
            F.desc("num_trips"), F.asc_nulls_last("start_station_id"), F.asc_nulls_last("end_station_id")
        )
    )


def timeline(trips: DataFrame, grain: str = "day") -> DataFrame:
    """Trips per start bucket; buckets without trips are absent; NULL start last."""
    return (
        trips.groupBy(bucket("starttime", grain).alias("start_day"))
        .agg(F.count(F.lit(1)).alias("num_trips"))
        .orderBy(F.asc_nulls_last("start_day"))
    )


def station_counts(trips: DataFrame, side: str = "start") -> DataFrame:
    """Trips per start (or end) station id; busiest first."""
    key = f"{side}_station_id"
    return (
        trips.groupBy(key)
        .agg(F.count(F.lit(1)).alias("num_trips"))
        .orderBy(F.desc("num_trips"), F.asc_nulls_last(key))
    )


def _borough(side: str = "start"):
    return F.coalesce(F.col(f"{side}_borough"), F.lit(OUTSIDE_BOROUGH)).alias("borough")


def weekday_counts(trips: DataFrame, years: Iterable[int] | None = None, by_borough: bool = False) -> DataFrame:
    """Trips per weekday (Sunday 0), optionally per start borough too."""
    keys = [week_day("starttime").cast("int").alias("week_day")] + ([_borough()] if by_borough else [])
    return _years(trips, years).groupBy(*keys).agg(F.count(F.lit(1)).alias("num_trips"))


def hour_counts(trips: DataFrame, years: Iterable[int] | None = None, by_borough: bool = False) -> DataFrame:
    """Trips per hour of day, optionally per start borough too."""
    keys = [F.hour("starttime").cast("int").alias("hour_of_day")] + ([_borough()] if by_borough else [])
    return _years(trips, years).groupBy(*keys).agg(F.count(F.lit(1)).alias("num_trips"))


def _trip_km(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn(
        "_dist_m", distance_m(point("start_lon", "start_lat"), point("end_lon", "end_lat"))
    )


def _route_measures():
    return [
        F.count(F.lit(1)).alias("num_trips"),
        to_integer(F.avg("duration")).alias("avg_duration_mins"),
        truncate(F.avg("_dist_m") / 1000, 1).alias("avg_distance_kms"),
    ]


def station_hourly(enriched: DataFrame, station: str) -> DataFrame:
    """For one start station name, per calendar hour: trips, mean minutes, mean km; busiest first."""
    rows = _trip_km(enriched.where(F.col("start_station") == station))
    return (
        rows.groupBy(bucket("starttime", "hour").alias("hour"))
        .agg(*_route_measures())
        .orderBy(F.desc("num_trips"), F.asc_nulls_last("hour"))
    )


def station_hours(enriched: DataFrame) -> DataFrame:
    """Per start station name and calendar hour: trips, mean minutes, mean km.

    Each (station, hour) group holds the same rows as that hour in
    ``station_hourly`` for the station, so its measures are the same.
    """
    return (
        _trip_km(enriched.where(F.col("start_station").isNotNull()))
        .groupBy("start_station", bucket("starttime", "hour").alias("hour"))
        .agg(*_route_measures())
    )


def busiest_station_hourly(hours: DataFrame) -> DataFrame:
    """The hourly profile of the start station with the most trips (ties: first name).

    ``hours`` is ``station_hours`` output, best stored first: it is read once
    to rank the stations and once for the profile.
    """
    top = (
        hours.groupBy("start_station")
        .agg(F.sum("num_trips").alias("_n"))
        .orderBy(F.desc("_n"), F.asc("start_station"))
        .first()
    )
    name = top["start_station"] if top else None
    return (
        hours.where(F.col("start_station") == F.lit(name))
        .drop("start_station")
        .orderBy(F.desc("num_trips"), F.asc_nulls_last("hour"))
    )


def popular_routes(enriched: DataFrame, years: Iterable[int], top: int | None = None) -> DataFrame:
    """Per start/end station name pair: trips, mean minutes and mean km; busiest first."""
    routes = (
        _trip_km(_years(enriched, years))
        .groupBy("start_station", "end_station")
        .agg(*_route_measures())
        .orderBy(F.desc("num_trips"), F.asc_nulls_last("start_station"), F.asc_nulls_last("end_station"))
    )
    return routes.limit(int(top)) if top is not None else routes


def years(enriched: DataFrame) -> DataFrame:
    """Distinct start years, ascending, NULL last."""
    return enriched.select(F.year("starttime").alias("year")).distinct().orderBy(F.asc_nulls_last("year"))


def station_borough_counts(enriched: DataFrame, side: str, years: Iterable[int]) -> DataFrame:
    """Per station name and borough of the start (or end) station: trips; busiest first."""
    name = f"{side}_station"
    return (
        _years(enriched, years)
        .groupBy(F.col(name), _borough(side))
        .agg(F.count(F.lit(1)).alias("num_trips"))
        .orderBy(F.desc("num_trips"), F.asc_nulls_last(name), F.asc_nulls_last("borough"))
    )


def trips_vs_temperature(enriched: DataFrame, years: Iterable[int], grain: str = "week") -> DataFrame:
    """Per time bucket: trips and trip-weighted mean Celsius, each over its maximum across buckets.

    The global maximum is a window over the aggregated buckets, so its single
    partition holds one row per bucket (bounded by the calendar), never trips.
    A zero or NULL maximum gives NULL; a negative maximum still divides.
    """
    per_bucket = _years(enriched, years).groupBy(bucket("starttime", grain).alias("bucket")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("temp_avg_c").alias("_t")
    )
    everything = Window.partitionBy()
    return per_bucket.select(
        "bucket",
        F.try_divide(F.col("_n").cast("double"), F.max("_n").over(everything).cast("double")).alias("num_trips"),
        F.try_divide(F.col("_t"), F.max("_t").over(everything)).alias("avg_temp"),
    )


def daily_trips_weather(enriched: DataFrame, weather: DataFrame, years: Iterable[int]) -> DataFrame:
    """Per start date: trips next to that day's city weather (NULL when the day has none)."""
    per_day = _years(enriched, years).groupBy(F.col("starttime").cast("date").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("num_trips")
    )
    w = weather.select(
        F.col("observation_date").alias("trip_date"), "temp_avg_c", "temp_avg_f", "tot_precip_in", "wind_speed_mph"
    )
    return per_day.join(w, "trip_date", "left")


def station_daily_flow(typed: DataFrame) -> DataFrame:
    """Per station id and day: bikes leaving, bikes arriving and the net change.

    Each trip becomes two movements with ``stack`` (a departure on its start
    day at its start station, an arrival on its end day at its end station),
    so one aggregation with a map-side partial step counts both; a busy
    station is summed before the shuffle. Movements with no station or day
    are left out. Ordered by day, then station.
    """
    moves = typed.select(
        F.expr(
            "stack(2, start_station_id, CAST(starttime AS DATE), 1, 0, "
            "end_station_id, CAST(endtime AS DATE), 0, 1) AS (station_id, day, leaving, arriving)"
        )
    )
    return (
        moves.where(F.col("station_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("station_id", "day")
        .agg(F.sum("leaving").cast("long").alias("departures"), F.sum("arriving").cast("long").alias("arrivals"))
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .orderBy("day", "station_id")
    )


def rider_retention(typed: DataFrame) -> DataFrame:
    """Monthly cohorts: riders by first month of riding, and how many ride in each later month.

    Trips shrink first to distinct (rider, month) pairs, with a map-side
    partial step, so a rider with many trips costs one row per month. A
    window keyed by rider finds each rider's first month; the last aggregate
    is one row per (cohort, month). ``retention`` is the share of the cohort
    riding in that month, 1.0 in the cohort's own month.
    """
    month = F.trunc(F.col("starttime").cast("date"), "month")
    active = (
        typed.where(F.col("riderid").isNotNull() & F.col("starttime").isNotNull())
        .select("riderid", month.alias("active_month"))
        .distinct()
    )
    first = active.withColumn("cohort_month", F.min("active_month").over(Window.partitionBy("riderid")))
    counts = first.groupBy("cohort_month", "active_month").agg(F.count(F.lit(1)).alias("riders"))
    size = F.sum(F.when(F.col("active_month") == F.col("cohort_month"), F.col("riders"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        counts.withColumn("cohort_size", size.cast("long"))
        .select(
            "cohort_month",
            "active_month",
            F.months_between("active_month", "cohort_month").cast("long").alias("months_since"),
            "riders",
            "cohort_size",
            (F.col("riders") / F.col("cohort_size")).alias("retention"),
        )
        .orderBy("cohort_month", "active_month")
    )


def member_type_profiles(typed: DataFrame) -> DataFrame:
    """Trips and their share per member type, by hour of day and by day of week (Sunday 0)."""
    hours = typed.where(F.col("starttime").isNotNull()).groupBy(
        "member_type", F.hour("starttime").alias("hour"), (F.dayofweek("starttime") - 1).alias("weekday")
    )
    each = F.array(*[F.struct(F.lit(name).alias("profile"), F.col(name).alias("bucket")) for name in ("hour", "weekday")])
    counts = hours.count().select("member_type", F.inline(each), "count").groupBy("member_type", "profile", "bucket")
    total = F.sum("num_trips").over(Window.partitionBy("member_type", "profile"))
    return counts.agg(F.sum("count").alias("num_trips")).withColumn("share", F.col("num_trips") / total)


# Trips further than this many interquartile ranges outside the quartiles are outliers.
OUTLIER_IQRS = 3.0


def route_duration_outliers(typed: DataFrame, iqrs: float = OUTLIER_IQRS) -> DataFrame:
    """Trips whose minutes lie more than ``iqrs`` interquartile ranges outside their route's quartiles.

    Quartiles per (start id, end id) route are exact: trips first shrink to
    counts per route and whole minute, with a map-side partial step, so a route
    holding a large share of all trips is summed like any other. The route table is broadcast after its size
    check to flag the trips, so the trips are not shuffled for it. Trips
    without a duration or a station id are not judged.
    """
    route = ["start_station_id", "end_station_id"]
    judged = typed.where(
        F.col("duration").isNotNull() & F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    own = Window.partitionBy(*route)
    upto = own.orderBy("duration").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = judged.groupBy(*route, "duration").agg(F.count(F.lit(1)).alias("_n"))
    reached = counts.withColumn("_upto", F.sum("_n").over(upto)).withColumn("_all", F.sum("_n").over(own))
    quartile = lambda quarters: F.min(F.when(F.col("_upto") * 4 >= F.col("_all") * quarters, F.col("duration")))
    stats = reached.groupBy(*route).agg(
        quartile(1).alias("route_q1"), quartile(3).alias("route_q3"), F.sum("_n").alias("route_trips")
    )
    flagged = judged.join(sized(stats), route, "inner")
    spread = F.col("route_q3") - F.col("route_q1")
    low, high = F.col("route_q1") - F.lit(iqrs) * spread, F.col("route_q3") + F.lit(iqrs) * spread
    return (
        flagged.where((F.col("duration") < low) | (F.col("duration") > high))
        .select("source_file", "line_no", *route, "starttime", "duration", "route_q1", "route_q3", "route_trips")
        .orderBy(*route, "starttime", "source_file", "line_no")
    )


# Precipitation bands of a day's mean rainfall in inches: none, up to a quarter inch, more.
LIGHT_RAIN_IN = 0.25
TEMPERATURE_BAND_C = 5


def weather_effect_by_borough(enriched: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean trips per day for each start borough, by 5 °C temperature band and rain band.

    Trips first shrink to one row per (day, borough), with a map-side
    partial step. The mean is over all days of the band with weather, from the
    first to the last day with a trip, whether or not the borough had trips on
    them; ``days`` is their number. ``precip_band`` is 'dry' (no rain), 'light' (under a
    quarter inch) or 'heavy'; a band is NULL when its measure is.
    """
    per_day = enriched.groupBy(F.col("starttime").cast("date").alias("_day"), _borough("start")).agg(
        F.count(F.lit(1)).alias("_trips")
    )
    checkpoint_root(enriched.sparkSession)
    per_day = per_day.checkpoint()
    first, last = per_day.agg(F.min("_day"), F.max("_day")).first()
    rain = F.col("tot_precip_in")
    w = weather.select(
        F.col("observation_date").alias("_day"),
        (F.floor(F.col("temp_avg_c") / TEMPERATURE_BAND_C) * TEMPERATURE_BAND_C).cast("long").alias("temp_band_c"),
        F.when(rain == 0, "dry").when(rain < LIGHT_RAIN_IN, "light").when(rain.isNotNull(), "heavy").alias(
            "precip_band"
        ),
    ).where(F.col("_day").between(F.lit(first), F.lit(last)))
    w = sized(w)
    days = w.groupBy(F.struct("temp_band_c", "precip_band").alias("_band")).agg(F.count(F.lit(1)).alias("days"))
    trips = per_day.join(w, "_day").groupBy("borough", "temp_band_c", "precip_band").agg(F.sum("_trips").cast("long").alias("trips"))
    return (
        trips.join(F.broadcast(days), F.struct("temp_band_c", "precip_band") == F.col("_band"))
        .select("borough", "temp_band_c", "precip_band", "days", "trips")
        .withColumn("trips_per_day", F.col("trips") / F.col("days"))
        .orderBy(F.asc_nulls_last("borough"), F.asc_nulls_last("temp_band_c"), F.asc_nulls_last("precip_band"))
    )
