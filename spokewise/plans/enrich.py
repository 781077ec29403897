"""Trips enriched with their stations and the day's weather.

The trips stay where they are: both dimensions are broadcast behind a row
count check, so enrichment adds no shuffle of the trips and a hot station
costs nothing extra. Polygon and point columns never enter the broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.dimension import sized
from spokewise.plans.trips import trips_masked

TRIP_FRONT = ["source_file", "line_no", "starttime", "endtime", "duration"]
TRIP_BACK = ["bikeid", "bike_type", "dob", "gender", "member_type", "payment", "payment_type", "payment_num"]
STATION_FIELDS = {
    "station": "station_name",
    "region": "region_name",
    "borough": "borough_name",
    "nhood": "nhood_name",
    "lat": "station_lat",
    "lon": "station_lon",
}
WEATHER_FIELDS = ["temp_avg_c", "temp_avg_f", "wind_dir", "wind_speed_mph", "wind_speed_kph"]

STATIONS_VIEW_COLUMNS = (
    TRIP_FRONT
    + ["start_station_id"]
    + [f"start_{k}" for k in STATION_FIELDS]
    + ["end_station_id"]
    + [f"end_{k}" for k in STATION_FIELDS]
    + TRIP_BACK
)
WEATHER_VIEW_COLUMNS = STATIONS_VIEW_COLUMNS + WEATHER_FIELDS


def _side(stations: DataFrame, side: str) -> DataFrame:
    cols = [F.col("station_id").alias(f"_{side}_sid")]
    cols += [F.col(src).alias(f"{side}_{k}") for k, src in STATION_FIELDS.items()]
    return stations.select(*cols)


def with_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Left-join the station dimension as start and as end station.

    One row per trip and matching start row and matching end row; no match
    keeps the trip with NULL station columns. Rider id and name are left out.
    """
    dim = sized(stations.select("station_id", *STATION_FIELDS.values()))
    out = trips
    for side in ("start", "end"):
        s = _side(dim, side)
        out = out.join(s, F.col(f"{side}_station_id") == F.col(f"_{side}_sid"), "left").drop(f"_{side}_sid")
    return out.select(*[c for c in STATIONS_VIEW_COLUMNS if c in out.columns])


def with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join the day's weather on the calendar date of the start time."""
    w = sized(weather.select(F.col("observation_date").alias("_wday"), *WEATHER_FIELDS))
    joined = trips.join(w, F.col("starttime").cast("date") == F.col("_wday"), "left")
    return joined.select(*[c for c in WEATHER_VIEW_COLUMNS if c in joined.columns])


def enriched_trips(
    lines: DataFrame,
    stations: DataFrame,
    weather: DataFrame | None,
    role: str = "analyst",
    years: Iterable[int] | None = None,
    columns: Iterable[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Trips as ``role`` sees them, with stations and the day's weather.

    With ``years``, only trips starting in those years are typed and joined.
    With ``columns``, only those trip columns are typed (the station ids and
    start time are always kept for the joins), so only the document keys they
    need are parsed; the station and weather columns are all there. ``where``
    filters the typed trips before their de-duplication shuffle. Without
    ``weather`` there are no weather columns.
    """
    if columns is not None:
        columns = list(dict.fromkeys([*columns, "starttime", "start_station_id", "end_station_id"]))
    trips = trips_masked(lines, role=role, years=years, columns=columns, where=where)
    placed = with_stations(trips, stations)
    return placed if weather is None else with_weather(placed, weather)


def register_views(frames: dict[str, DataFrame]) -> None:
    """Name frames as temporary views so they can be queried with SQL."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
