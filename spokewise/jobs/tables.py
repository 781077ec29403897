"""Read the input tables of a tables folder (``<root>/<name>.parquet``) and the shared builders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.plans.enrich import enriched_trips
from spokewise.plans.stations import build_stations
from spokewise.plans.weather import daily_weather
from spokewise.sources.feeds import flatten_feeds
from spokewise.sources.tables import read_external, riders, weights
from spokewise.workspace import checkpoint_root

WEIGHT_TABLES = {
    "week": "weight_week",
    "weekday": "weight_weekday",
    "hour": "weight_hour",
    "route": "weight_route",
    "payment": "weight_payment",
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def trip_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "trip_docs")


def spatial(spark: SparkSession, root: str) -> DataFrame:
    """The flattened feed objects, parsed once and stored in the checkpoint folder.

    Regions, polygon cells and stations are each derived from this table by
    separate jobs (their size checks); the stored copy keeps those jobs from
    parsing the feed documents again.
    """
    checkpoint_root(spark)
    return flatten_feeds(table(spark, root, "geo_feeds")).checkpoint(eager=True)


def stations(spark: SparkSession, root: str) -> DataFrame:
    return build_stations(spatial(spark, root))


def weather_history(spark: SparkSession, root: str) -> DataFrame:
    return read_external(table(spark, root, "weather_history"))


def weather(spark: SparkSession, root: str) -> DataFrame:
    return daily_weather(weather_history(spark, root))


def enriched(
    spark: SparkSession,
    root: str,
    role: str = "analyst",
    years: Iterable[int] | None = None,
    columns: Iterable[str] | None = None,
    where: Column | None = None,
    with_weather: bool = True,
    stored: DataFrame | None = None,
) -> DataFrame:
    """The enriched trips, from the raw lines or from a ``stored`` table of them, of which only the chosen years are read."""
    if stored is not None:
        chosen = stored if years is None else stored.where(F.col("year").isin([int(y) for y in years]))
        return chosen if where is None else chosen.where(where)
    return enriched_trips(
        trip_lines(spark, root),
        stations(spark, root),
        weather(spark, root) if with_weather else None,
        role=role,
        years=years,
        columns=columns,
        where=where,
    )


def rider_table(spark: SparkSession, root: str) -> DataFrame:
    return riders(table(spark, root, "riders"))


def weight_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return weights({k: table(spark, root, v) for k, v in WEIGHT_TABLES.items()})
