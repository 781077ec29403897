"""Jobs for running the system day by day: outages, rebalancing, demand and fleet. Each takes (spark, tables folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spokewise.jobs import tables as T
from spokewise.plans.alternatives import outage_alternatives
from spokewise.plans.bikes import bike_usage, unrecorded_moves
from spokewise.plans.fleet import fleet_peaks
from spokewise.plans.forecast import demand_forecast
from spokewise.plans.identity import rider_persons
from spokewise.plans.outages import dock_outages
from spokewise.plans.rebalancing import rebalancing_plan
from spokewise.plans.shifts import demand_shifts
from spokewise.plans.stations import station_records
from spokewise.plans.trips import trips_typed
from spokewise.workspace import checkpoint_root


def outage_alternatives_job(spark: SparkSession, root: str) -> DataFrame:
    """For every outage, the nearest other station that had a bike or free dock when it began."""
    checkpoint_root(spark)
    status = T.table(spark, root, "station_status")
    return outage_alternatives(dock_outages(status).checkpoint(), status, station_records(T.spatial(spark, root)))


def rebalancing_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """For every night, the bikes to move between stations so that they start the day half full."""
    return rebalancing_plan(T.table(spark, root, "station_status"), station_records(T.spatial(spark, root)))


def demand_forecast_job(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Trips per borough and day from the cutoff on, next to what was forecast before it."""
    trips = T.enriched(spark, root, columns=["starttime", "start_station_id", "end_station_id"], with_weather=False)
    return demand_forecast(trips, T.weather(spark, root), cutoff)


def bike_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips, ride minutes and idle minutes per bike and day."""
    columns = ["starttime", "endtime", "duration", "bikeid"]
    return bike_usage(trips_typed(T.trip_lines(spark, root), columns=columns))


def unrecorded_bike_moves_job(spark: SparkSession, root: str) -> DataFrame:
    """When bikes changed station without a trip."""
    columns = ["starttime", "endtime", "bikeid", "start_station_id", "end_station_id"]
    return unrecorded_moves(trips_typed(T.trip_lines(spark, root), columns=columns))


def fleet_peaks_job(spark: SparkSession, root: str) -> DataFrame:
    """The most bikes in use at one moment of each day, and the daily mean."""
    return fleet_peaks(trips_typed(T.trip_lines(spark, root), columns=["starttime", "endtime", "bikeid"]))


def demand_shifts_job(spark: SparkSession, root: str, min_days: int = 28, penalty: float = 25.0) -> DataFrame:
    """Dates on which a station's daily trips moved to a lastingly different level."""
    return demand_shifts(trips_typed(T.trip_lines(spark, root), columns=["starttime", "start_station_id"]), min_days, penalty)


def duplicate_riders_job(spark: SparkSession, root: str) -> DataFrame:
    """One person id for every rider id."""
    return rider_persons(T.table(spark, root, "riders"))
