"""What bikes do between their trips: how long they stand, and whether they move without a trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import minutes_between
from spokewise.operators.running import max_before


def trip_end() -> Column:
    """A trip without an end, or with one before its start, ends when it starts."""
    return F.greatest("starttime", F.coalesce("endtime", "starttime"))


def bike_usage(typed: DataFrame) -> DataFrame:
    """Per bike and day: trips, ride minutes, and idle minutes since the bike's last ride.

    A bike is idle from the latest end of its earlier rides to its next start;
    the gap counts on the day of that start. Trips that start together are summed
    first.
    """
    known = typed.where(F.col("bikeid").isNotNull() & F.col("starttime").isNotNull())
    starts = known.groupBy("bikeid", "starttime").agg(
        F.max(trip_end()).alias("_end"), F.count(F.lit(1)).alias("_trips"), F.sum("duration").alias("_minutes")
    )
    free = F.col("_free")
    idle = F.when(F.col("starttime") > free, minutes_between(free, "starttime")).otherwise(0)
    return (
        max_before(starts, "bikeid", "starttime", "_end", "_free")
        .groupBy("bikeid", F.col("starttime").cast("date").alias("trip_date"))
        .agg(
            F.sum("_trips").alias("num_trips"),
            F.coalesce(F.sum("_minutes"), F.lit(0)).cast("long").alias("ride_minutes"),
            F.sum(idle).cast("long").alias("idle_minutes"),
        )
    )


def unrecorded_moves(typed: DataFrame) -> DataFrame:
    """Bikes whose trip starts at another station than where they were last left.

    Of a bike's earlier trips the one that ends last tells where it was left; if
    several end then, the lowest known station does. There is no move if that
    trip still lasts, or if one of the two stations is unknown.
    """
    known = typed.where(F.col("bikeid").isNotNull() & F.col("starttime").isNotNull())
    left = F.struct(trip_end().alias("at"), (-F.col("end_station_id")).alias("station"))
    starts = known.groupBy("bikeid", "starttime").agg(F.max(left).alias("_left"), F.collect_set("start_station_id").alias("_found"))
    last = max_before(starts, "bikeid", "starttime", "_left", "_last").where(F.col("_last.at") <= F.col("starttime"))
    return last.select(
        "bikeid",
        F.col("_last.at").alias("left_at"),
        (-F.col("_last.station")).alias("from_station_id"),
        F.col("starttime").alias("found_at"),
        F.explode("_found").alias("to_station_id"),
    ).where(F.col("from_station_id") != F.col("to_station_id"))
