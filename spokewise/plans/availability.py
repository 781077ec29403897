"""How long stations had no bikes or no free docks, from their status snapshots.

A snapshot holds until the station's next one. The next one is looked up within
the station's day, and only a day's last snapshot takes the first of the
station's next day, so no task sorts all snapshots of a busy station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MINUTES = 1440


def _minute_of_day(ts: Column | str) -> Column:
    """Minutes since midnight with their fraction, whatever the session zone."""
    return F.hour(ts) * 60 + F.minute(ts) + F.extract(F.lit("SECOND"), F.col(ts)).cast("double") / 60


def held_snapshots(status: DataFrame) -> DataFrame:
    """``status`` with ``_day`` and ``_until``, the time of the station's next snapshot; NULL for its last one.

    Repeated rows hold for no time, except one of them.
    """
    seen = status.withColumn("_day", F.col("reported_at").cast("date"))
    firsts = seen.groupBy("station_id", "_day").agg(F.min("reported_at").alias("_first"))
    days = Window.partitionBy("station_id").orderBy("_day")
    following = firsts.select("station_id", "_day", F.lead("_first").over(days).alias("_following"))
    within = Window.partitionBy("station_id", "_day").orderBy("reported_at")
    return (
        seen.withColumn("_next", F.lead("reported_at").over(within))
        .join(following, ["station_id", "_day"])
        .withColumn("_until", F.coalesce("_next", "_following"))
        .drop("_next", "_following")
    )


def station_availability(status: DataFrame) -> DataFrame:
    """Per station and day: minutes with known stock, with no bikes, with no free docks, and how full it was on average.

    Stock is unknown while a station does not rent, lacks a count, or reports
    neither bikes nor docks; days without known time are absent. Time that
    crosses midnight is split between the days.
    """
    bikes, docks = F.col("num_bikes_available"), F.col("num_docks_available")
    held = held_snapshots(status.select("station_id", "reported_at", "is_renting", bikes, docks))
    last = F.col("_until").cast("date")
    known = held.where(F.col("is_renting") & ((bikes != 0) | (docks != 0)) & bikes.isNotNull() & docks.isNotNull())
    daily = known.where(F.col("_until") > F.col("reported_at")).withColumn("status_date", F.explode(F.sequence("_day", last)))
    begin = F.when(F.col("status_date") == F.col("_day"), _minute_of_day("reported_at")).otherwise(0)
    end = F.when(F.col("status_date") == last, _minute_of_day("_until")).otherwise(DAY_MINUTES)
    minutes = F.col("_minutes")
    return (
        daily.withColumn("_minutes", end - begin)
        .where(minutes > 0)
        .groupBy("station_id", "status_date")
        .agg(
            F.sum(minutes).alias("known_minutes"),
            F.sum(F.when(bikes == 0, minutes).otherwise(0.0)).alias("empty_minutes"),
            F.sum(F.when(docks == 0, minutes).otherwise(0.0)).alias("full_minutes"),
            (F.sum(minutes * bikes / (bikes + docks)) / F.sum(minutes)).alias("mean_fill"),
        )
    )
