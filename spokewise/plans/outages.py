"""When stations had no bikes or no free docks, from their status snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = {"no_bikes": "num_bikes_available", "no_docks": "num_docks_available"}


def outage_flags(status: DataFrame) -> DataFrame:
    """Each snapshot once: ``station_id``, ``reported_at`` and whether it shows each kind of outage.

    A closed station and unknown counts show none.
    """
    shown = [F.coalesce(F.col("is_renting") & (F.col(count) == 0), F.lit(False)).alias(kind) for kind, count in KINDS.items()]
    flags = status.select("station_id", "reported_at", *shown)
    return flags.groupBy("station_id", "reported_at").agg(*[F.max(kind).alias(kind) for kind in KINDS])


def state_changes(flags: DataFrame) -> DataFrame:
    """``station_id``, ``kind``, ``at`` and ``out``: the first snapshot of each station and day, and those that differ from the one before.

    Snapshots are compared within a day, so no task sorts the whole history of a busy station.
    """
    day = Window.partitionBy("station_id", F.col("reported_at").cast("date")).orderBy("reported_at")
    states = [F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("out"), F.lag(kind).over(day).alias("before")) for kind in KINDS]
    changed = F.col("before").isNull() | (F.col("before") != F.col("out"))
    return flags.select("station_id", F.col("reported_at").alias("at"), F.array(*states).alias("states")).select(
        "station_id", "at", F.inline("states")
    ).where(changed).select("station_id", "kind", "at", "out")


def outages(changes: DataFrame) -> DataFrame:
    """One row per outage: from its first snapshot to the first one after it that is not of its kind; NULL while it lasts."""
    history = Window.partitionBy("station_id", "kind").orderBy("at")
    new = changes.withColumn("_before", F.lag("out", 1, False).over(history)).where(F.col("out") != F.col("_before"))
    return new.withColumn("ended_at", F.lead("at").over(history)).where("out").select(
        "station_id", "kind", F.col("at").alias("started_at"), "ended_at"
    )


def dock_outages(status: DataFrame) -> DataFrame:
    """All outages in a table of snapshots, whatever their order."""
    return outages(state_changes(outage_flags(status)))


def lasting_at(found: DataFrame, moment: Column) -> DataFrame:
    """The outages that began before a moment and had not ended by then."""
    return found.where((F.col("started_at") < moment) & (F.col("ended_at").isNull() | (F.col("ended_at") >= moment)))
