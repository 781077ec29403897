"""Orphan trips: trips whose start or end station is unknown.

A trip becomes an orphan when its station is missing from the station
dimension (retired, unknown, or without a known region). Finding and removing
orphans tests each trip's two station ids against the small set of known ids,
so the trips are never shuffled for it. Cleanup never deletes in place: it
writes a cleaned table and keeps the loaded one as the record of what was
loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.dimension import sized

def is_orphan() -> Column:
    """True for an enriched row whose start or end station is unknown."""
    return F.col("start_station").isNull() | F.col("end_station").isNull()


def orphans(enriched: DataFrame) -> DataFrame:
    """One row: the number of enriched rows whose start or end station is unknown."""
    return enriched.agg(F.count(F.when(is_orphan(), F.lit(1))).alias("num_orphans"))


def known_stations(stations: DataFrame) -> DataFrame:
    """Station ids every dimension row of which carries a name.

    A trip's enriched rows pair each dimension row of its start id with each
    of its end id (one NULL row when an id has none), so a trip is an orphan
    exactly when its start or end id is not among these.
    """
    return (
        stations.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.min(F.col("station_name").isNotNull()).alias("_named"))
        .where(F.col("_named"))
        .select("station_id")
    )


def between_known(trips: DataFrame, known: DataFrame) -> DataFrame:
    """Trips whose start and end station ids are both known: two semi joins on the small id set.

    The id set is broadcast after its size check, so the trips are not shuffled.
    """
    ids = sized(known)
    kept = trips.join(ids, trips["start_station_id"] == ids["station_id"], "left_semi")
    return kept.join(ids, kept["end_station_id"] == ids["station_id"], "left_semi")


def touching_unknown(trips: DataFrame, known: DataFrame) -> DataFrame:
    """Trips whose start or end station id is not known (NULL ids included): the orphans.

    Two left joins flag each side against the broadcast id set; the id set is
    distinct, so no trip is repeated, and the trips are not shuffled.
    """
    ids = sized(known)
    start = ids.select(F.col("station_id").alias("_known_start"))
    end = ids.select(F.col("station_id").alias("_known_end"))
    flagged = trips.join(start, trips["start_station_id"] == start["_known_start"], "left")
    flagged = flagged.join(end, flagged["end_station_id"] == end["_known_end"], "left")
    return flagged.where(F.col("_known_start").isNull() | F.col("_known_end").isNull()).drop(
        "_known_start", "_known_end"
    )
