"""For every station outage, the nearest other station that could help when it began.

Time is cut into hours. Each hour gets the snapshots reported in it and, for
every station, the latest one before it, however old. So the state of all
stations at any moment of an hour is known within that hour's task. There, each
outage looks at the other stations from the nearest outwards and stops at the
first one that had a bike or a free dock; no radius limits the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.geo import EARTH_RADIUS_M

HELPS = {"no_bikes": "has_bikes", "no_docks": "has_docks"}
STATE_COLUMNS = ["station_id", "reported_at", "has_bikes", "has_docks"]
FIRST_LOOK = 16  # nearest stations that are looked at first; then twice as many, and so on


def _states_by_hour(status: DataFrame, last_hour) -> DataFrame:
    """What each station had, by the hours in which that may be its latest known state."""
    able = lambda count: F.coalesce(F.col("is_renting") & (F.col(count) > 0), F.lit(False))
    seen = status.select(
        "station_id", "reported_at", able("num_bikes_available").alias("has_bikes"), able("num_docks_available").alias("has_docks")
    ).distinct()
    seen = seen.withColumn("hour", F.date_trunc("hour", "reported_at").cast("timestamp_ntz"))
    newest = seen.groupBy("station_id", "hour").agg(F.max_by(F.struct(*STATE_COLUMNS[1:]), "reported_at").alias("state"))
    following = F.lead("hour").over(Window.partitionBy("station_id").orderBy("hour"))
    begin, end = F.col("hour") + F.expr("INTERVAL 1 HOUR"), F.coalesce(following, F.lit(last_hour).cast("timestamp_ntz"))
    later = newest.withColumn("_end", end).where(F.col("_end") >= begin)
    kept = later.select("station_id", "state.*", F.explode(F.sequence(begin, F.col("_end"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return seen.unionByName(kept)


def metres(lat: float, lon: float, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """Great-circle distances from one point to many, all in degrees."""
    a, b = np.radians(lat), np.radians(lats)
    h = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin((np.radians(lons) - np.radians(lon)) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1)))


def _nearest(own: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
    """The nearest helping station for each outage of one hour and each position of its station."""
    states = states.sort_values(["station_id", "lat", "lon", "reported_at"], ignore_index=True)
    places = states.groupby(["station_id", "lat", "lon"], sort=False).size()
    ids, lats, lons = (places.index.get_level_values(k).to_numpy() for k in range(3))
    begins = np.concatenate([[0], np.cumsum(places.to_numpy())])
    moments = states["reported_at"].to_numpy("datetime64[us]").astype(np.int64)
    able = {kind: states[column].to_numpy(bool) for kind, column in HELPS.items()}

    def found() -> Iterator[tuple]:
        for (station, lat, lon), cases in own.groupby(["station_id", "lat", "lon"], sort=False):
            away = metres(lat, lon, lats, lons)
            order = np.lexsort((ids, away))
            order = order[ids[order] != station]
            for kind, began in zip(cases["kind"], cases["started_at"].to_numpy("datetime64[us]"), strict=True):
                looked, size = 0, FIRST_LOOK
                while looked < len(order):
                    some = order[looked : looked + size]
                    latest = [np.searchsorted(moments[begins[p] : begins[p + 1]], began.astype(np.int64), "right") + begins[p] - 1 for p in some]
                    helps = (np.array(latest) >= begins[some]) & able[kind][latest]
                    if helps.any():
                        best = some[helps.argmax()]
                        yield station, kind, began, ids[best], away[best]
                        break
                    looked, size = looked + size, size * 2

    return pd.DataFrame(found(), columns=["station_id", "kind", "started_at", "alt_station_id", "distance_m"])


def outage_alternatives(outages: DataFrame, status: DataFrame, positions: DataFrame) -> DataFrame:
    """``alt_station_id`` and ``distance_m`` for every outage; both NULL if no other station could help.

    ``positions`` has ``station_id``, ``station_lat`` and ``station_lon``. Only stations
    with a position can help or be helped; of several positions the nearest
    counts, and of equally near stations the one with the lowest id.
    """
    key = ["station_id", "kind", "started_at"]
    places = positions.select("station_id", F.col("station_lat").alias("lat"), F.col("station_lon").alias("lon")).dropna().distinct()
    hour = F.date_trunc("hour", "started_at").cast("timestamp_ntz")
    placed = outages.select(*key, hour.alias("hour")).join(places, "station_id")
    last_hour = outages.agg(F.max(hour)).first()[0]
    states = _states_by_hour(status, last_hour).join(places, "station_id")
    states = states.toDF(*states.columns)  # columns of its own, since both sides may come from the same snapshots
    schema = "station_id long, kind string, started_at timestamp_ntz, alt_station_id long, distance_m double"
    near = placed.groupBy("hour").cogroup(states.groupBy("hour")).applyInPandas(_nearest, schema)
    best = near.groupBy(*key).agg(F.min(F.struct("distance_m", "alt_station_id")).alias("_best"))
    return outages.select(*key).join(best, key, "left").select(*key, "_best.alt_station_id", "_best.distance_m")
