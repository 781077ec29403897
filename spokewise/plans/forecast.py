"""Forecast the trips that start in each borough on each day from season, weekday and weather.

The city's trips of a day are a sum of effects: two waves over the year, the
weekday, temperature, rain and wind. Spark adds up the products of these
effects over the learning days in one pass, and the driver solves the resulting
small system of equations. A borough gets its share of the city's trips, which is
steadier than a model of its own where few trips start.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.workspace import checkpoint_root

OUTSIDE = "Not in NY"
SHRINKAGE = 5.0  # days of evidence against any effect
MEASURES = {"temp_avg_c": (12.0, 10.0), "tot_precip_in": (0.1, 0.3), "wind_speed_mph": (10.0, 10.0)}  # usual value, usual spread


def _effects(day: Column) -> list[Column]:
    """The effects of a day with its weather; unknown weather counts as usual."""
    angle = F.dayofyear(day) * (2 * math.pi / 365.25)
    waves = [wave(angle * k) for k in (1, 2) for wave in (F.sin, F.cos)]
    weekdays = [(F.weekday(day) == k).cast("double") for k in range(6)]
    weather = [F.coalesce((F.col(name).cast("double") - usual) / spread, F.lit(0.0)) for name, (usual, spread) in MEASURES.items()]
    return [F.lit(1.0), *waves, *weekdays, *weather]


def _fit(days: DataFrame, size: int) -> np.ndarray:
    """The weight of each effect in ``x`` that brings the sums closest to ``trips``."""
    pairs = [(a, b) for a in range(size) for b in range(a, size)]
    x = F.col("x")
    sums = days.agg(*[F.sum(x[a] * x[b]).alias(f"p{a}_{b}") for a, b in pairs], *[F.sum(x[a] * F.col("trips")).alias(f"t{a}") for a in range(size)]).first()
    products, totals = np.zeros((size, size)), np.array([sums[f"t{a}"] or 0.0 for a in range(size)])
    for a, b in pairs:
        products[a, b] = products[b, a] = sums[f"p{a}_{b}"] or 0.0
    shrinkage = np.full(size, SHRINKAGE)
    shrinkage[0] = 1e-9  # the general level is taken as it is
    return np.linalg.solve(products + np.diag(shrinkage), totals)


def demand_forecast(trips: DataFrame, weather: DataFrame, cutoff: dt.date) -> DataFrame:
    """``num_trips`` and ``predicted_trips`` of each borough and each weather day from ``cutoff`` on.

    ``trips`` has ``starttime`` and ``start_borough``. Only trips before ``cutoff`` are
    learned from, on days with weather; without such days all forecasts are 0.
    A borough without an earlier trip has no rows.
    """
    checkpoint_root(trips.sparkSession)
    borough = F.coalesce("start_borough", F.lit(OUTSIDE)).alias("borough")
    counts = trips.groupBy(borough, F.col("starttime").cast("date").alias("day")).agg(F.count("*").alias("trips")).checkpoint()
    days = weather.groupBy(F.col("observation_date").alias("day")).agg(*[F.avg(name).alias(name) for name in MEASURES])
    effects = _effects(F.col("day"))
    days = days.select("day", F.array(*effects).alias("x")).checkpoint()

    before = F.col("day") < F.lit(cutoff)
    learned = counts.where(before).join(days, "day", "left_semi")
    city = days.where(before).join(learned.groupBy("day").agg(F.sum("trips").alias("trips")), "day", "left").fillna(0, ["trips"])
    weights = _fit(city, len(effects)).tolist()
    total = learned.agg(F.sum("trips")).first()[0] or 1
    shares = counts.where(before).select("borough").distinct().join(learned.groupBy("borough").agg((F.sum("trips") / total).alias("share")), "borough", "left")

    city_trips = sum((F.col("x")[k] * w for k, w in enumerate(weights)), F.lit(0.0))
    ahead = days.where(~before).select("day", F.greatest(city_trips, F.lit(0.0)).alias("city"))
    # The boroughs of the station dimension are few.
    every = shares.agg(F.collect_list(F.struct("borough", F.coalesce("share", F.lit(0.0)).alias("share"))).alias("every"))
    each = ahead.withColumn("every", every.scalar()).select("day", "city", F.inline("every"))
    return each.join(counts, ["borough", "day"], "left").select(
        "borough",
        F.col("day").alias("forecast_date"),
        F.coalesce("trips", F.lit(0)).cast("long").alias("num_trips"),
        (F.col("city") * F.col("share")).alias("predicted_trips"),
    )
