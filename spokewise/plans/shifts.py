"""Dates on which a station's daily trips moved to a lastingly different level.

Spark counts the trips of every station and day. A station's series is then no
longer than the calendar, however busy the station is, and is cut in one task:
for every day, the cheapest way to cut all days before it follows from those of
earlier days, so the cuts have the lowest total cost of all.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TABLED = 1_000_000  # trips of a station up to which the logarithms are kept in a table


def best_cuts(counts: np.ndarray, min_days: int, penalty: float) -> list[int]:
    """Where levels of at least ``min_days`` begin, but for the first one, at the lowest total cost.

    A level of n days and S trips costs ``2 * S * ln(n / S)``, so it is cheap if one mean explains its days.
    """
    size = len(counts)
    if size < 2 * min_days:
        return []
    sums = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    longer = 2 * np.log(np.arange(size, 0, -1))  # from many days to few
    own = lambda trips: 2 * trips * np.log(np.maximum(trips, 1))
    if sums[-1] < TABLED:
        own = own(np.arange(sums[-1] + 1)).__getitem__
    cost, last = np.full(size + 1, np.inf), np.zeros(size + 1, np.int64)
    cost[0] = -penalty  # the first level needs no cut
    for end in range(min_days, size + 1):
        trips = sums[end] - sums[: end - min_days + 1]
        total = trips * longer[size - end : size - min_days + 1] - own(trips) + cost[: end - min_days + 1]
        last[end] = total.argmin()
        cost[end] = total[last[end]] + penalty
    cuts, at = [], size
    while last[at]:
        at = int(last[at])
        cuts.append(at)
    return cuts[::-1]


def demand_shifts(typed: DataFrame, min_days: int = 28, penalty: float = 25.0) -> DataFrame:
    """One row per station and shift, with the trips a day in the level that ends there and in the one that begins.

    A series runs from the first to the last day with a trip anywhere. The levels
    are those of ``best_cuts``, where every cut costs ``penalty``.
    """
    known = typed.where(F.col("starttime").isNotNull() & F.col("start_station_id").isNotNull())
    counts = known.groupBy("start_station_id", F.col("starttime").cast("date").alias("day")).agg(F.count("*").alias("trips"))
    ends = known.agg(F.min(F.col("starttime").cast("date")), F.max(F.col("starttime").cast("date"))).first()

    def shifts(station: pd.DataFrame) -> pd.DataFrame:
        days = np.array(station["day"], "datetime64[D]") - np.datetime64(ends[0])
        series = np.zeros((ends[1] - ends[0]).days + 1, np.int64)
        series[days.astype(int)] = station["trips"]
        cuts = best_cuts(series, min_days, penalty)
        means = [float(part.mean()) for part in np.split(series, cuts)]
        rows = [(station["start_station_id"][0], ends[0] + dt.timedelta(days=cut), a, b) for cut, a, b in zip(cuts, means, means[1:], strict=False)]
        return pd.DataFrame(rows, columns=["station_id", "shift_date", "mean_before", "mean_after"])

    schema = "station_id long, shift_date date, mean_before double, mean_after double"
    # The counts are small but take long to cut: a fixed number of parts keeps them from being merged into few tasks.
    tasks = max(int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions")), typed.sparkSession.sparkContext.defaultParallelism)
    return counts.repartition(tasks, "start_station_id").groupBy("start_station_id").applyInPandas(shifts, schema)
