"""Which bikes to move between stations at night so that the day starts with half full stations.

Every night is planned by itself, in a task of its own. Bikes first go the
shortest ways that are free. Then moves are improved: two of them swap
destinations, or one gets another end that has bikes or room left, as long as
that shortens the ways.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.plans.alternatives import metres

NIGHT_ENDS = 3  # o'clock
WORTH = 0.5  # metres by which a change has to shorten the ways


def night_states(status: DataFrame) -> DataFrame:
    """What each open station last reported on each date before the night's end: bikes above half full, or below if negative."""
    night = status.where(F.hour("reported_at") < NIGHT_ENDS).groupBy(F.col("reported_at").cast("date").alias("plan_date"), "station_id")
    fields = ["is_renting", "num_bikes_available", "num_docks_available"]
    last = night.agg(F.max_by(F.struct(*fields), "reported_at").alias("s")).where("s.is_renting")
    bikes, docks = F.col("s.num_bikes_available"), F.col("s.num_docks_available")
    return last.select("plan_date", "station_id", (bikes - F.floor((bikes + docks) / 2)).alias("surplus")).where("surplus != 0")


def _fill(away: np.ndarray, give: np.ndarray, take: np.ndarray) -> list[list[int]]:
    """Moves [from, to, bikes] along the shortest ways first; changes what is left to give and take."""
    moves = []
    for at in np.argsort(away, axis=None, kind="stable").tolist():
        a, b = divmod(at, away.shape[1])
        bikes = min(give[a], take[b])
        if bikes > 0:
            moves.append([a, b, int(bikes)])
            give[a] -= bikes
            take[b] -= bikes
            if not give.any() or not take.any():
                break
    return moves


def _replace_ends(away: np.ndarray, moves: dict, spare: np.ndarray, end: int) -> bool:
    """Let stations with something left take over one end of moves that they shorten."""
    changed = False
    for move in list(moves):
        own = away[:, move[1]] if end == 0 else away[move[0]]
        better = np.where(spare > 0, own, np.inf)
        best = int(better.argmin()) if len(better) else 0
        if len(better) and better[best] < own[move[end]] - WORTH:
            bikes = min(int(spare[best]), moves[move])
            new = (best, move[1]) if end == 0 else (move[0], best)
            spare[best] -= bikes
            spare[move[end]] += bikes
            _shift(moves, move, -bikes)
            _shift(moves, new, bikes)
            changed = True
    return changed


def _shift(moves: dict, move: tuple[int, int], bikes: int) -> None:
    moves[move] = moves.get(move, 0) + bikes
    if not moves[move]:
        del moves[move]


def _swap_destinations(away: np.ndarray, moves: dict) -> bool:
    """Swap the destinations of pairs of moves; each move takes part in one swap at most."""
    every = list(moves)
    a, b = np.array(every).T
    own, used, changed = away[a, b], set(), False
    place = {move: n for n, move in enumerate(every)}
    for k in range(len(every)):
        if k in used:
            continue
        saved = own[k] + own - away[a[k], b] - away[a, b[k]]
        if saved.max() <= WORTH:
            continue
        for other in np.argsort(-saved)[: len(used) + 1].tolist():
            if saved[other] <= WORTH:
                break
            if other not in used:
                bikes = min(moves[every[k]], moves[every[other]])
                for move, sign in ((every[k], -1), (every[other], -1), ((int(a[k]), int(b[other])), 1), ((int(a[other]), int(b[k])), 1)):
                    _shift(moves, move, sign * bikes)
                used |= {k, other}
                # Moves that grew by this swap wait for the next turn.
                used |= {place[m] for m in ((a[k], b[other]), (a[other], b[k])) if m in place}
                changed = True
                break
    return changed


def plan_moves(away: np.ndarray, give: np.ndarray, take: np.ndarray) -> dict[tuple[int, int], int]:
    """Bikes to move between givers and takers, given the distances between them.

    As many bikes move as can. Every change shortens the ways, so the turns end.
    """
    give, take = give.copy(), take.copy()
    moves = {(a, b): bikes for a, b, bikes in _fill(away, give, take)}
    while moves and (_replace_ends(away, moves, give, 0) | _replace_ends(away, moves, take, 1) | _swap_destinations(away, moves)):
        pass
    return moves


def _plan_night(night: pd.DataFrame) -> pd.DataFrame:
    """The moves of one night; a station has a row for each of its positions."""
    night = night.sort_values(["station_id", "lat", "lon"], ignore_index=True)
    sides = [night[night["surplus"] > 0], night[night["surplus"] < 0]]
    ids, firsts = zip(*(np.unique(x["station_id"].to_numpy(), return_index=True) for x in sides), strict=True)
    rows = []
    if len(ids[0]) and len(ids[1]):
        lats, lons = (sides[1][x].to_numpy() for x in ("lat", "lon"))
        away = np.stack([metres(lat, lon, lats, lons) for lat, lon in zip(sides[0]["lat"], sides[0]["lon"], strict=True)])
        away = np.minimum.reduceat(np.minimum.reduceat(away, firsts[0], 0), firsts[1], 1)
        give, take = (np.abs(x["surplus"].to_numpy()[first]) for x, first in zip(sides, firsts, strict=True))
        rows = [(night["plan_date"][0], ids[0][a], ids[1][b], n, away[a, b]) for (a, b), n in plan_moves(away, give, take).items()]
    return pd.DataFrame(rows, columns=["plan_date", "from_station_id", "to_station_id", "bikes", "distance_m"])


def rebalancing_plan(status: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per night and pair of stations between which bikes move.

    Stations that are closed, without a snapshot that night, or without known
    counts or position are left out. ``positions`` has ``station_id``,
    ``station_lat`` and ``station_lon``; of several positions the nearest ones count.
    """
    places = positions.select("station_id", F.col("station_lat").alias("lat"), F.col("station_lon").alias("lon")).dropna().distinct()
    # A night is little data but long work: dealt by number, nights are not put together again into a few tasks.
    tasks = max(1, int(status.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    nights = night_states(status).join(places, "station_id").repartition(tasks, "plan_date").groupBy("plan_date")
    return nights.applyInPandas(_plan_night, "plan_date date, from_station_id long, to_station_id long, bikes long, distance_m double")
