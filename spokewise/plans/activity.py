"""Recent activity of one user from an event log.

The user and time filters reach the parquet scan, so only that user's rows
in the window are read; the newest ``limit`` rows are then taken with a
bounded top-k (each task keeps at most ``limit`` rows, and the final merge
sees at most ``limit`` per task), never by sorting the whole log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVITY_COLUMNS = ["event_id", "ts", "user_id", "event_type"]


def recent_tagged_activity(
    events: DataFrame,
    user: int,
    tag: str,
    as_of: dt.datetime,
    minutes: int = 60,
    limit: int = 500,
) -> DataFrame:
    """The user's newest ``limit`` events in ``[as_of - minutes, as_of]``, then those tagged ``tag``.

    Newest means latest ``ts``, ties by higher ``event_id``. The tag filter
    comes after the limit, so fewer than ``limit`` rows may remain. Repeated
    event rows stay separate rows.
    """
    start = as_of - dt.timedelta(minutes=minutes)
    window = events.where(
        (F.col("user_id") == F.lit(user))
        & (F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("ts") <= F.lit(as_of).cast("timestamp_ntz"))
    ).select(*ACTIVITY_COLUMNS)
    newest = window.orderBy(F.desc("ts"), F.desc("event_id")).limit(limit)
    return newest.where(F.col("event_type") == F.lit(tag))


def latest_event(events: DataFrame):
    """The newest event with a time, user and type (a Row), or None for an empty log."""
    return (
        events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
        .select(*ACTIVITY_COLUMNS)
        .orderBy(F.desc("ts"), F.desc("event_id"))
        .first()
    )
