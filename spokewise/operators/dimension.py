"""Joins of a large fact table to a small dimension, broadcast only behind a size check.

A dimension is first computed once into the session's checkpoint folder, which
also cuts its lineage; it is broadcast when counting that copy (stopping at
``max_rows + 1``) proves it holds at most ``max_rows`` rows. Otherwise the join
is left to Spark's shuffle strategies, with adaptive execution handling skew.
The fact side is never shuffled on a broadcast, so a hot key (one station
holding a tenth of all trips) costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.workspace import checkpoint_root

# Rows up to which a dimension is broadcast. A station or weather-day row is
# a few hundred bytes, so this bounds a broadcast to a few hundred megabytes.
DEFAULT_MAX_ROWS = 500_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized(dim: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, store: bool = True) -> DataFrame:
    """``dim`` with a broadcast hint when its row count is proven small.

    With ``store`` the dimension is computed once into the checkpoint folder
    first; without the stored copy the size check and the join would each
    compute it from its sources again. Pass ``store=False`` for a dimension
    that is cheap to recompute, such as a small table read as it is.
    """
    if store:
        checkpoint_root(dim.sparkSession)
        dim = dim.checkpoint(eager=True)
    return F.broadcast(dim) if row_count_at_most(dim, max_rows) else dim


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Column | str | list[str],
    how: str = "left",
    max_rows: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Join a dimension to a fact table, broadcasting the dimension when proven small."""
    return fact.join(sized(dim, max_rows), on, how)
