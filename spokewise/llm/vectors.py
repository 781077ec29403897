"""Which vectors take part in searches, and Arrow lists of numbers as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(frame: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there, finite and not all zero."""
    own = F.col(f"`{vector}`")
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return frame.where(own.isNotNull() & F.forall(own, finite) & F.exists(own, lambda x: x != 0))


def vector_lengths(frame: DataFrame, vector: str) -> list[int]:
    """The different lengths of a table's vectors, as vectors of different models don't compare; 0 for an empty table."""
    return sorted(r[0] for r in frame.select(F.size(f"`{vector}`")).distinct().collect()) or [0]


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row of doubles for each list; all lists are of one length and hold no nulls."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(whole.flatten(), np.float64).reshape(len(whole), -1) if len(whole) else np.zeros((0, 1))


def lists(values: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))
