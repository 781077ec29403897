"""Derive weight tables from observed rows.

``weight`` is 1000 times a value's share of its group and ``cum_weight`` the
running total in ascending value order. The running total is computed from
exact integer counts (1000 * running count / group count), so the last row
of each group is exactly 1000.

The rows are first aggregated to one per value. The running total is then
taken in two levels so that no window holds more than one value's share of
the domain: totals per first value column (and group) get their running
offsets, bounded by that column's domain (weeks, weekdays, hours, stations,
payment kinds), and each first-column value's rows are summed within it.
For routes no task sees more than the routes of one start station.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fit_weights(
    df: DataFrame,
    values: Sequence[str],
    by: Sequence[str] = (),
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per value (within each ``by`` group) with ``weight`` and ``cum_weight``.

    Rows with a NULL value or group column are left out. ``extra`` adds
    aggregates per value, such as a typical duration.
    """
    by, values = list(by), list(values)
    keys = by + values
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    aggs = [F.count(F.lit(1)).alias("_n")] + [c.alias(name) for name, c in (extra or {}).items()]
    counted = present.groupBy(*keys).agg(*aggs)

    head, rest = values[0], values[1:]
    earlier = Window.partitionBy(*by).orderBy(head).rowsBetween(Window.unboundedPreceding, -1)
    heads = (
        counted.groupBy(*by, head)
        .agg(F.sum("_n").alias("_head_n"))
        .withColumn("_before", F.coalesce(F.sum("_head_n").over(earlier), F.lit(0)))
        .withColumn("_total", F.sum("_head_n").over(Window.partitionBy(*by)))
        .drop("_head_n")
    )
    if rest:
        upto = Window.partitionBy(*by, head).orderBy(*rest).rowsBetween(Window.unboundedPreceding, 0)
        counted = counted.withColumn("_upto", F.sum("_n").over(upto))
    else:
        counted = counted.withColumn("_upto", F.col("_n"))
    joined = counted.join(heads, [*by, head])
    return joined.select(
        *keys,
        *list((extra or {}).keys()),
        (F.lit(1000.0) * F.col("_n") / F.col("_total")).alias("weight"),
        (F.lit(1000.0) * (F.col("_before") + F.col("_upto")) / F.col("_total")).alias("cum_weight"),
    )
