"""Running maxima over long histories, without sorting one key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(frame: DataFrame, key: str, at: str, value: str, out: str) -> DataFrame:
    """``frame`` with ``out``: the greatest ``value`` of the key's rows with an earlier time ``at``; NULL if there is none.

    Every key has one row per time. Rows are compared within their day, and days
    by their greatest values, so a key that holds much of the table is split by
    day. NULL is below every other value.
    """
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    dated = frame.withColumn("_day", F.col(at).cast("date"))
    days = dated.groupBy(key, "_day").agg(F.max(value).alias("_most"))
    past = days.select(key, "_day", F.max("_most").over(earlier(key).orderBy("_day")).alias("_past"))
    own = dated.withColumn("_own", F.max(value).over(earlier(key, "_day").orderBy(at)))
    return own.join(past, [key, "_day"]).withColumn(out, F.greatest("_own", "_past")).drop("_day", "_own", "_past")
