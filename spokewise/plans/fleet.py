"""How many bikes are in use at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.running import max_before

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR


def time_of_day(at: str) -> Column:
    """Microseconds since midnight."""
    seconds = F.date_part(F.lit("SECOND"), at)
    return (F.hour(at) * 60 + F.minute(at)).cast("long") * (HOUR // 60) + (seconds * 1_000_000).cast("long")


def fleet_peaks(typed: DataFrame) -> DataFrame:
    """Per day with a bike in use: the most bikes in use at one moment, the first such moment, and the daily mean.

    A bike is in use from the start of a trip up to its end, once however many of
    its trips overlap; trips without bike or times, or that don't end after their
    start, don't count. Each trip adds the time that earlier ones of its bike
    leave free. Bikes are then counted hour by hour, so a busy day is split.
    """
    known = typed.where(F.col("bikeid").isNotNull() & (F.col("endtime") > F.col("starttime")))
    starts = known.groupBy("bikeid", "starttime").agg(F.max("endtime").alias("until"))
    used = max_before(starts, "bikeid", "starttime", "until", "busy").select(F.greatest("starttime", "busy").alias("since"), "until")
    first, last = F.col("since").cast("date"), F.col("until").cast("date")
    days = (
        used.where("since < until")
        .select("since", "until", F.explode(F.sequence(first, last)).alias("use_date"))
        .select(
            "use_date",
            F.when(first == F.col("use_date"), time_of_day("since")).otherwise(0).alias("begin"),
            F.when(last == F.col("use_date"), time_of_day("until")).otherwise(DAY).alias("end"),
        )
        .where("begin < end")
    )
    change = lambda at, by, time: F.struct(F.col(at).alias("at"), F.lit(by).alias("bikes"), time.alias("time"))
    changes = days.select("use_date", F.inline(F.array(change("begin", 1, F.col("end") - F.col("begin")), change("end", -1, F.lit(0).cast("long")))))
    moments = changes.groupBy("use_date", F.expr(f"at div {HOUR}").alias("hour"), "at").agg(F.sum("bikes").alias("bikes"), F.sum("time").alias("time"))
    hours = moments.groupBy("use_date", "hour").agg(F.sum("bikes").alias("bikes"))
    earlier = Window.partitionBy("use_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("use_date", "hour", F.coalesce(F.sum("bikes").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("use_date", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("own", F.sum("bikes").over(within)).join(before, ["use_date", "hour"])
    peak = F.max(F.struct((F.col("before") + F.col("own")).alias("bikes"), (-F.col("at")).alias("at")))
    return (
        counted.groupBy("use_date")
        .agg(peak.alias("peak"), (F.sum("time") / DAY).alias("mean_bikes"))
        .select(
            "use_date",
            F.col("peak.bikes").alias("peak_bikes"),
            (F.col("use_date").cast("timestamp_ntz") + F.make_dt_interval(secs=(-F.col("peak.at") / 1_000_000).cast("decimal(18,6)"))).alias("peak_at"),
            "mean_bikes",
        )
    )
