"""Keep a table of station outages current while status snapshots arrive, late ones included.

A micro-batch finds anew all outages from the day of its earliest snapshot on.
What came before that day matters only through the outages that lasted into it,
and those are in the table already, so ordinary batches read a day or two of
snapshots whatever the length of the history.

The table is only ever added to. Every batch writes its snapshots, its outages
and its first day into folders of its own, in overwrite mode, so that a batch
repeated after a failure replaces itself. Of an outage found by several batches
the last one counts, and a batch voids all earlier rows that begin on its days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.plans.outages import lasting_at, outage_flags, outages, state_changes

STATUS_SCHEMA = (
    "station_id bigint, reported_at timestamp_ntz, received_at timestamp_ntz, num_bikes_available bigint,"
    " num_docks_available bigint, is_renting boolean"
)
FLAGS_SCHEMA = "station_id bigint, reported_at timestamp_ntz, no_bikes boolean, no_docks boolean, batch_id bigint, day date"
OUTAGES_SCHEMA = "station_id bigint, kind string, started_at timestamp_ntz, ended_at timestamp_ntz, batch_id bigint"


def _current(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """The outages as the batches (those before number ``before``) leave them."""
    found = spark.read.schema(OUTAGES_SCHEMA).parquet(f"{store}/outages")
    days = spark.read.schema("first_day date, batch_id bigint").parquet(f"{store}/days")
    if before is not None:
        found, days = found.where(F.col("batch_id") < before), days.where(F.col("batch_id") < before)
    # One row per batch: the earliest day that any later batch found anew.
    later = Window.orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
    voided = F.broadcast(days.select("batch_id", F.min("first_day").over(later).alias("_voided")))
    valid = found.join(voided, "batch_id").where(F.col("_voided").isNull() | (F.col("started_at") < F.col("_voided")))
    return valid.groupBy("station_id", "kind", "started_at").agg(F.max_by("ended_at", "batch_id").alias("ended_at"))


def outage_batch_writer(store: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that brings the outage table up to date with a batch of snapshots."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = outage_flags(batch).withColumn("day", F.col("reported_at").cast("date"))
        new.write.mode("overwrite").partitionBy("day").parquet(f"{store}/snapshots/batch_id={batch_id}")
        seen = spark.read.schema(FLAGS_SCHEMA).parquet(f"{store}/snapshots")
        first_day = seen.where(F.col("batch_id") == batch_id).agg(F.min("day")).first()[0]
        recent = seen.where((F.col("day") >= F.lit(first_day)) & (F.col("batch_id") <= batch_id))
        changes = state_changes(recent.groupBy("station_id", "reported_at").agg(F.max("no_bikes").alias("no_bikes"), F.max("no_docks").alias("no_docks")))
        if batch_id > 0:
            lasting = lasting_at(_current(spark, store, before=batch_id), F.lit(first_day).cast("timestamp_ntz"))
            changes = changes.union(lasting.select("station_id", "kind", F.col("started_at").alias("at"), F.lit(True).alias("out")))
        outages(changes).write.mode("overwrite").parquet(f"{store}/outages/batch_id={batch_id}")
        spark.createDataFrame([(first_day,)], "first_day date").write.mode("overwrite").parquet(f"{store}/days/batch_id={batch_id}")

    return write


def outage_stream(
    spark: SparkSession, landing: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start keeping the outage table in ``store`` current with the snapshot files that land, oldest first."""
    reader = spark.readStream.schema(STATUS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = reader.parquet(landing).writeStream.foreachBatch(outage_batch_writer(store)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def streamed_outages(spark: SparkSession, store: str) -> DataFrame:
    """The outage table written by ``outage_stream``."""
    return _current(spark, store)
