"""Station, region and neighborhood feeds: whole JSON documents, flattened.

Each feed is one document (a row of ``feed, path, fetched_at, body``). The
array of objects inside is exploded into one tagged row per element. A feed
is a single bounded document, so its explode is one small task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Where each feed keeps its objects.
FEED_PATHS: Mapping[str, str] = {
    "station": "$.data.stations",
    "region": "$.data.regions",
    "neighborhood": "$.features",
}


def read_tagged(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read whole-file JSON documents from storage, one row per ``tag: path``."""
    frames = [
        spark.read.text(path, wholetext=True)
        .select(
            F.lit(tag).alias("feed"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
            F.col("value").alias("body"),
        )
        for tag, path in paths.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def flatten_feeds(feeds: DataFrame, paths: Mapping[str, str] = FEED_PATHS) -> DataFrame:
    """One ``(type, v variant)`` row per element of each feed's array.

    A feed without the array path gives no rows; equal elements stay
    separate (a union, not a set).
    """
    branches = []
    for tag, path in paths.items():
        doc = feeds.where(F.col("feed") == tag).select(F.try_parse_json("body").alias("d"))
        elems = F.try_variant_get(F.col("d"), path, "array<variant>")
        branches.append(doc.select(F.lit(tag).alias("type"), F.explode(elems).alias("v")))
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def spatial_rows(feeds: DataFrame, paths: Mapping[str, str] = FEED_PATHS) -> DataFrame:
    """The tagged spatial table with each element as JSON text."""
    return flatten_feeds(feeds, paths).select("type", F.to_json("v").alias("v"))
