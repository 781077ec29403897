"""The stage: trip files landed under a root, as a listing and as lines.

A stage is seen two ways. The *listing* has one row per object
(``path, size_bytes, last_modified``); the *lines* have one row per line read
from a trip file (``source_file, line_no, file_modified, doc``). Both can be
read from real folders, or taken from tables that already hold them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_KEY = ["source_file", "line_no"]


def list_files(listing: DataFrame, prefix: str = "trips/json/") -> DataFrame:
    """Objects whose path starts with ``prefix`` (case-sensitive, untrimmed)."""
    return listing.where(F.col("path").startswith(prefix)).select(
        "path", "size_bytes", F.col("last_modified").cast("timestamp_ntz").alias("last_modified")
    )


def list_stage(spark: SparkSession, root: str) -> DataFrame:
    """List the files under a real folder with their sizes and times.

    Only file metadata is read; the contents are never loaded.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
        )
    )


def file_stats(listing: DataFrame) -> DataFrame:
    """Total GiB and mean MiB (each rounded down to 1 decimal) and the file count."""
    return listing.agg(
        F.floor(F.sum("size_bytes") / (1024**3), F.lit(1)).cast("double").alias(
            "total_compressed_storage_gb"
        ),
        F.floor(F.avg("size_bytes") / (1024**2), F.lit(1)).cast("double").alias("avg_file_size_mb"),
        F.count(F.lit(1)).alias("num_files"),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no).

    Rows that share a line are exact copies, so removing repeated rows leaves
    one per line. Grouping on every column (rather than keeping the first of
    each line) runs as a hash aggregate with a map-side partial step, so a
    line repeated many times collapses before the shuffle.
    """
    return lines.distinct()


def peek(lines: DataFrame, prefix: str) -> DataFrame:
    """Query the lines of one folder in place: text unchanged, nothing written."""
    return distinct_lines(
        lines.where(F.col("source_file").startswith(prefix)).select("source_file", "line_no", "doc")
    )


def _path_part(uri: str) -> str:
    return re.sub(_SCHEME, "", uri)


_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def read_stage_lines(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Read the text files under a real folder as numbered lines.

    Each file is read whole (exported files are capped near 5 MB), split on
    newlines and numbered from 1, so every line keeps its file and position.
    A trailing newline does not make an extra empty line. ``source_file`` is
    the path relative to ``base`` (default: ``root``).
    """
    prefix = _path_part((base or root).rstrip("/") + "/")
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root, wholetext=True)
        .select(
            F.regexp_replace(F.col("_metadata.file_path"), _SCHEME, "").alias("path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
            F.regexp_replace(F.col("value"), r"\n$", "").alias("value"),
        )
    )
    rel = F.when(
        F.col("path").startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})")
    ).otherwise(F.col("path"))
    return raw.select(
        rel.alias("source_file"),
        "file_modified",
        F.posexplode(F.split("value", "\n")).alias("pos", "doc"),
    ).select("source_file", (F.col("pos") + 1).cast("long").alias("line_no"), "file_modified", "doc")
