"""Delivered trip files: which are missing, unreadable or sent again under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.plans.trips import check_documents
from spokewise.workspace import checkpoint_root


def file_contents(lines: DataFrame) -> DataFrame:
    """Per file of ``lines``: its distinct lines, those that cannot be trips, its first arrival and a digest.

    Lines are checked and hashed where they are read, so their text crosses no
    shuffle. ``digest`` combines two 64-bit hashes of every line number with its
    text, in any order: equal files have equal digests, and others differ but
    for a chance of about one in 2^128.
    """
    hashes = [F.xxhash64(F.lit(seed), "line_no", "doc").alias(f"_hash{seed}") for seed in (1, 2)]
    checked = check_documents(lines.select("source_file", "line_no", "file_modified", "doc"))
    bad = F.col("status") == "quarantined"
    return (
        checked.select("source_file", "line_no", "file_modified", bad.alias("_bad"), *hashes)
        .groupBy("source_file", "line_no", "_bad", "_hash1", "_hash2")
        .agg(F.min("file_modified").alias("_modified"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("num_lines"),
            F.count_if("_bad").alias("num_bad_lines"),
            F.min("_modified").alias("arrived"),
            F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor("_hash1").alias("a"), F.bit_xor("_hash2").alias("b")).alias("digest"),
        )
    )


def audit_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file that is listed or has lines.

    ``copy_of`` names the original of a file that was sent again: of all files
    with the same text on the same lines, the one that arrived first, or the
    first by name if several did. It is NULL for originals.
    """
    checkpoint_root(lines.sparkSession)
    files = file_contents(lines).checkpoint()
    originals = files.groupBy("digest").agg(F.min(F.struct("arrived", "source_file")).alias("_first"))
    original = F.col("_first.source_file")
    traced = files.join(originals, "digest").select(
        F.col("source_file").alias("path"),
        "num_lines",
        "num_bad_lines",
        F.when(original != F.col("source_file"), original).alias("copy_of"),
    )
    listed = listing.select("path").distinct().withColumn("listed", F.lit(True))
    return listed.join(traced, "path", "full").select(
        "path",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("num_lines", F.lit(0)).cast("long").alias("num_lines"),
        F.coalesce("num_bad_lines", F.lit(0)).cast("long").alias("num_bad_lines"),
        "copy_of",
    )
