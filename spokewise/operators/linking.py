"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.workspace import run_folder


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the lowest id reachable, for every id in the link table's columns ``a`` and ``b``.

    In every turn each id takes the lowest group among its own and its
    neighbours', then the group that this group has taken, so long chains shrink
    quickly. The turns end when nothing changes. Every turn's table is written
    out, so the next one starts from files of known size.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "linked")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    groups = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("group_id")), "turn-0")
    for turn in itertools.count(1):
        near = both.join(groups.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("group_id").alias("near"))
        taken = groups.join(near, "id").select("id", "group_id", F.least("group_id", "near").alias("lower"))
        jumps = groups.select(F.col("id").alias("lower"), F.col("group_id").alias("lowest"))
        changed = (F.col("lowest") != F.col("group_id")).alias("changed")
        after = stored(taken.join(jumps, "lower").select("id", F.col("lowest").alias("group_id"), changed), f"turn-{turn}")
        groups = after.drop("changed")
        if after.where("changed").isEmpty():
            return groups
