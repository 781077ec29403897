"""Connected components of a link table, by alternating star contractions.

Every step links each node to the smallest node it can see, once through its
larger neighbours and once through its smaller ones, until nothing changes;
long chains shrink by half or more each time. A node with very many links costs
one pre-aggregated row per task and a join that Spark may split. The links are
stored in the checkpoint folder after every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.workspace import checkpoint_root


def _stars(links: DataFrame) -> DataFrame:
    """One contraction of links given as (high, low) with high > low."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
    smaller = larger.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return smaller.union(lowest).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of the link table's two columns.

    The columns hold whole numbers; links run both ways. Nulls and links of a
    node to itself are left out.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    before = _digest(stars)
    while before[0]:
        stars = _stars(stars).checkpoint()
        after = _digest(stars)
        if after == before:
            break
        before = after
    roots = stars.select("low").distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots.select("low", "low"))
