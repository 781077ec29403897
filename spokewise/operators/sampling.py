"""Seeded random samples of exactly n rows.

Every row gets a 62-bit hash of the seed and its key as its score; the n
smallest (score, key) pairs win. The same seed gives the same sample on any
partitioning.

For a small n the plan is Spark's top-k: each task keeps its own n best rows
and the final merge sees at most n per task. A large n would make that final
merge one task holding most of the table, so instead the score range is cut
into buckets: one aggregation counts rows per bucket (a table of at most
``buckets`` rows), every row in the buckets before the one holding the n-th
score is taken by a plain filter, and only that bucket's rows are narrowed
further, the same way, until few enough remain for a bounded top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_BITS = 62
# Largest n drawn with a plain top-k, and the candidate count at which bucket
# narrowing stops.
TOPK_MAX = 10_000
DEFAULT_BUCKETS = 1 << 16


def _score(seed: int, key: Sequence[str]) -> Column:
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key])
    return h.bitwiseAND(F.lit((1 << SCORE_BITS) - 1))


def _narrow(scored: DataFrame, lo: int, width: int, need: int, buckets: int) -> tuple[int, int, int]:
    """Within scores [lo, lo + width), the sub-range holding the ``need``-th smallest score.

    Returns (new lo, new width, rows still needed inside it); rows below the
    new lo are all in the sample.
    """
    step = max(1, -(-width // buckets))
    inside = scored.where((F.col("_score") >= lo) & (F.col("_score") < lo + width))
    counts = (
        inside.groupBy(F.expr(f"(_score - {int(lo)}) div {int(step)}").alias("_b"))
        .count()
        .orderBy("_b")
        .collect()
    )
    before = 0
    for row in counts:
        if before + row["count"] >= need:
            return lo + row["_b"] * step, step, need - before
        before += row["count"]
    return lo + width, 0, 0


def sample_rows(
    df: DataFrame,
    n: int,
    seed: int,
    key: Sequence[str],
    topk_max: int = TOPK_MAX,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exactly min(n, rows) rows drawn without replacement, each row equally likely.

    ``key`` must identify a row; for rows that repeat a key, add a position
    column first.
    """
    key, n = list(key), int(n)
    scored = df.withColumn("_score", _score(seed, key))
    order = ["_score", *key]
    if n <= topk_max:
        return scored.orderBy(*order).limit(n).drop("_score")
    lo, width, need = 0, 1 << SCORE_BITS, n
    taken = F.lit(False)
    while True:
        cut, width, need = _narrow(scored, lo, width, need, buckets)
        taken = taken | ((F.col("_score") >= lo) & (F.col("_score") < cut))
        lo = cut
        if width == 0 or need == 0:
            return scored.where(taken).drop("_score")
        rest = scored.where((F.col("_score") >= lo) & (F.col("_score") < lo + width))
        if width == 1 or rest.limit(topk_max + 1).count() <= topk_max:
            last = rest.orderBy(*order).limit(need)
            return scored.where(taken).unionByName(last).drop("_score")
