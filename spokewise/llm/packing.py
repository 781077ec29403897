"""Training batches of a fixed token budget from texts of similar length.

Texts in a batch are padded to the longest length of their bucket. The borders
of the buckets come from dynamic programming over the histogram of all lengths,
which finds the ones with the least padding. The histogram tells lengths apart
exactly up to ``EXACT`` tokens and to about one part in ``EXACT`` / 2 above, so it
has a few thousand rows at most, however many texts there are.

Inside a bucket, texts get consecutive places in a random but repeatable order,
and every run of as many as fit the budget is a batch. Places are counted in
parts of bounded size plus the number of texts in the parts before, so a bucket
that holds most of the corpus is never sorted in one task.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.bpe import RANK_FILE, read_vocabulary, text_lengths
from spokewise.operators.dimension import sized
from spokewise.workspace import checkpoint_root

EXACT = 128
PART_ROWS = 200_000


def length_class(length: Column) -> Column:
    """Lengths that the histogram keeps together: all below ``EXACT`` alone, others by their leading bits."""
    over = F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)) + F.lit(0.5))) - int(np.log2(EXACT)) + 1, F.lit(0))
    return over * EXACT + F.floor(length / F.pow(F.lit(2.0), over))


def bucket_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The longest length of each bucket, ascending, for the least total padding with at most ``buckets`` buckets.

    ``lengths`` ascend. The cost of a bucket is its longest length times its
    texts; what the texts hold themselves is the same for every choice.
    """
    before = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    least = np.concatenate([[0.0], np.full(len(lengths), np.inf)])
    choices = []
    for _ in range(min(buckets, len(lengths))):
        # Row: the last length of the bucket; column: the lengths before its first one.
        cost = least[None, :-1] + lengths[:, None] * (before[1:, None] - before[None, :-1])
        cost[np.triu_indices(len(lengths), 1)] = np.inf
        first = cost.argmin(1)
        choices.append(first)
        least = np.concatenate([[0.0], cost[np.arange(len(lengths)), first]])
    limits, end = [], len(lengths)
    for first in reversed(choices):
        if end:
            limits.append(int(lengths[end - 1]))
            end = int(first[end - 1])
    return limits[::-1]


def pack_batches(texts: DataFrame, budget: int = 65_536, buckets: int = 32, length: str = "n_tokens", doc_id: str = "doc_id") -> DataFrame:
    """``texts`` with ``padded_length``, ``batch`` and ``slot`` for every row.

    ``batch`` counts from 0 within its ``padded_length``, the longest length of
    the bucket, and ``slot`` within the batch. A batch times its padded length
    stays within ``budget`` tokens; a text longer than that is a batch of its
    own. A null length is 0. Columns of the three names are replaced.
    """
    checkpoint_root(texts.sparkSession)
    size = F.greatest(F.coalesce(F.col(f"`{length}`"), F.lit(0)), F.lit(0)).cast("long")
    rows = texts.drop("padded_length", "batch", "slot")
    histogram = rows.groupBy(length_class(size).alias("class")).agg(F.max(size).alias("longest"), F.count("*").alias("texts")).collect()
    bins = np.array(sorted((r.longest, r.texts) for r in histogram), np.int64).reshape(-1, 2)
    limits = bucket_limits(bins[:, 0], bins[:, 1], buckets) or [0]
    padded = F.element_at(F.filter(F.array(*map(F.lit, limits)), lambda x: x >= size), 1).cast("long")
    parts = 1 + int(bins[:, 1].sum()) // PART_ROWS
    order = F.xxhash64(F.col(f"`{doc_id}`"), size)
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    dealt = rows.select(own.alias("row"), padded.alias("padded_length"), order.alias("order"), F.pmod(order, F.lit(parts)).alias("part"))
    sizes = dealt.groupBy("padded_length", "part").agg(F.count("*").alias("texts"))
    before = Window.partitionBy("padded_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized(sizes.select("padded_length", "part", F.coalesce(F.sum("texts").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("padded_length", "part").orderBy("order", f"row.{doc_id}")
    placed = dealt.withColumn("place", F.row_number().over(within) - 1).join(starts, ["padded_length", "part"])
    place, fits = F.col("place") + F.col("start"), F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))))
    return placed.select(
        "row.*", "padded_length", F.floor(place / fits).cast("long").alias("batch"), F.pmod(place, fits).cast("int").alias("slot")
    )


def packed_documents(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """The batch of every document by its tokens under the vocabulary in ``folder`` (or in TOKENIZER_DIR)."""
    checkpoint_root(documents.sparkSession)
    vocabulary = read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return pack_batches(text_lengths(documents.select("doc_id", "text"), vocabulary).checkpoint())


def packed_documents_query(spark: SparkSession, root: str) -> DataFrame:
    return packed_documents(spark.read.parquet(f"{root}/documents.parquet"))
