"""Turns a table of documents into packed training batches.

Poor texts go, then all but one of each group of near-duplicates, then passages
that repeat across the rest; what is left is packed by length. Every stage
takes the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.packing import packed_documents
from spokewise.llm.passages import remove_repeated_passages
from spokewise.llm.quality import score_quality
from spokewise.llm.simhash import near_duplicates
from spokewise.workspace import run_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rejected = score_quality(docs, spark.read.parquet(f"{root}/labels.parquet")).where("predicted = 0")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose fingerprints are linked."""
    others = near_duplicates(docs).where("component_id < doc_id")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; the documents stay, with their length brought up to date."""
    left = remove_repeated_passages(docs)
    changed = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The batch of each document."""
    return packed_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table in ``root``; each stage's result is stored before the next one reads it."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
