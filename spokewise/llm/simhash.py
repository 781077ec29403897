"""Near-duplicate documents by SimHash: fingerprints of word shingles that differ in few bits.

Fingerprints are cut into blocks. Two of them that differ in at most
``distance`` bits agree on all but that many blocks, so every close pair shares
a key made of the remaining blocks. More blocks make longer keys and fewer
chance meetings, at the price of more keys; the number follows from how many
different fingerprints there are and never changes which pairs are found.

Copies have the same fingerprint and enter the search once. Fingerprints that
meet under a key are compared by Hamming distance and joined by one link each,
not by all their pairs. A key shared by very many fingerprints is cut into
parts, and every two parts meet in a task of their own.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.components import connected_components
from spokewise.llm.words import lower_ascii, text_bytes, word_spans
from spokewise.operators.dimension import sized
from spokewise.workspace import checkpoint_root

TEXTS = 500  # texts that are fingerprinted together
SLICE = 1 << 16  # shingles whose bits are counted at a time
PART = 10_000  # fingerprints under one key that are compared in one go
GROUP_ROWS = 500_000  # keys that a task takes at a time


def fingerprints_of(texts: pa.ChunkedArray, shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of each text: the bits set in over half of its shingles' XXH64 values."""
    data, texts_at = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, firsts = word_spans(data, texts_at)
    # Words lie in a row with one space behind each.
    sizes = ends - starts + 1
    begins = np.cumsum(sizes) - sizes
    row = np.full(int(sizes.sum()), 32, np.uint8)
    inside = np.ones(len(row), bool)
    inside[begins + sizes - 1] = False
    word_bytes = np.zeros(len(data) + 1, np.int8)
    word_bytes[starts] += 1
    word_bytes[ends] -= 1
    row[inside] = data[np.cumsum(word_bytes[:-1], dtype=np.int8) > 0]
    counts = np.diff(firsts)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + firsts[owner]
    last = np.minimum(first + shingle, firsts[owner + 1]) - 1
    lines, digest = row.tobytes(), xxhash.xxh64_intdigest
    set_bits = np.zeros((len(counts), 64), np.int64)
    for k in range(0, len(owner), SLICE):
        cut = slice(k, k + SLICE)
        spans = zip(begins[first[cut]].tolist(), (begins[last[cut]] + sizes[last[cut]] - 1).tolist(), strict=True)
        hashes = np.array([digest(lines[a:b], 42) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        here, at = np.unique(owner[cut], return_index=True)
        set_bits[here] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
    majority = 2 * set_bits > shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).reshape(-1)


def fingerprints(documents: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the fingerprint of each whole text as a signed 64-bit number; 0 for texts without words."""
    source = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def run(batches):
        for batch in batches:
            for k in range(0, len(batch), TEXTS):
                part = batch.slice(k, TEXTS)
                prints = fingerprints_of(part["text"], shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints)], ["doc_id", "fingerprint"])

    return source.mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(count: int, distance: int) -> list[int]:
    """One mask per key: the bits of all blocks but ``distance`` of them."""
    blocks = max(distance + 1, 4)
    while blocks < 12 and 2 ** (64 * (blocks - distance) / blocks) < 16 * count:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    kept = list(combinations(bits, blocks - distance))
    assert len(kept) == comb(blocks, distance)
    return [sum(x) for x in kept]


def linked(prints: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links from one fingerprint of each connected set to the set's others."""
    near, roots = [], []
    left = prints
    while len(left) > 1:
        root, left = left[0], left[1:]
        edge = np.array([root])
        while len(edge) and len(left):
            found = np.zeros(len(left), bool)
            for k in range(0, len(edge), 64):
                open_ = np.flatnonzero(~found)
                found[open_] = (np.bitwise_count(left[open_, None] ^ edge[None, k : k + 64]) <= distance).any(1)
            edge, left = left[found], left[~found]
            near.append(edge)
            roots.append(np.full(len(edge), root))
    return near, roots


def close_links(prints: DataFrame, distance: int, part: int = PART) -> DataFrame:
    """Links between distinct fingerprints that connect all those within ``distance`` bits of each other."""
    count = prints.count()
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed(m)))) for k, m in enumerate(block_masks(count, distance))])
    keyed = prints.select(F.explode(keys).alias("key"), "fingerprint")
    full = sized(keyed.groupBy("key").count().where(F.col("count") > part).select("key", F.ceil(F.col("count") / part).alias("parts")))
    own = F.pmod(F.hash("fingerprint"), F.col("parts"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda x: F.xxhash64("key", F.least(x, own), F.greatest(x, own)))
    met = keyed.join(full, "key", "left").select(F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(cells)).alias("key"), "fingerprint")
    groups = 1 + count * len(block_masks(count, distance)) // GROUP_ROWS

    def compare(table: pa.Table) -> pa.Table:
        keys, prints = table["key"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((prints, keys))
        keys, prints = keys[order], prints[order]
        cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        near, roots = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for k in np.flatnonzero(np.diff(cuts) > 1):
            found = linked(prints[cuts[k] : cuts[k + 1]], distance)
            near += found[0]
            roots += found[1]
        return pa.table({"a": np.concatenate(near).view(np.int64), "b": np.concatenate(roots).view(np.int64)})

    return met.groupBy(F.pmod(F.col("key"), F.lit(groups)).alias("group")).applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``documents``.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest id that links reach,
    the document's own included. Texts without words, null ones too, have
    fingerprint zero and link like any other. Ids are whole numbers; a row
    without id takes part in links, and its component is null if it only
    meets rows without id.
    """
    checkpoint_root(documents.sparkSession)
    printed = fingerprints(documents, shingle, doc_id, text).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    members = connected_components(close_links(distinct.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    owners = placed.join(smallest, "component").select("fingerprint", "component_id")
    return printed.join(owners, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
