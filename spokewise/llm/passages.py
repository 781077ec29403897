"""Removal of word passages that repeat across documents, with difference-cover anchors.

A passage of ``window`` words is cut from a document when the same words also
start somewhere in a document with a smaller id. Hashing every window of a
corpus and gathering equal ones would shuffle as many rows as there are words.
Instead, short anchors are hashed only where the word's position modulo a
period lies in a difference cover. Two equal passages, wherever they stand in
their documents, then share at least one anchor at the same place inside both,
because every distance modulo the period is a difference of two cover
positions. Only windows that hold an anchor seen more than once are hashed in
full and compared.

Three passes over the same shuffled blocks of text do the work: ask which
anchors repeat, ask which document holds each remaining window first, cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.llm.words import (
    Windows,
    block_count,
    block_of,
    pack,
    shard_slices,
    text_bytes,
    unpack,
    word_hashes,
    word_spans,
)

# Perfect difference sets: every distance modulo the period is a difference of two members.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18), 57: (0, 1, 3, 13, 32, 36, 43, 52)}
NO_ID = np.iinfo(np.int64).max

ASKED = "step int, shard int, block int, keys binary, checks binary, ids binary"
ANSWERED = "step int, shard int, block int, bits binary"


def cover_for(window: int) -> int:
    """The largest period that leaves anchors of at least a third of the window."""
    fitting = [p for p in COVERS if window - p + 1 >= max(1, window // 3)]
    if not fitting:
        raise ValueError(f"passages of {window} words are too short; at least {min(COVERS) + 2} are needed")
    return max(fitting)


class Block:
    """The words of a block's documents, its anchors, and the windows that may repeat."""

    def __init__(self, table: pa.Table, window: int):
        self.window, self.period = window, cover_for(window)
        table = table.take(pc.sort_indices(table.select(["id", "text"]), [("id", "ascending"), ("text", "ascending")]))
        self.table = table
        self.ids = table["id"].combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False)
        self.data, self.texts = text_bytes(table["text"])
        self.starts, self.ends, self.firsts = word_spans(self.data, self.texts)
        self.words = word_hashes(self.data, self.starts, self.ends)
        self.counts = np.diff(self.firsts)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each anchor that lies inside one document of at least a window's length."""
        length = self.window - self.period + 1
        place = np.arange(len(self.words)) - np.repeat(self.firsts[:-1], self.counts)
        held = np.zeros(self.period, bool)
        held[list(COVERS[self.period])] = True
        total = np.repeat(self.counts, self.counts)
        at = np.flatnonzero(held[place % self.period] & (place + length <= total) & (total >= self.window))
        return at, Windows(self.words, 0x2545F4914F6CDD1D).at(at, length)

    def suspects(self, repeated: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Windows that hold a repeated anchor, sorted by hash: their starts, two hashes, and where each hash begins."""
        length = self.window - self.period + 1
        at = at[repeated]
        owner = np.searchsorted(self.firsts, at, "right") - 1
        low = np.maximum(at + length - self.window, self.firsts[owner])
        high = np.minimum(at, self.firsts[owner + 1] - self.window)
        size = len(self.words) + 1
        starts = np.flatnonzero(np.cumsum(np.bincount(low, minlength=size) - np.bincount(high + 1, minlength=size)) > 0)
        keys = Windows(self.words, 0x27BB2EE687B0B0FD).at(starts, self.window)
        checks = (Windows(self.words ^ np.uint64(0x5851F42D4C957F2D), 0x369DEA0F31A53F85).at(starts, self.window) >> np.uint64(32)).astype(np.uint32)
        order = np.lexsort((starts, checks, keys))
        starts, keys, checks = starts[order], keys[order], checks[order]
        return starts, keys, checks, groups(keys, checks)

    def owners(self, starts: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.firsts, starts, "right") - 1]


def groups(keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Where each run of equal pairs begins."""
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
    return np.flatnonzero(new)


def answers(table: pa.Table, step: int, blocks: int) -> np.ndarray:
    """The bits of all shards for one step, in the order of the keys that were asked."""
    rows = table.filter(pc.equal(table["step"], step)).sort_by("shard")
    parts = [np.frombuffer(x, np.uint8) for x in rows["bits"].to_pylist()]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)


def asked(step: int, block: int, shards: int, keys: np.ndarray, checks: np.ndarray | None = None, ids: np.ndarray | None = None) -> pa.Table:
    cuts = shard_slices(keys, shards)
    part = lambda values: [pack(values[a:b]) if values is not None else None for _, a, b in cuts]
    return pa.table(
        {
            "step": pa.array([step] * len(cuts), pa.int32()),
            "shard": pa.array([s for s, _, _ in cuts], pa.int32()),
            "block": pa.array([block] * len(cuts), pa.int32()),
            "keys": pa.array(part(keys), pa.binary()),
            "checks": pa.array(part(checks), pa.binary()),
            "ids": pa.array(part(ids), pa.binary()),
        }
    )


def replied(table: pa.Table, flags: np.ndarray, sizes: list[int]) -> pa.Table:
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    bits = [flags[a:b].astype(np.uint8).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
    return table.select(["step", "shard", "block"]).append_column("bits", pa.array(bits, pa.binary()))


def seen_elsewhere(table: pa.Table) -> pa.Table:
    """For each block's distinct anchors: whether another block has the anchor too."""
    parts = [unpack(x, np.uint64) for x in table["keys"].to_pylist()]
    _, where, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    return replied(table, counts[where] > 1, [len(x) for x in parts])


def held_earlier(table: pa.Table) -> pa.Table:
    """For each block's distinct windows: whether a document before the block's first holder has the window."""
    keys = [unpack(x, np.uint64) for x in table["keys"].to_pylist()]
    every = np.concatenate(keys)
    checks = np.concatenate([unpack(x, np.uint32) for x in table["checks"].to_pylist()])
    ids = np.concatenate([unpack(x, np.int64) for x in table["ids"].to_pylist()])
    order = np.lexsort((checks, every))
    begins = groups(every[order], checks[order])
    first = np.minimum.reduceat(ids[order], begins)
    flags = np.empty(len(every), bool)
    flags[order] = np.repeat(first, np.diff(np.append(begins, len(every)))) < ids[order]
    return replied(table, flags, [len(x) for x in keys])


def repeated_anchors(block: Block, answer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at, hashes = block.anchors()
    _, where, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return (answer | (counts > 1))[where], at


def remove_repeated_passages(documents: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with every word cut that stands in a passage of ``window`` words found in an earlier document.

    Windows are judged on the texts as given, not on what is left of them. All
    columns stay; ``n_words`` and ``n_removed`` are added and replace columns
    of these names. A text that loses nothing stays as it is, a null text
    stays null with no words; from others the repeated words and the white
    space behind them go. Copies within one document stay. A row without id
    counts as later than all others, rows with the same id as one document.
    """
    blocks = block_count(documents, text)
    shards = max(1, blocks // 2)
    rest = [c for c in documents.columns if c not in (doc_id, text, "n_words", "n_removed")]
    dealt = documents.select(
        block_of(F.col(f"`{doc_id}`"), blocks).alias("block"),
        F.col(f"`{doc_id}`").cast("long").alias("id"),
        F.col(f"`{text}`").alias("text"),
        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(rest)]).alias("rest"),
    )

    def ask_anchors(table: pa.Table) -> pa.Table:
        block = Block(table, window)
        return asked(0, table["block"][0].as_py(), shards, np.unique(block.anchors()[1]))

    def ask_windows(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(table, window)
        starts, keys, checks, begins = block.suspects(*repeated_anchors(block, answers(replies, 0, blocks)))
        ids = np.minimum.reduceat(block.owners(starts), begins) if len(begins) else np.zeros(0, np.int64)
        return asked(1, table["block"][0].as_py(), shards, keys[begins], checks[begins], ids)

    def cut(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(table, window)
        starts, keys, _, begins = block.suspects(*repeated_anchors(block, answers(replies, 0, blocks)))
        gone = np.zeros(len(block.words) + 1, np.int32)
        if len(begins):
            sizes = np.diff(np.append(begins, len(keys)))
            owners = block.owners(starts)
            earlier = np.repeat(answers(replies, 1, blocks), sizes) | (owners > np.repeat(np.minimum.reduceat(owners, begins), sizes))
            gone[starts[earlier]] += 1
            gone[starts[earlier] + window] -= 1
        gone = np.cumsum(gone[:-1]) > 0
        removed = np.add.reduceat(np.append(gone, False).astype(np.int64), block.firsts[:-1]) * (block.counts > 0)
        texts = block.table["text"].combine_chunks()
        if removed.any():
            # A removed word takes the white space up to the next word, or the end of its text, with it.
            upto = np.append(block.starts[1:], len(block.data))
            last = block.firsts[1:][block.counts > 0] - 1
            upto[last] = block.texts[1:][block.counts > 0]
            marks = np.zeros(len(block.data) + 1, np.int8)
            marks[block.starts[gone]] += 1
            marks[upto[gone]] -= 1
            kept = np.cumsum(marks[:-1], dtype=np.int8) == 0
            offsets = np.concatenate([[0], np.cumsum(kept)])[block.texts]
            left = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(block.data[kept]))
            texts = pc.if_else(texts.is_null(), pa.scalar(None, pa.large_string()), left).cast(pa.string())
        return pa.table(
            {
                "id": block.table["id"],
                "text": texts,
                "n_words": pa.array(block.counts.astype(np.int64)),
                "n_removed": pa.array(removed),
                "rest": block.table["rest"],
            }
        )

    by_block = dealt.groupBy("block")
    anchors = by_block.applyInArrow(ask_anchors, ASKED).groupBy("shard").applyInArrow(seen_elsewhere, ANSWERED)
    windows = by_block.cogroup(anchors.groupBy("block")).applyInArrow(ask_windows, ASKED).groupBy("shard").applyInArrow(held_earlier, ANSWERED)
    schema = T.StructType().add("id", "long").add("text", "string").add("n_words", "long").add("n_removed", "long")
    done = by_block.cogroup(anchors.union(windows).groupBy("block")).applyInArrow(cut, schema.add(dealt.schema["rest"]))
    columns = {doc_id: F.col("id"), text: F.col("text")} | {c: F.col(f"rest.c{k}") for k, c in enumerate(rest)}
    return done.select(
        *[columns[c].alias(c) for c in documents.columns if c in columns], "n_words", "n_removed"
    )


def repeated_passages_query(spark: SparkSession, root: str) -> DataFrame:
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document: its words, how many were cut as repeats of earlier documents, and a digest of the rest.

    The digest is the SHA-256 of the kept words joined by one space.
    """
    done = remove_repeated_passages(documents.select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
