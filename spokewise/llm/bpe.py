"""Byte-level BPE with a public vocabulary: texts to token ids and back.

A text is split into pre-tokens, each encoded by itself. Most pre-tokens of a
corpus are whole tokens of the vocabulary; a minimal perfect hash finds those
for thousands of pre-tokens at once. The others are merged from single bytes:
a heap holds the ranks of neighbouring parts, which are linked to each other,
so the next merge is always at hand and a pre-token of n bytes takes
n log n steps.

The driver reads the vocabulary file and builds the hash; tasks receive both as
one broadcast value of about two megabytes.
"""

from __future__ import annotations

import base64
import os
import re
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.llm.words import mixed, word_hashes

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same splits for texts of ASCII characters and Latin letters alone, by the faster standard library.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
LATIN_TEXT = re.compile(rf"[\x00-\x7f{LATIN}]*")
LATIN_PATTERN = re.compile(
    rf" ?[{LATIN}]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^ \t-\r{LATIN}0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
)
RANK_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED = 700_000  # encoded pre-tokens in each of a task's two generations
SLICE = 256  # texts that are encoded together
NEVER = 1 << 62


def hashes_of(pieces: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(x) for x in pieces], dtype=np.int64)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    return word_hashes(data, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)


class PerfectHash:
    """Gives each of its keys a slot of its own among as many slots as keys.

    Keys fall into small buckets. From the largest bucket down, each takes the
    first shift that sends its keys to free slots; buckets of one key are
    given the slots that remain.
    """

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self.buckets = max(1, self.size // 4)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=self.buckets)
        begins = np.cumsum(counts) - counts
        self.shifts = np.zeros(self.buckets, np.int64)
        free = np.ones(self.size, bool)
        for b in np.argsort(-counts, kind="stable"):
            keys = hashes[order[begins[b] : begins[b] + counts[b]]]
            if len(keys) < 2:
                break
            first = 1
            while not self.shifts[b]:
                slots = self._slots(keys[None], np.arange(first, first + 64)[:, None])
                fits = free[slots].all(1)
                for k in np.flatnonzero(fits):
                    if len(set(slots[k].tolist())) == len(keys):
                        self.shifts[b], free[slots[k]] = first + k, False
                        break
                first += 64
        self.shifts[counts == 1] = -1 - np.flatnonzero(free)[: (counts == 1).sum()]

    def _slots(self, hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return (mixed(hashes + shifts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        shifts = self.shifts[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        return np.where(shifts < 0, -1 - shifts, self._slots(hashes, shifts))


class Vocabulary:
    """Token bytes by rank, found by a perfect hash or merged from bytes."""

    def __init__(self, tokens: dict[bytes, int], pattern: str = PATTERN):
        self.tokens, self.pattern = tokens, pattern
        names = list(tokens)
        self.hash = PerfectHash(hashes_of(names))
        slots = self.hash.slots(hashes_of(names)).tolist()
        self.held = [name for _, name in sorted(zip(slots, names, strict=True))]
        self.pairs = [tokens.get(bytes([a, b]), NEVER) for a in range(256) for b in range(256)]
        self.known: dict[str, tuple[int, ...]] = {}
        self.older = self.known

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "older": {}}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """The ids of a pre-token: the neighbours of lowest rank merge first, the leftmost on ties."""
        rank_of, size = self.tokens.get, len(piece)
        ends = list(range(1, size + 1))  # of the part that starts at each place
        before = list(range(-1, size - 1))
        pairs = self.pairs
        ranks = [pairs[a << 8 | b] for a, b in zip(piece, piece[1:], strict=False)]
        ranks.append(NEVER)  # of a part joined with the next one
        heap = [rank * size + k for k, rank in enumerate(ranks) if rank != NEVER]
        heapify(heap)
        while heap:
            rank, k = divmod(heappop(heap), size)
            if ranks[k] != rank:
                continue
            middle = ends[k]
            end = ends[k] = ends[middle]
            ranks[middle] = -1
            if end < size:
                before[end] = k
                ranks[k] = rank = rank_of(piece[k : ends[end]], NEVER)
                if rank != NEVER:
                    heappush(heap, rank * size + k)
            else:
                ranks[k] = NEVER
            if k:
                left = before[k]
                ranks[left] = rank = rank_of(piece[left:end], NEVER)
                if rank != NEVER:
                    heappush(heap, rank * size + left)
        out, k = [], 0
        while k < size:
            out.append(self.tokens[piece[k : ends[k]]])
            k = ends[k]
        return tuple(out)

    def learn(self, pieces: set[str]) -> None:
        """Encode pre-tokens that are not remembered yet; those unused for long are forgotten."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        # Looked up one by one: a set operation with a dictionary's keys would walk through all that is remembered.
        missing = [x for x in pieces if x not in self.known]
        self.known.update((x, self.older[x]) for x in missing if x in self.older)
        new = [x for x in missing if x not in self.known]
        if new:
            raw = [x.encode() for x in new]
            for piece, own, slot in zip(new, raw, self.hash.slots(hashes_of(raw)).tolist(), strict=True):
                self.known[piece] = (self.tokens[own],) if self.held[slot] == own else self.merge(own)

    def split(self, texts: list[str | None]) -> list[list[str]]:
        """The pre-tokens of each text, all of them encoded in ``known``."""
        any_text = regex.compile(self.pattern).findall
        latin = LATIN_PATTERN.findall if self.pattern == PATTERN else any_text
        pieces = [(latin if LATIN_TEXT.fullmatch(x) else any_text)(x) if x else [] for x in texts]
        self.learn(set().union(*pieces))
        return pieces

    def count(self, texts: list[str | None]) -> list[int]:
        return [sum(map(len, map(self.known.__getitem__, x))) for x in self.split(texts)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        pieces = self.split(texts)
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, x)), np.int32) for x in pieces]


def read_vocabulary(path: str, pattern: str = PATTERN) -> Vocabulary:
    """A rank file: on each line a token's bytes in base 64 and its rank."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}, pattern)


def _adding(frame: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in frame.schema if f.name != name]).add(name, kind)


def _added(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    kept = [k for k, x in enumerate(batch.schema.names) if x != name]
    return pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), column], [*(batch.schema.names[k] for k in kept), name])


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """``documents`` with an array of the token ids of each whole text; null and empty texts have none.

    Strings of special tokens are ordinary text. A column named like ``ids`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        for batch in batches:
            for k in range(0, len(batch), SLICE):
                part = batch.slice(k, SLICE)
                coded = shared.value.encode(part[text].to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in coded])]).astype(np.int32)
                values = pa.array(np.concatenate(coded))
                yield _added(part, ids, pa.ListArray.from_arrays(pa.array(offsets), values))

    return documents.mapInArrow(run, _adding(documents, ids, T.ArrayType(T.IntegerType())))


def text_lengths(documents: DataFrame, vocabulary: Vocabulary, text: str = "text", length: str = "n_tokens") -> DataFrame:
    """``documents`` with the number of tokens of each whole text in place of the text; 0 for null and empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    schema = T.StructType([f for f in documents.schema if f.name not in (text, length)]).add(length, T.LongType())

    def run(batches):
        for batch in batches:
            for k in range(0, len(batch), SLICE):
                part = batch.slice(k, SLICE)
                counts = pa.array(shared.value.count(part[text].to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([*(part[n] for n in schema.names[:-1]), counts], schema.names)

    return documents.mapInArrow(run, schema)


def decode_ids(frame: DataFrame, vocabulary: Vocabulary, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``frame`` with the bytes that each array of token ids stands for; a null array gives none."""
    names = sorted(vocabulary.tokens, key=vocabulary.tokens.get)
    ends = np.cumsum([len(x) for x in names])
    shared = frame.sparkSession.sparkContext.broadcast((b"".join(names), ends, np.diff(ends, prepend=0), [vocabulary.tokens[x] for x in names] == list(range(len(names)))))
    if not shared.value[3]:
        raise ValueError("the ranks of a vocabulary must run from 0 without gaps")

    def run(batches):
        held, ends, sizes, _ = shared.value
        held = np.frombuffer(held, np.uint8)
        for batch in batches:
            for k in range(0, len(batch), SLICE):
                part = batch.slice(k, SLICE)
                lists = part[ids]
                tokens = lists.flatten().to_numpy()
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
                stops = np.cumsum(sizes[tokens])
                data = held[np.arange(stops[-1] if len(stops) else 0) + np.repeat(ends[tokens] - stops, sizes[tokens])]
                offsets = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
                column = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield _added(part, decoded, column)

    return frame.mapInArrow(run, _adding(frame, decoded, T.BinaryType()))


def coded_texts_query(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode and decode every document: its number of tokens, and digests of the ids and of the decoded bytes."""
    vocabulary = read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))
    coded = encode_texts(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), vocabulary).drop("text")
    return decode_ids(coded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
