"""Vectorised work on the words of Arrow text columns, and document blocks that exchange keys.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Whole columns are handled as byte arrays, so no
Python object is made per word.

Several operators must compare something small (a word, a window, a pair of
words) across all documents. They do it in blocks: documents are dealt to
blocks of a few megabytes by a hash of their id, each block sends its distinct
keys to the shard that owns them, and the shard answers every block with one
small value per key. A key that fills the corpus is sent once per block, so no
task ever gathers the rows of a frequent key.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4_000_000  # of text in a block; arrays of about 25 times that live in a task
LONG_WORD = 512

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column (null: empty) and where each text begins, with the end last."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(whole, pa.ChunkedArray):
        whole = pa.concat_arrays(whole.chunks)
    whole = whole.cast(pa.large_string()).fill_null("")
    _, offsets, data = whole.buffers()
    at = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1] if len(whole) else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(whole) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_spans(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and the number of the first word of each text, with the total last."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes at a time over all words at once."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    out = mixed(left.astype(np.uint64) * _ODD)
    rows, at = np.flatnonzero(left <= LONG_WORD), None
    at, left = starts[rows], left[rows]
    while rows.size:
        out[rows] = mixed(out[rows] * _ODD ^ (lanes[at] & _KEEP[np.minimum(left, 8)]))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    for k in np.flatnonzero(ends - starts > LONG_WORD):
        out[k] = xxhash.xxh64_intdigest(data[starts[k] : ends[k]].tobytes())
    return out


class Windows:
    """Hashes of runs of consecutive words, each from two prefix sums."""

    def __init__(self, words: np.ndarray, base: int):
        n = np.uint64(base | 1)
        self.inverse = np.cumprod(np.full(len(words) + 1, pow(int(n), -1, 1 << 64), np.uint64))
        powers = np.cumprod(np.full(len(words), n, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mixed((self.sums[starts + length] - self.sums[starts]) * self.inverse[starts])


def pack(values: np.ndarray) -> bytes:
    """The values byte by byte of significance, so that the shuffle's compression removes bytes that are all alike."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(width, -1).T).reshape(-1).view(dtype)


def shard_slices(keys: np.ndarray, shards: int) -> list[tuple[int, int, int]]:
    """(shard, from, to) for each shard with keys; the sorted 64-bit keys fall to shards in order."""
    edges = np.array([min((s << 64) // shards, (1 << 64) - 1) for s in range(1, shards)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]


def block_count(documents: DataFrame, text: str) -> int:
    """How many blocks of about ``BLOCK_BYTES`` the texts fill."""
    size = documents.agg(F.sum(F.octet_length(F.col(text)).cast("double"))).first()[0]
    return max(1, math.ceil((size or 0) / BLOCK_BYTES))


def block_of(doc_id: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int")
