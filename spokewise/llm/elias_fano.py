"""Elias-Fano sequences: sorted numbers in about two bits each beside their low bits, searched in place.

Each number splits into high and low bits. The low bits lie packed in a row;
the high bits are a bit string in which the k-th set bit stands at place
``high + k``. The bytes live in an unlinked temporary file that is mapped into
memory, so the operating system can drop and reread its pages.
"""

from __future__ import annotations

import tempfile

import numpy as np

_HALVES = [(np.uint64(w), np.uint64((1 << w) - 1)) for w in (32, 16, 8, 4, 2, 1)]


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped temporary file that is gone when the array is."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        file.write(values.tobytes())
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class Bits:
    """A bit string that finds its k-th set bit."""

    def __init__(self, places: np.ndarray, size: int):
        flags = np.zeros(-(-size // 64) * 64, np.uint8)
        flags[places] = 1
        self.words = mapped(np.packbits(flags, bitorder="little").view(np.uint64))
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def select(self, k: np.ndarray, of: int = 1) -> np.ndarray:
        before = self.before if of else np.arange(len(self.before)) * 64 - self.before
        at = np.searchsorted(before, k, "right") - 1
        left = (k - before[at]).astype(np.uint64)
        word = self.words[at] if of else ~self.words[at]
        place = at * 64
        for width, mask in _HALVES:
            low = np.bitwise_count(word & mask).astype(np.uint64)
            up = left >= low
            left = np.where(up, left - low, left)
            word = np.where(up, word >> width, word & mask)
            place = place + up * int(width)
        return place


class EliasFano:
    """A sorted array of distinct or repeated whole numbers from 0."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.shift = max(0, min(56, (top // max(1, self.size)).bit_length() - 1)) if top else 0
        highs = (values >> np.uint64(self.shift)).astype(np.int64)
        self.buckets = (top >> self.shift) + 1
        self.highs = Bits(highs + np.arange(self.size), self.size + self.buckets + 1)
        self.mask = np.uint64((1 << self.shift) - 1)
        each = np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, count=self.shift or None, bitorder="little") if self.shift else np.zeros(0, np.uint8)
        packed = np.packbits(each.reshape(-1), bitorder="little")
        self.packed = mapped(np.concatenate([packed, np.zeros(8, np.uint8)]))

    def low(self, k: np.ndarray) -> np.ndarray:
        lanes = np.ndarray(len(self.packed) - 7, "<u8", self.packed, strides=(1,))
        bit = k * self.shift
        return lanes[bit >> 3] >> (bit & 7).astype(np.uint64) & self.mask

    def get(self, k: np.ndarray) -> np.ndarray:
        high = (self.highs.select(k) - k).astype(np.uint64)
        return high << np.uint64(self.shift) | self.low(k)

    def successor(self, x: np.ndarray, start: np.ndarray | int = 0, end: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first number of at least ``x`` within [start, end), and whether it equals ``x``."""
        x = x.astype(np.uint64)
        high = np.minimum(x >> np.uint64(self.shift), np.uint64(self.buckets)).astype(np.int64)
        before = np.where(high > 0, self.highs.select(np.maximum(high - 1, 0), of=0) - np.maximum(high - 1, 0), 0)
        past = np.where(high < self.buckets, self.highs.select(np.minimum(high, self.buckets - 1), of=0) - high, self.size)
        low, up = np.maximum(before, start), np.minimum(past, self.size if end is None else end)
        last = up
        want = x & self.mask
        while (open_ := low < up).any():
            middle = (low + up) // 2
            less = open_ & (self.low(np.minimum(middle, max(0, self.size - 1))) < want)
            low, up = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, up)
        found = low < last
        found[found] = self.low(low[found]) == want[found]
        return low, found
