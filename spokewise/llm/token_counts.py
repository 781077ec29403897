"""Token counts that follow edits without encoding a whole text again.

Each text keeps a segment tree over its pre-tokens: leaves are runs of
pre-tokens with their characters and tokens, and every node above holds the
sums of the two below it. The tree lies in two arrays, with the root at 1 and
the children of node k at 2k and 2k + 1.

An edit walks down from the root to the leaves it touches. Splitting starts
again at the leaf that ends within ``LOOK_AHEAD`` characters of the edit, as far
as the split pattern looks past a pre-token, and stops at the first old leaf
border behind the edit that is a border of the new text too; from there on,
equal text splits equally. Only those leaves and their ancestors change.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spokewise.llm.bpe import SLICE, Vocabulary

LEAF = 32  # pre-tokens in a new leaf
FULL = 16 * LEAF  # pre-tokens of a leaf from which on the tree is laid out anew
LOOK_AHEAD = 3  # a contraction such as 're is told from an apostrophe by two more characters

TREE = T.StructType().add("chars", T.ArrayType(T.IntegerType())).add("tokens", T.ArrayType(T.IntegerType()))


def laid_out(chars: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trees over the given leaves."""
    width = 1 << max(0, len(chars) - 1).bit_length()
    out = []
    for leaves in (chars, tokens):
        tree = np.zeros(2 * width, np.int32)
        tree[width : width + len(leaves)] = leaves
        low = width
        while low > 1:
            tree[low // 2 : low] = tree[low : 2 * low : 2] + tree[low + 1 : 2 * low : 2]
            low //= 2
        out.append(tree)
    return out[0], out[1]


class CountedText:
    """A text with its tree."""

    def __init__(self, text: str, chars: np.ndarray, tokens: np.ndarray):
        self.text, self.chars, self.tokens, self.encoded = text, chars, tokens, 0

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The node of the leaf that holds a character, and where the leaf begins; the last leaf for places at the end."""
        node, begin, width = 1, 0, len(self.chars) // 2
        place = min(place, len(self.text) - 1)
        while node < width:
            left = int(self.chars[2 * node])
            node, begin = (2 * node, begin) if place < begin + left else (2 * node + 1, begin + left)
        return node, begin

    def put(self, node: int, chars: int, tokens: int) -> None:
        """Set a leaf and the sums above it."""
        more, extra = chars - int(self.chars[node]), tokens - int(self.tokens[node])
        while node:
            self.chars[node] += more
            self.tokens[node] += extra
            node //= 2

    def edit(self, at: int, removed: int, inserted: str, vocabulary: Vocabulary) -> None:
        """Replace ``removed`` characters from ``at`` on; places beyond the text count as its end."""
        at = min(max(at, 0), len(self.text))
        removed = min(max(removed, 0), len(self.text) - at)
        new = self.text[:at] + inserted + self.text[at + removed :]
        first, begin = self.leaf_at(max(0, at - LOOK_AHEAD)) if self.text else (len(self.chars) // 2, 0)
        last, border = first, begin + int(self.chars[first])
        shift, pieces, end = len(new) - len(self.text), [], begin
        for match in regex.compile(vocabulary.pattern).finditer(new, begin):
            while last + 1 < len(self.chars) and (border < at + removed or border + shift < end):
                last += 1
                border += int(self.chars[last])
            if end > begin and border >= at + removed and border + shift == end:
                break
            pieces.append(match.group())
            end = match.end()
        else:  # the new text ends here, and with it the old one
            last = len(self.chars) - 1
        vocabulary.learn(set(pieces))
        self.text, self.encoded = new, self.encoded + end - begin
        sizes = np.array([len(x) for x in pieces], np.int64)
        counts = np.array([len(vocabulary.known[x]) for x in pieces], np.int64)
        slots = last - first + 1
        if len(pieces) > FULL * slots:
            kept, width = slice(len(self.chars) // 2, first), LEAF
            chars = [self.chars[kept], np.add.reduceat(sizes, np.arange(0, len(sizes), width)), self.chars[last + 1 :]]
            tokens = [self.tokens[kept], np.add.reduceat(counts, np.arange(0, len(sizes), width)), self.tokens[last + 1 :]]
            chars, tokens = np.concatenate(chars), np.concatenate(tokens)
            self.chars, self.tokens = laid_out(chars[chars > 0], tokens[chars > 0])
            return
        share = -(-len(pieces) // slots)
        for k in range(slots):
            own = slice(k * share, (k + 1) * share)
            if self.chars[first + k] or sizes[own].size:
                self.put(first + k, int(sizes[own].sum()), int(counts[own].sum()))


def count_all(texts: list[str | None], vocabulary: Vocabulary) -> list[tuple[np.ndarray, np.ndarray]]:
    """The tree of each text."""
    pieces = vocabulary.split(texts)
    known, out = vocabulary.known, []
    for own in pieces:
        sizes = np.fromiter(map(len, own), np.int32, len(own))
        counts = np.fromiter(map(len, map(known.__getitem__, own)), np.int32, len(own))
        cuts = np.arange(0, len(own), LEAF)
        out.append(laid_out(np.add.reduceat(sizes, cuts), np.add.reduceat(counts, cuts)) if own else laid_out(sizes, counts))
    return out


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).astype(np.int32)))


def _tree_column(trees: list[tuple[np.ndarray, np.ndarray]]) -> pa.StructArray:
    return pa.StructArray.from_arrays([_lists([x[0] for x in trees]), _lists([x[1] for x in trees])], ["chars", "tokens"])


def _with(frame: DataFrame, columns: dict[str, T.DataType], compute) -> DataFrame:
    """``frame`` with columns added or replaced; ``compute`` makes them for a slice of rows."""
    schema = T.StructType([f for f in frame.schema if f.name not in columns])
    for name, kind in columns.items():
        schema = schema.add(name, kind)

    def run(batches):
        for batch in batches:
            for k in range(0, len(batch), SLICE):
                part = batch.slice(k, SLICE)
                made = compute(part)
                yield pa.RecordBatch.from_arrays([made[n] if n in made else part[n] for n in schema.names], schema.names)

    return frame.mapInArrow(run, schema)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``documents`` with ``n_tokens`` of each whole text and its ``tree``; null and empty texts have 0 tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(part: pa.RecordBatch) -> dict:
        trees = count_all(part[text].to_pylist(), shared.value)
        return {"n_tokens": pa.array([int(x[1][1]) for x in trees], pa.int64()), "tree": _tree_column(trees)}

    return _with(documents, {"n_tokens": T.LongType(), "tree": TREE}, compute)


def apply_edits(counted: DataFrame, vocabulary: Vocabulary, edits: str = "edits", text: str = "text") -> DataFrame:
    """Apply each row's edits in order, and bring its text, ``n_tokens`` and ``tree`` up to date.

    ``edits`` is an array of (at, removed, inserted): from character ``at`` on,
    ``removed`` characters give way to the text ``inserted``. Null edits change
    nothing, and null fields of an edit are 0 or empty; a null text is edited
    as an empty one. ``n_encoded`` is added: the characters that were encoded
    again.
    """
    shared = counted.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(part: pa.RecordBatch) -> dict:
        done = []
        texts = part[text].to_pylist()
        for own, tree, changes in zip(texts, part["tree"], part[edits].to_pylist(), strict=True):
            chars, tokens = (tree[name].values.to_numpy().copy() for name in ("chars", "tokens"))
            counted_text = CountedText(own or "", chars, tokens)
            for change in changes or []:
                if change:
                    counted_text.edit(change["at"] or 0, change["removed"] or 0, change["inserted"] or "", shared.value)
            done.append(counted_text)
        return {
            text: pa.array([None if own is None and not x.text else x.text for own, x in zip(texts, done, strict=True)], pa.string()),
            "n_tokens": pa.array([int(x.tokens[1]) for x in done], pa.int64()),
            "tree": _tree_column([(x.chars, x.tokens) for x in done]),
            "n_encoded": pa.array([x.encoded for x in done], pa.int64()),
        }

    columns = {text: T.StringType(), "n_tokens": T.LongType(), "tree": TREE, "n_encoded": T.LongType()}
    return _with(counted, columns, compute)
