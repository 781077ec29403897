"""Text quality by a generalised additive model with pairwise interactions.

Every text becomes a row of numbers about its letters, words, lines and
repetitions. Each feature has a lookup table over its bins, and a few pairs of
features have a table over both; a score is the sum of the looked-up values.
The tables are learned by boosting: one small tree at a time, over the features
in turn, each fitted to what the tables so far leave unexplained.

The tables are fitted on the driver from at most ``FIT_ROWS`` labelled rows of
features. The features of all texts are computed once, in parallel, and stored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.llm.words import Windows, mixed, text_bytes, word_hashes, word_spans
from spokewise.workspace import checkpoint_root

FIT_ROWS = 50_000
ACCEPTED = 0.3  # texts that score less are rejected

LETTERS, CAPITALS, DIGITS, SPACES, LINES, MARKS, SYMBOLS, OTHERS = range(8)
_CLASS = np.full(256, SYMBOLS, np.uint8)
for _class, _bytes in (
    (LETTERS, range(97, 123)), (CAPITALS, range(65, 91)), (DIGITS, range(48, 58)), (SPACES, b" \t\r\f\v"), (LINES, b"\n"),
    (MARKS, b".,;:?'\"()-"), (OTHERS, range(128, 256)),
):
    _CLASS[list(_bytes)] = _class

FEATURES = (
    "words", "word_bytes", "capitals", "digits", "lines", "marks", "symbols", "other_letters", "symbol_ends",
    "distinct_words", "commonest_word", "distinct_runs", "short_words", "long_words",
)


def _distinct(keys: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in each text, and how often its commonest one stands there."""
    own = mixed(keys + mixed(owner.astype(np.uint64)))
    _, first, counts = np.unique(own, return_index=True, return_counts=True)
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, owner[first], counts)
    return np.bincount(owner[first], minlength=texts), most


def features_of(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; shares are of the text's bytes or words, and 0 for empty texts."""
    data, at = text_bytes(texts)
    starts, ends, firsts = word_spans(data, at)
    n, words, size = len(at) - 1, np.diff(firsts), np.diff(at)
    classes = np.zeros((n, 8), np.int64)
    kinds = _CLASS[data]
    for k in range(n):
        classes[k] = np.bincount(kinds[at[k] : at[k + 1]], minlength=8)
    owner = np.repeat(np.arange(n), words)
    hashes = word_hashes(data, starts, ends)
    lengths = ends - starts
    per_word = lambda values: np.bincount(owner, values, n) / np.maximum(words, 1)
    distinct, most = _distinct(hashes, owner, n)
    runs = np.flatnonzero(np.arange(len(hashes)) + 4 <= np.repeat(firsts[1:], words))
    distinct_runs, _ = _distinct(Windows(hashes, 0x2545F4914F6CDD1D).at(runs, 4), owner[runs], n)
    share = lambda values: values / np.maximum(size, 1)
    return np.stack(
        [
            np.log1p(words),
            per_word(lengths),
            share(classes[:, CAPITALS]),
            share(classes[:, DIGITS]),
            share(classes[:, LINES]),
            share(classes[:, MARKS]),
            share(classes[:, SYMBOLS]),
            share(classes[:, OTHERS]),
            per_word((kinds[ends - 1] == SYMBOLS) if len(ends) else lengths),
            distinct / np.maximum(words, 1),
            most / np.maximum(words, 1),
            distinct_runs / np.maximum(words - 3, 1),
            per_word(lengths <= 3),
            per_word(lengths >= 16),
        ],
        axis=1,
    ).astype(np.float32)


def text_features(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``features``, one number for each of ``FEATURES``, from every whole text."""
    source = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def run(batches):
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                values = features_of(part["text"])
                offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * len(FEATURES))
                lists = pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "features"])

    return source.mapInArrow(run, T.StructType([source.schema["doc_id"]]).add("features", T.ArrayType(T.FloatType())))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AdditiveModel:
    """Lookup tables over binned features, and over pairs of them in coarser bins."""

    def __init__(self, bins: int = 64, coarse: int = 8, pairs: int = 8, rounds: int = 200, rate: float = 0.1, ridge: float = 5.0):
        self.bins, self.coarse, self.most_pairs, self.rounds, self.rate, self.ridge = bins, coarse, pairs, rounds, rate, ridge
        self.base, self.edges, self.coarse_edges, self.tables, self.pairs = 0.0, [], [], [], {}

    def _gain(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return g**2 / (h + self.ridge)

    def _steps(self, g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
        """A tree over ordered bins with gradients ``g`` and weights ``h``: its value in each bin."""
        parts, (sg, sh) = [(0, len(g))], (np.concatenate([[0.0], np.cumsum(x)]) for x in (g, h))
        for _ in range(leaves - 1):
            best = (1e-9, None, None)
            for part in parts:
                a, b = part
                cut = np.arange(a + 1, b)
                if len(cut):
                    gains = self._gain(sg[cut] - sg[a], sh[cut] - sh[a]) + self._gain(sg[b] - sg[cut], sh[b] - sh[cut])
                    gains -= self._gain(sg[b] - sg[a], sh[b] - sh[a])
                    best = max(best, (gains.max(), part, int(cut[gains.argmax()])), key=lambda x: x[0])
            if best[1] is None:
                break
            parts.remove(best[1])
            parts += [(best[1][0], best[2]), (best[2], best[1][1])]
        out = np.zeros(len(g))
        for a, b in parts:
            out[a:b] = self.rate * (sg[b] - sg[a]) / (sh[b] - sh[a] + self.ridge)
        return out

    def _pair_steps(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """A tree that cuts the first feature, then the second one on each side."""
        best = (-1.0, 1)
        for cut in range(1, len(g)):
            sides = [(g[:cut].sum(0), h[:cut].sum(0)), (g[cut:].sum(0), h[cut:].sum(0))]
            gain = 0.0
            for a, b in sides:
                ca, cb = np.cumsum(a), np.cumsum(b)
                gain += (self._gain(ca, cb) + self._gain(ca[-1] - ca, cb[-1] - cb)).max()
            best = max(best, (gain, cut))
        cut = best[1]
        halves = [self._steps(x.sum(0), y.sum(0), 2) for x, y in ((g[:cut], h[:cut]), (g[cut:], h[cut:]))]
        return np.stack([halves[0]] * cut + [halves[1]] * (len(g) - cut))

    def _binned(self, x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(edges)]

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from features and 0/1 labels; with fewer than two kinds of labels every score is their smoothed share."""
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.base = float(np.log(share / (1 - share)))
        if not 0 < y.sum() < len(y):
            return self
        cuts = lambda n: [np.unique(np.quantile(x[:, k], np.linspace(0, 1, n + 1)[1:-1])) for k in range(x.shape[1])]
        self.edges, self.coarse_edges = cuts(self.bins), cuts(self.coarse)
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        total, fine = np.full(len(y), self.base), self._binned(x, self.edges)
        for _ in range(self.rounds):
            for k, own in enumerate(fine):
                p = _sigmoid(total)
                step = self._steps(*(np.bincount(own, w, len(self.tables[k])) for w in (y - p, p * (1 - p))), 3)
                self.tables[k] += step
                total += step[own]
        rough, width = self._binned(x, self.coarse_edges), self.coarse
        p = _sigmoid(total)
        both = {(a, b): rough[a] * width + rough[b] for a, b in combinations(range(x.shape[1]), 2)}
        square = lambda own, w: np.bincount(own, w, width * width).reshape(width, width)
        unexplained = {pair: self._gain(square(own, y - p), square(own, p * (1 - p))).sum() for pair, own in both.items()}
        self.pairs = {pair: np.zeros((width, width)) for pair in sorted(unexplained, key=unexplained.get)[-self.most_pairs :]}
        for _ in range(self.rounds // 4):
            for pair, table in self.pairs.items():
                p = _sigmoid(total)
                step = self._pair_steps(square(both[pair], y - p), square(both[pair], p * (1 - p)))
                table += step
                total += step.reshape(-1)[both[pair]]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for own, table in zip(self._binned(x, self.edges), self.tables, strict=True):
            total += table[own]
        rough = self._binned(x, self.coarse_edges)
        for (a, b), table in self.pairs.items():
            total += table[rough[a], rough[b]]
        return _sigmoid(total)


def score_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better texts) and ``predicted`` for every row of ``documents``.

    ``labels`` has the ids and 0/1 labels to learn from; rows with a null label
    or id are left out, and above ``FIT_ROWS`` labelled texts a fixed random
    choice of so many is used. Only the text is judged, so equal texts score
    alike. Null and empty texts get a score too.
    """
    checkpoint_root(documents.sparkSession)
    features = text_features(documents, doc_id, text).checkpoint()
    known = labels.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{label}`").cast("double").alias("label")).where("label IS NOT NULL")
    chosen = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "label").limit(FIT_ROWS).select("features", "label").toArrow()
    x = np.array(chosen["features"].combine_chunks().flatten(), np.float32).reshape(-1, len(FEATURES))
    model = AdditiveModel().fit(x, chosen["label"].to_numpy())

    def run(batches):
        for batch in batches:
            scores = model.score(batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    scored = features.mapInArrow(run, T.StructType([features.schema["doc_id"]]).add("score", "double"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from four fifths of the labels; ``held_out`` marks the documents of the rest."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    documents, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(documents, labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
