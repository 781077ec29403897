"""The language of every text, by multinomial naive Bayes over hashed character n-grams.

A text is lower-cased and everything but letters becomes a word border. Its
runs of one to four characters, in which a border may stand first or last,
are hashed to the columns of a matrix with one row of log-probabilities for
each language. Tasks receive that matrix as one broadcast value and add up its
entries for thousands of texts at once.

The matrix is learned from at most ``FIT_TEXTS`` texts of each language, and has
at most ``MATRIX`` entries: with very many languages it gets fewer columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIT_TEXTS = 5_000  # of each language, chosen by a hash of the text
FIT_TEXTS_PER_TASK = 2_500
MATRIX = 1 << 24
COLUMNS = 1 << 18
LANGUAGES = 1 << 14  # different ones; a column with more of them holds something else
SIZES = 4  # runs of 1 to so many characters
SECTION = 1 << 20  # characters whose runs are looked up together
SMOOTHING = 0.1
UNKNOWN = "und"

_letters = None


def is_letter() -> np.ndarray:
    """Whether each code point is a letter; made once in each Python process."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(k).isalpha() for k in range(0x110000)), bool)
    return _letters


def hashed_runs(texts: list[str | None], columns: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(columns of the runs, numbers of texts, where their runs begin), for sections of the texts laid end to end.

    A run that has a border inside, or no letter, has the column number ``columns``.
    """
    lowered = [(x or "").lower() for x in texts]
    codes = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.concatenate([[0], np.cumsum([len(x) + 1 for x in lowered])])
    letter = np.concatenate([is_letter()[codes], np.zeros(SIZES, bool)])
    codes = np.concatenate([codes, np.zeros(SIZES, np.uint32)]) * letter
    shift = np.uint32(33 - columns.bit_length())
    for a in range(0, begins[-1], SECTION):
        b = min(a + SECTION, begins[-1])
        first = np.searchsorted(begins, a, "right") - 1
        owners = np.arange(first, np.searchsorted(begins, b))
        starts = np.maximum(begins[owners] - a, 0)
        run, inside = np.zeros(b - a, np.uint32), np.ones(b - a, bool)
        for size in range(1, SIZES + 1):
            last = letter[a + size - 1 : b + size - 1]
            run = run * np.uint32(0x01000193) + codes[a + size - 1 : b + size - 1] + np.uint32(size)
            held = last if size == 1 else letter[a:b] | last if size == 2 else inside
            yield np.where(held, (run * np.uint32(0x9E3779B1)) >> shift, columns).astype(np.int64), owners, starts
            if size > 1:
                inside &= last


def _counts_of_languages(texts: DataFrame, columns: int) -> DataFrame:
    """How often each column's runs occur in the texts of each language; one row per task, language and column."""

    def run(batches):
        counts = {}
        for batch in batches:
            own, text = np.array(batch["language"]), batch["text"].to_pylist()
            for language in np.unique(own).tolist():
                total = counts.setdefault(language, np.zeros(columns + 1, np.int64))
                for at, _, _ in hashed_runs([text[k] for k in np.flatnonzero(own == language)], columns):
                    total += np.bincount(at, minlength=columns + 1)
        for language, total in counts.items():
            held = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_pydict(
                {"language": np.full(len(held), language, np.int32), "at": held.astype(np.int32), "seen": total[held]}
            )

    counted = texts.mapInArrow(run, "language int, at int, seen long")
    return counted.groupBy("language", "at").agg(F.sum("seen").alias("seen"))


class LanguageModel:
    """Names of the languages, their shares of the texts and the log-probabilities of hashed runs."""

    def __init__(self, names: list[str], texts: np.ndarray, counts: np.ndarray):
        self.names, self.columns = names, counts.shape[1]
        self.prior = np.log(texts / texts.sum()) if names else np.zeros(0)
        smooth = counts + SMOOTHING
        self.logs = np.zeros((len(names), self.columns + 1), np.float32)
        self.logs[:, :-1] = np.log(smooth / smooth.sum(1, keepdims=True))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``UNKNOWN`` and 0 for a text without letters.

        Runs of several sizes tell of the same letters, so their evidence is divided by the number of sizes.
        """
        total, letters = np.zeros((len(texts), len(self.names))), np.zeros(len(texts), bool)
        for at, owners, starts in hashed_runs(texts, self.columns):
            letters[owners] |= np.logical_or.reduceat(at < self.columns, starts)
            for k, logs in enumerate(self.logs):
                total[owners, k] += np.add.reduceat(logs[at], starts, dtype=np.float64)
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        total = total / SIZES + self.prior
        best = total.argmax(1)
        chance = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return [self.names[k] if known else UNKNOWN for k, known in zip(best.tolist(), letters.tolist(), strict=True)], chance * letters


def learn_languages(documents: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from the rows that have a text and a language."""
    known = documents.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").cast("string").alias("name")).dropna()
    found = known.groupBy("name").count().orderBy("name").limit(LANGUAGES + 1).collect()
    if len(found) > LANGUAGES:
        raise ValueError(f"column {language} holds more than {LANGUAGES} different values")
    columns = COLUMNS
    while columns * len(found) > MATRIX:
        columns //= 2
    counts = np.zeros((len(found), columns), np.int64)
    if found:
        number = F.create_map(*[F.lit(x) for k, r in enumerate(found) for x in (r["name"], k)])
        share = F.create_map(*[F.lit(x) for r in found for x in (r["name"], min(1.0, FIT_TEXTS / r["count"]))])
        chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("name")] * (1 << 30))
        tasks = -(-sum(min(r["count"], FIT_TEXTS) for r in found) // FIT_TEXTS_PER_TASK)
        rows = _counts_of_languages(chosen.select(number[F.col("name")].alias("language"), "text").repartition(tasks), columns).toArrow()
        counts[rows["language"].to_numpy(), rows["at"].to_numpy()] = rows["seen"].to_numpy()
    return LanguageModel([r["name"] for r in found], np.array([r["count"] for r in found], float), counts)


def predict_languages(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) from every whole text.

    A text that is null or has no letter is of language ``UNKNOWN``, with score
    0; so is every text if nothing was there to learn from. One row per row of
    ``documents``, whatever their ids.
    """
    source = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                names, chances = shared.value.predict(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names), pa.array(chances)], ["doc_id", "lang_pred", "score"])

    return source.mapInArrow(run, T.StructType([source.schema["doc_id"]]).add("lang_pred", "string").add("score", "double"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def languages_query(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them; ``held_out`` marks the others."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = _held_out(F.col("doc_id"))
    return predict_languages(documents, learn_languages(documents.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
