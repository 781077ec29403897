"""Phrases whose words belong together, from counts of all runs of one to four words in each language.

Counting. Documents are dealt to blocks of a few megabytes. Each block sends its
different runs to the shards that add them up, first single words, then pairs
of frequent words, then runs of three and four whose pairs are all frequent,
since a run can't be more frequent than its parts. A shard answers every block
which of its runs are frequent, and asks one block for the words of each.

Scoring. The frequent runs form one stream of counts. In prefix order, every run
stands right behind the runs that it begins with, so one pass along the sorted
stream gives all left counts and the extensions to the right. In suffix order,
with the words reversed, the same pass gives the right counts and the
extensions to the left. Nothing is looked up, and a task holds one part of the
sorted stream.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.words import block_count, lower_ascii, mixed, pack, shard_slices, text_bytes, unpack, word_hashes, word_spans
from spokewise.workspace import checkpoint_root

LONGEST = 4
BLOCKS_PER_SHARD = 8
TOP = 2000
DEALT = 64  # parts in which the best phrases of a language are found before they meet
ROWS_PER_PART = 1_000_000  # of the sorted stream in a task
ODD = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = np.arange(256, dtype=np.uint8)  # every byte that ends a piece becomes a blank
_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\v\f\r")] = True
_PLAIN[_ENDS] = 32

ASKED = "shard int, block int, keys binary, counts binary"
ANSWERED = "step int, shard int, block int, kinds binary, totals binary"
RARE, FREQUENT, DESCRIBE = 0, 1, 2  # what a shard answers for a run; one block has to describe each frequent one


class Runs:
    """The words of a block, and the keys of its runs of up to four words within a piece and a language."""

    def __init__(self, table: pa.Table):
        data, texts = text_bytes(table["text"])
        self.data = lower_ascii(data)
        self.starts, self.ends, firsts = word_spans(_PLAIN[self.data], texts)
        owner = np.repeat(np.arange(len(table)), np.diff(firsts))
        names = table["lang"].combine_chunks().dictionary_encode()
        self.languages, self.language = names.dictionary.to_pylist(), names.indices.to_numpy()[owner]
        marks = np.array([xxhash.xxh64_intdigest(x) for x in self.languages], np.uint64)
        ended = np.concatenate([[0], np.cumsum(_ENDS[self.data])])
        self.piece = ended[self.starts] + owner
        self.words = mixed(word_hashes(self.data, self.starts, self.ends) ^ marks[self.language])

    def keys(self, size: int, at: np.ndarray) -> np.ndarray:
        """A key for each run of ``size`` words that begins at one of the given words."""
        out = self.words[at]
        for k in range(1, size):
            out = mixed(out * ODD + self.words[at + k])
        return out

    def asked(self, step: int, answers: list[np.ndarray]) -> list[np.ndarray]:
        """Where the runs begin that a step asks about, by size; only runs whose parts are all frequent are."""
        every = np.arange(len(self.words))
        if step == 0:
            return [every]
        held = self.frequent(0, [every], answers[0])
        pairs = np.flatnonzero(held[:-1] & held[1:] & (self.piece[:-1] == self.piece[1:]))
        if step == 1:
            return [pairs]
        held = np.zeros(len(self.words) + 2, bool)
        held[pairs] = self.frequent(1, [pairs], answers[1])
        return [np.flatnonzero(held[:-2] & held[1:-1]), np.flatnonzero(held[:-2] & held[1:-1] & held[2:])]

    def distinct(self, step: int, starts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """The step's different keys, the first word and the size of one run of each, and each run's key and how often it occurs."""
        keys = np.concatenate([self.keys(step + 1 + k, at) for k, at in enumerate(starts)])
        keys, first, where, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        sizes = np.repeat(np.arange(step + 1, step + 1 + len(starts)), [len(x) for x in starts])
        return keys, np.concatenate(starts)[first], sizes[first], where, counts

    def frequent(self, step: int, starts: list[np.ndarray], answers: np.ndarray) -> np.ndarray:
        return (answers > RARE)[self.distinct(step, starts)[3]]


def _answers(replies: pa.Table, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The kinds of a step's runs in the order of their keys, and the totals of those to describe."""
    rows = replies.filter(pc.equal(replies["step"], step)).sort_by("shard")
    kinds = np.frombuffer(b"".join(rows["kinds"].to_pylist()), np.uint8)
    return kinds, np.frombuffer(b"".join(rows["totals"].to_pylist()), np.uint64)


def _ask(step: int, shards: int):
    """Sends a block's different runs of a step to the shards that count them, given the answers to earlier steps."""

    def ask(table: pa.Table, replies: pa.Table | None = None) -> pa.Table:
        block = Runs(table)
        keys, _, _, _, counts = block.distinct(step, block.asked(step, [_answers(replies, k)[0] for k in range(step)]))
        cuts = shard_slices(keys, shards)
        part = lambda values: pa.array([pack(values[a:b]) for _, a, b in cuts], pa.binary())
        return pa.table(
            {
                "shard": pa.array([s for s, _, _ in cuts], pa.int32()),
                "block": pa.array([table["block"][0].as_py()] * len(cuts), pa.int32()),
                "keys": part(keys),
                "counts": part(counts.astype(np.uint32)),
            }
        )

    return ask if step else lambda table: ask(table)


def _count(step: int, least: int):
    """Adds up a shard's runs over all blocks and tells each block which of its runs are frequent."""

    def count(table: pa.Table) -> pa.Table:
        parts = [unpack(x, np.uint64) for x in table["keys"].to_pylist()]
        keys, first, where = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        totals = np.bincount(where, np.concatenate([unpack(x, np.uint32) for x in table["counts"].to_pylist()]), len(keys)).astype(np.uint64)
        held = totals >= least
        kinds = held.astype(np.uint8)[where]
        kinds[first[held]] = DESCRIBE
        cuts = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        own = [(kinds[a:b], totals[where[a:b][kinds[a:b] == DESCRIBE]]) for a, b in zip(cuts, cuts[1:], strict=False)]
        out = table.select(["shard", "block"]).add_column(0, "step", pa.array([step] * len(table), pa.int32()))
        out = out.append_column("kinds", pa.array([x.tobytes() for x, _ in own], pa.binary()))
        return out.append_column("totals", pa.array([x.tobytes() for _, x in own], pa.binary()))

    return count


def _describe(table: pa.Table, replies: pa.Table) -> pa.Table:
    """The words and totals of the runs that this block has to describe, and its number of words in each language as a run of none."""
    block = Runs(table)
    answers = [_answers(replies, k) for k in range(3)]
    language, words, totals = [], [], []
    for step, (kinds, own) in enumerate(answers):
        _, first, sizes, _, _ = block.distinct(step, block.asked(step, [x for x, _ in answers]))
        told = np.flatnonzero(kinds == DESCRIBE)
        for at, size in zip(first[told].tolist(), sizes[told].tolist(), strict=True):
            words.append([block.data[block.starts[k] : block.ends[k]].tobytes().decode() for k in range(at, at + size)])
        language.append(block.language[first[told]])
        totals.append(own.astype(np.int64))
    counts = np.bincount(block.language, minlength=len(block.languages))
    language = np.concatenate([*language, np.arange(len(counts))])
    return pa.table(
        {
            "lang": pa.array([block.languages[k] for k in language.tolist()], pa.string()),
            "words": pa.array(words + [[]] * len(counts), pa.list_(pa.string())),
            "f": np.concatenate([*totals, counts]),
        }
    )


def frequent_runs(documents: DataFrame, least: int = 30, text: str = "text", language: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """``lang``, ``words`` and ``f``: runs of up to four words with at least ``least`` occurrences in a language.

    Runs lie within pieces, which end at ``.,;:!?`` and line breaks; overlapping
    occurrences all count. Letters A-Z are lower-cased; a null text has no words,
    and a null language is ``und``. The run of no words has the number of all
    words of the language, in several rows to be added up.
    """
    blocks = block_count(documents, text)
    shards = -(-blocks // BLOCKS_PER_SHARD)
    own, name = F.col(f"`{text}`"), F.col(f"`{language}`")
    # Rows without an id are dealt by their text.
    place = F.pmod(F.xxhash64(F.col(f"`{doc_id}`"), F.when(F.col(f"`{doc_id}`").isNull(), own)), F.lit(blocks))
    by_block = documents.select(place.cast("int").alias("block"), F.coalesce(name.cast("string"), F.lit("und")).alias("lang"), own.alias("text")).groupBy("block")
    replies = by_block.applyInArrow(_ask(0, shards), ASKED).groupBy("shard").applyInArrow(_count(0, least), ANSWERED)
    for step in (1, 2):
        asked = by_block.cogroup(replies.groupBy("block")).applyInArrow(_ask(step, shards), ASKED)
        replies = replies.union(asked.groupBy("shard").applyInArrow(_count(step, least), ANSWERED))
    return by_block.cogroup(replies.groupBy("block")).applyInArrow(_describe, "lang string, words array<string>, f long")


def with_parts(stream: DataFrame, counts: str, longer: str, backwards: bool = False) -> DataFrame:
    """Add what a sorted pass along a stream of all frequent runs tells about each of them.

    ``counts``: how often its first 1, 2 and 3 words occur, as far as it is
    longer than that. ``longer``: the most frequent run with one more word at the
    end, or 0. With ``backwards``, both are about its last words and one more word
    in front. Only runs of two words or more know of longer ones.
    """
    parts = stream.count() // ROWS_PER_PART + 1
    run = F.reverse("words") if backwards else F.col("words")
    keyed = stream.withColumn("_run", run)
    ordered = keyed.repartitionByRange(parts, "lang", F.get("_run", F.lit(0)), F.get("_run", F.lit(1))).sortWithinPartitions("lang", "_run")
    ordered = ordered.drop("_run").withColumn("_part", F.spark_partition_id()).checkpoint()
    # The runs after a frequent first word may fill several parts: each part begins with the last single word before it.
    singles = ordered.where(F.size("words") == 1).withColumn("_row", F.monotonically_increasing_id())
    last = {r["_part"]: r["f"] for r in singles.groupBy("_part").agg(F.max_by("f", "_row").alias("f")).collect()}

    def run_along(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        sizes, f = pc.list_value_length(table["words"]).to_numpy(), table["f"].to_numpy()
        before = [k for k in last if k < table["_part"][0].as_py()]
        known, most = np.zeros((len(table), LONGEST - 1), np.int64), np.zeros(len(table), np.int64)
        for size in range(1, LONGEST):
            at = np.maximum.accumulate(np.where(sizes == size, np.arange(len(table)), -1))
            known[:, size - 1] = np.where(at >= 0, f[at], last[max(before)] if before else 0) * (sizes > size)
            if size > 1:
                one_more = np.flatnonzero(sizes == size + 1)
                np.maximum.at(most, at[one_more], f[one_more])
        offsets = pa.array(np.arange(len(table) + 1, dtype=np.int32) * (LONGEST - 1))
        out = table.drop_columns(["_part"]).append_column(counts, pa.ListArray.from_arrays(offsets, pa.array(known.reshape(-1))))
        yield from out.append_column(longer, pa.array(most)).to_batches()

    names = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in stream.schema)
    return ordered.mapInArrow(run_along, f"{names}, {counts} array<long>, {longer} long")


def collocations(runs: DataFrame, top: int = TOP) -> DataFrame:
    """The best phrases of each language from ``frequent_runs``.

    A phrase of a occurrences is cut in two where its score
    ``floor(2000000 * a / (l + r))`` is lowest, l and r being the counts of both
    parts; of equal cuts the first one counts. Phrases that mostly (in 80% of
    their occurrences) are part of one longer phrase are left out. ``rank`` goes
    by score, then a, then the phrase's bytes; ``n`` is the number of all words of
    the language.
    """
    checkpoint_root(runs.sparkSession)
    runs = runs.checkpoint()
    held = with_parts(with_parts(runs.where(F.size("words") > 0), "_left", "_after"), "_right", "_before", backwards=True)
    cut = F.expr(
        """array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
            'score', (cast(f AS decimal(20, 0)) * 2000000) div (_left[k - 1] + _right[size(words) - k - 1]),
            'k', k, 'l', _left[k - 1], 'r', _right[size(words) - k - 1])))"""
    )
    apart = 5 * F.greatest("_after", "_before") < 4 * F.col("f")
    phrases = held.where((F.size("words") > 1) & apart).select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), cut.alias("cut"))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    dealt = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(DEALT))).orderBy(*order)
    best = phrases.withColumn("rank", F.row_number().over(dealt)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    words = runs.where(F.size("words") == 0).groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def collocations_query(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of each language over all documents."""
    return collocations(frequent_runs(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")))
