"""Which tokens of two tokenizers cover the same text, and how often over the whole corpus.

Two tokenizers cut a text at different places. Where both cut, a group ends;
inside a group, every token is linked to those of the other tokenizer that it
overlaps. Groups are found by diagonal run skipping: as long as the end offsets
of both token lists agree at the current shift between their indexes, whole
stretches are compared at once, each twice as long as the one before. Only
where they differ, tokens are walked one by one to the next common end, which
gives the shift for the next stretch.

Both tokenizers cut before a word that follows a blank, whatever stands around.
So texts are dealt into such words, each different word of a task is encoded
and aligned once, all new ones in one run, and texts are put together again
from the remembered words.

The counts of linked pairs are bounded by the two vocabularies. Tasks receive
them as one broadcast value, in several turns above ``PAIRS`` pairs.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.llm.bpe import PATTERN
from spokewise.workspace import checkpoint_root

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
WORD_START = re.compile(r"(?<=[^ ]) (?=\S)")  # a blank that begins a word after another one
REMEMBERED = 800_000  # different words that a task holds
JOINED = 500  # words that are encoded as one text
SLICE = 256  # texts that are handled together
PAIRS = 8_000_000  # pairs of token ids in a broadcast value; 12 bytes each


def aligned(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two token lists, given where each token ends, and whether each link is the last of its group.

    A link is an index into ``a`` and one into ``b``. The ends are rising, and the last ones are equal.
    """
    found = []  # (index into a, index into b, links of one-to-one groups from there; 0 for a link of a group that goes on)
    i, j, size = 0, 0, len(a)
    while i < size:
        step, growing = 1, True
        while step:
            run = min(step, size - i)
            if run and a[i : i + run] == b[j : j + run]:
                found += i, j, run
                i, j = i + run, j + run
            else:  # the first difference lies in this stretch, or nothing is left
                growing = False
            step = step * 2 if growing else step // 2
        if i < size:
            while a[i] != b[j]:
                found += i, j, 0
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            found += i, j, 1
            i, j = i + 1, j + 1
    left, right, runs = np.array(found, np.int64).reshape(-1, 3).T
    lengths = np.maximum(runs, 1)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(left, lengths) + within, np.repeat(right, lengths) + within, np.repeat(runs > 0, lengths)


def byte_level_tokens(path: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE file by their bytes, without special ones.

    Such a file writes each byte as one character: itself if it is printable,
    else the next one from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    special = {x["content"] for x in held["added_tokens"]}
    tokens = {bytes(map(byte_of.__getitem__, x)): k for x, k in held["model"]["vocab"].items() if x not in special}
    merges = (m.split(" ") if isinstance(m, str) else m for m in held["model"]["merges"])
    order = [held["model"]["vocab"]["".join(m)] for m in merges]
    if order != sorted(order):
        raise ValueError("the ids of a byte-level vocabulary must rise in the order of its merges")
    return tokens


class Words:
    """Different words with their tokens, groups and links, each encoded once."""

    def __init__(self, tokens: dict[bytes, int], model: bytes):
        self.tokens, self.model = tokens, model
        self.ready = False

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "model": self.model, "ready": False}

    def forget(self) -> None:
        """Begin without words."""
        if not self.ready:
            self.encoder_a = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=self.tokens, special_tokens={})
            self.encoder_b = own = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            pieces = map(own.id_to_piece, range(own.vocab_size()))
            self.bytes_a = {k: x for x, k in self.tokens.items()}
            self.bytes_b = [bytes([int(x[3:5], 16)]) if own.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(pieces)]
            self.sizes_a = np.zeros(max(self.bytes_a, default=0) + 1, np.int64)
            self.sizes_a[list(self.bytes_a)] = [len(x) for x in self.bytes_a.values()]
            self.sizes_b = np.array([len(x) for x in self.bytes_b])
            self.names = list(map(str, range(max(len(self.sizes_a), len(self.sizes_b)))))
            self.ready = True
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)  # tokens of both kinds, groups and links of each word; 0 if a tokenizer changes it
        self.links = np.zeros(0, np.int64)  # of all words, one after another
        self.usual, self.usual_by = np.zeros((0, 2), np.int64), None  # what pair counts say of each word's links

    def make_room(self) -> None:
        """Begin anew if too many words are held. What earlier tasks of this process learned is kept until then."""
        if not self.ready or len(self.known) > REMEMBERED:
            self.forget()

    def _align(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode and align words as one text."""
        text = " ".join(words)
        raw = f" {text}".encode()
        a, b = self.encoder_a.encode_ordinary(f" {text}"), self.encoder_b.encode(text)
        if b"".join(map(self.bytes_a.__getitem__, a)) != raw or b"".join(map(self.bytes_b.__getitem__, b)) != raw:
            if len(words) > 1:
                raise ValueError("a tokenizer changes ordinary words")
            self.groups.append("")
            return np.zeros((1, 4), np.int64), np.zeros(0, np.int64)
        ids_a, ids_b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        left, right, closes = aligned(ends_a.tolist(), ends_b.tolist())
        last = np.flatnonzero(closes)
        stops_a, stops_b = left[last] + 1, right[last] + 1
        names = self.names
        written = [f"{names[x]}|{names[y]}" for x, y in zip(ids_a[stops_a - 1].tolist(), ids_b[stops_b - 1].tolist(), strict=True)]
        for g in np.flatnonzero(np.diff(last, prepend=-1) > 1).tolist():  # groups of more than one link
            p, r = (stops_a[g - 1], stops_b[g - 1]) if g else (0, 0)
            written[g] = f"{','.join([names[x] for x in a[p : stops_a[g]]])}|{','.join([names[x] for x in b[r : stops_b[g]]])}"
        ends = np.cumsum([len(x) for x in (words if text.isascii() else [x.encode() for x in words])]) + np.arange(1, len(words) + 1)
        groups_at = np.searchsorted(ends_a[stops_a - 1], ends) + 1
        at = np.stack([stops_a[groups_at - 1], stops_b[groups_at - 1], groups_at, last[groups_at - 1] + 1], 1)
        self.groups.extend([";".join(written[p:q]) for p, q in zip([0, *groups_at.tolist()], groups_at.tolist(), strict=False)])
        return np.diff(at, axis=0, prepend=0), ids_a[left] << 32 | ids_b[right]

    def numbers(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of the texts, one after another, and how many words each text has."""
        split = [x.split(" ") if x else [] for x in texts]
        every, alone = set().union(*split), set()
        uneven = {x for x in every if not x or x[0].isspace()}  # they come after a blank that begins no word
        if uneven:
            for k, text in enumerate(texts):
                if not uneven.isdisjoint(split[k]):
                    split[k] = WORD_START.split(text)
                    alone.update(split[k])
            every = set().union(*split)
        new = [x for x in every if x not in self.known]
        even = [x for x in new if "▁" not in x and x not in alone]
        runs = [even[k : k + JOINED] for k in range(0, len(even), JOINED)]
        if len(even) < len(new):
            runs += [[x] for x in new if "▁" in x or x in alone]
        learned = [(self.counts, self.links)]
        for words in runs:
            self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
            learned.append(self._align(words))
        self.counts, self.links = (np.concatenate(x) for x in zip(*learned, strict=True))
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64), np.array([len(x) for x in split], np.int64)

    def judge(self, pair_counts: PairCounts) -> None:
        """Bring ``usual`` up to date: for each word, the links with the highest count and the sum of all counts."""
        if self.usual_by != pair_counts.key:
            self.usual, self.usual_by = self.usual[:0], pair_counts.key
        new = self.counts[len(self.usual) :, 3]
        self.usual = np.concatenate([self.usual, per_text(pair_counts.of(self.links[len(self.links) - new.sum() :]), new)])


def per_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive values, so many for each text."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


def unchanged(words: Words, numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which texts both tokenizers give back as they are."""
    return per_text((words.counts[numbers, 0] == 0).astype(np.int64), sizes) == 0


def linked_pairs(documents: DataFrame, shared: Broadcast, text: str = "text") -> DataFrame:
    """``a``, ``b`` and ``n``: how many links of the whole corpus hold the token ids a and b linked; ``shared`` holds ``Words``."""

    def totals(own: Words, times: np.ndarray) -> pa.RecordBatch:
        pairs, where = np.unique(own.links, return_inverse=True)
        n = np.bincount(where, np.repeat(times, own.counts[:, 3]), len(pairs)).astype(np.int64)
        pairs, n = pairs[n > 0], n[n > 0]
        return pa.RecordBatch.from_pydict({"a": (pairs >> 32).astype(np.int32), "b": pairs.astype(np.int32), "n": n})

    def run(batches):
        own, times = shared.value, np.zeros(0, np.int64)
        own.make_room()
        for batch in batches:
            for k in range(0, len(batch), SLICE):
                if len(own.known) > REMEMBERED:
                    yield totals(own, times)
                    own.make_room()
                    times = np.zeros(0, np.int64)
                numbers, sizes = own.numbers(batch["text"].slice(k, SLICE).to_pylist())
                numbers = numbers[np.repeat(unchanged(own, numbers, sizes), sizes)]
                seen = np.bincount(numbers, minlength=len(own.groups))
                seen[: len(times)] += times
                times = seen
        yield totals(own, times)

    pairs = documents.select(F.col(f"`{text}`").alias("text")).mapInArrow(run, "a int, b int, n long")
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))


class PairCounts:
    """Counts of linked token ids, and whether each is the highest of its id of the second tokenizer."""

    def __init__(self, rows: pa.Table):
        self.key = uuid.uuid4().hex
        pairs = rows["a"].to_numpy().astype(np.int64) << 32 | rows["b"].to_numpy()
        order = np.argsort(pairs)
        self.pairs, self.n, self.best = pairs[order], rows["n"].to_numpy()[order], rows["best"].to_numpy()[order]

    def of(self, links: np.ndarray) -> np.ndarray:
        """For each link, 1 if its count is the highest, and the count; 0 for pairs that are not held."""
        if not len(self.pairs):
            return np.zeros((len(links), 2), np.int64)
        at = np.minimum(np.searchsorted(self.pairs, links), len(self.pairs) - 1)
        return np.stack([self.best[at], self.n[at]], 1) * (self.pairs[at] == links)[:, None]


TOTALS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_texts(documents: DataFrame, words: Words, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token groups of every whole text, and how usual its links are in the corpus.

    One row per row of ``documents``: ``doc_id``; ``groups``, the ids of both
    tokenizers written as ``a1,a2|b1;a3|b2,b3``; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``n_best``, the links that are as frequent in the corpus as any
    other of their second id; and ``count_sum``, the corpus counts of all links
    added up. Texts that are null, empty or changed by a tokenizer have no
    tokens: empty ``groups``, and zeros.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    most = F.max("n").over(Window.partitionBy("b"))
    shared = spark.sparkContext.broadcast(words)
    pairs = linked_pairs(documents, shared, text).withColumn("best", (F.col("n") == most).cast("long")).checkpoint()
    turns = -(-max(1, pairs.count()) // PAIRS)
    rows = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), *[F.lit(0).cast("long").alias(x) for x in TOTALS[4:]])
    for turn in range(turns):
        counts = spark.sparkContext.broadcast(PairCounts(pairs.where(F.col("b") % turns == turn).toArrow()))
        last = turn == turns - 1
        schema = T.StructType([rows.schema["doc_id"]]).add("groups" if last else "text", "string")
        for name in TOTALS if last else TOTALS[4:]:
            schema = schema.add(name, "long")
        rows = rows.mapInArrow(_looked_up(shared, counts, schema.names), schema)
        if not last:
            rows = rows.checkpoint()
    return rows


def _looked_up(shared, counts, names: list[str]):
    """Adds what one turn's pair counts say of the links; the last turn also writes the groups."""

    def run(batches):
        own = shared.value
        for batch in batches:
            for k in range(0, len(batch), SLICE):
                part = batch.slice(k, SLICE)
                own.make_room()
                numbers, sizes = own.numbers(part["text"].to_pylist())
                own.judge(counts.value)
                held = unchanged(own, numbers, sizes)
                sums = per_text(np.concatenate([own.counts[numbers], own.usual[numbers]], 1), sizes) * held[:, None]
                sums[:, 4:] += np.stack([part["n_best"].to_numpy(), part["count_sum"].to_numpy()], 1)
                columns = {"doc_id": part["doc_id"], "text": part["text"]} | {x: pa.array(sums[:, c]) for c, x in enumerate(TOTALS)}
                if "groups" in names:
                    ends = np.cumsum(sizes).tolist()
                    written = [own.groups[x] for x in numbers.tolist()]
                    columns["groups"] = pa.array([";".join(written[e - n : e]) if h else "" for e, n, h in zip(ends, sizes.tolist(), held.tolist(), strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([columns[x] for x in names], names)

    return run


def alignment_query(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Align the tokens of every document by two public tokenizers, with a digest of its groups."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PIECE_FILE), "rb") as file:
        words = Words(byte_level_tokens(os.path.join(folder, BYTE_FILE)), file.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_texts(spark.read.parquet(f"{root}/documents.parquet"), words).select(
        "doc_id", *TOTALS, digest.alias("groups_sha256")
    )
