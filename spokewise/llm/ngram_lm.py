"""A word-pair language model of the corpus in sharded Elias-Fano tries, and the log-probability of every text.

The probability of a word after another interpolates the pair's share of its
context with the word's own share:

    P(w | v) = (1 - a(v)) * count(v w) / count(v) + a(v) * (count(w) + 0.5) / (N + 0.5 * (V + 1))

``a(v)`` is how often the context goes on with a word that is new to it in the
whole corpus, so contexts that say little about the next word give way
to the word's share. For every context the probabilities sum to 1 over all
words and one unseen word.

Neither the counts nor the model fit one machine for a large corpus, so they
never meet in one place. Blocks of documents first ask the shards that own
their distinct words for counts, then the shards that own their distinct pairs
for the pairs' shares and the number of different next words of each context.
A pair shard gathers the counts of its contexts from all
blocks in a trie: sorted contexts, monotone pointers to their next words, the
next words relative to their context, and 16-bit log-probabilities. Contexts
too frequent for one shard are dealt over several by their next word; a block
asks all of these and adds up their numbers of next words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.elias_fano import EliasFano, mapped
from spokewise.llm.words import (
    block_count,
    block_of,
    lower_ascii,
    mixed,
    pack,
    shard_slices,
    text_bytes,
    unpack,
    word_hashes,
    word_spans,
)

END = np.uint64(0xE7037ED1A0B428DB)  # stands for the end of a text, and as context for the beginning of one
NEW_WORD_SHARE = 0.9  # of the observed rate of new next words that goes to the word's own share
SPLIT_AT = 200_000  # occurrences of a context for each shard it is dealt over
STEPS_PER_DECADE = 4096  # of a quantised log10 probability; rounding is downwards, so that sums stay below 1

ASKED = "step int, shard int, block int, keys binary, nexts binary, counts binary, weights binary"
ANSWERED = "step int, shard int, block int, ids binary, counts binary, fresh binary, tokens long, words long"


class Block:
    """The tokens of a block's documents, numbered by their place among the block's distinct tokens."""

    def __init__(self, table: pa.Table):
        table = table.take(pc.sort_indices(table.select(["id", "text"]), [("id", "ascending"), ("text", "ascending")]))
        self.table = table
        data, texts = text_bytes(table["text"])
        data = lower_ascii(data)
        starts, ends, firsts = word_spans(data, texts)
        counts = np.diff(firsts) + 1
        self.counts, self.firsts = counts, np.concatenate([[0], np.cumsum(counts)])
        tokens = np.full(self.firsts[-1], END, np.uint64)
        tokens[np.arange(len(starts)) + np.repeat(np.arange(len(counts)), counts - 1)] = word_hashes(data, starts, ends)
        self.words, self.tokens = np.unique(tokens, return_inverse=True)
        self.learned = np.repeat(table["learn"].combine_chunks().to_numpy(zero_copy_only=False).astype(bool), counts)
        # A text begins after the end of another one.
        self.contexts = np.roll(self.tokens, 1)
        self.contexts[self.firsts[:-1]] = np.searchsorted(self.words, END)

    def pairs(self) -> tuple[np.ndarray, ...]:
        """Each distinct (context, token) of the block, its learned count, and the pair of every token."""
        size = np.uint64(len(self.words))
        keys, where = np.unique(self.contexts.astype(np.uint64) * size + self.tokens.astype(np.uint64), return_inverse=True)
        learned = np.bincount(where[self.learned], minlength=len(keys))
        return (keys // size).astype(np.int64), (keys % size).astype(np.int64), learned, where


def asked(step: int, block: int, cuts: list, keys: np.ndarray, nexts: np.ndarray | None, counts: np.ndarray, weights: np.ndarray | None) -> pa.Table:
    part = lambda values: pa.array([pack(values[a:b]) if values is not None else None for _, a, b in cuts], pa.binary())
    return pa.table(
        {
            "step": pa.array([step] * len(cuts), pa.int32()),
            "shard": pa.array([s for s, _, _ in cuts], pa.int32()),
            "block": pa.array([block] * len(cuts), pa.int32()),
            "keys": part(keys),
            "nexts": part(nexts),
            "counts": part(counts.astype(np.uint32)),
            "weights": part(weights),
        }
    )


def joined(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *(unpack(x, dtype) for x in table[column].to_pylist() if x is not None)])


def replied(table: pa.Table, sizes: list[int], ids: np.ndarray | None, counts: np.ndarray, fresh: list[np.ndarray] | None, tokens: int = 0, words: int = 0) -> pa.Table:
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    part = lambda values: pa.array([pack(values[a:b]) if values is not None else None for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())
    once = lambda value: pa.array([value, *[0] * (len(sizes) - 1)], pa.int64())  # a shard's totals stand on one of its rows
    out = table.select(["step", "shard", "block"])
    new = pa.array([pack(x) for x in fresh] if fresh is not None else [None] * len(sizes), pa.binary())
    for name, column in (("ids", part(ids)), ("counts", part(counts)), ("fresh", new), ("tokens", once(tokens)), ("words", once(words))):
        out = out.append_column(name, column)
    return out


def count_words(shards: int):
    """Totals of each word over all blocks, with a number for each word that was learned."""

    def count(table: pa.Table) -> pa.Table:
        parts = [unpack(x, np.uint64) for x in table["keys"].to_pylist()]
        words, where = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.bincount(where, joined(table, "counts", np.uint32), len(words)).astype(np.int64)
        known = counts > 0
        ids = np.where(known, np.cumsum(known) * shards + table["shard"][0].as_py(), 0).astype(np.uint64)
        return replied(table, [len(x) for x in parts], ids[where], counts.astype(np.uint64)[where], None, int(counts.sum()), int(known.sum()))

    return count


class Trie:
    """Learned pairs of some contexts with quantised log-probabilities."""

    def __init__(self, contexts: np.ndarray, nexts: np.ndarray, counts: np.ndarray, of: np.ndarray):
        self.width = np.uint64(nexts.max() + np.uint64(1)) if len(nexts) else np.uint64(1)
        distinct, place = np.unique(contexts, return_inverse=True)
        keys, first, where = np.unique(place.astype(np.uint64) * self.width + nexts, return_index=True, return_inverse=True)
        share = np.bincount(where, counts, len(keys)) * of[first]
        self.contexts = EliasFano(distinct)
        self.pointers = EliasFano(np.searchsorted(keys, np.arange(len(distinct) + 1).astype(np.uint64) * self.width).astype(np.uint64))
        self.nexts = EliasFano(keys)
        steps = np.ceil(-np.log10(np.clip(share, 1e-15, 1)) * STEPS_PER_DECADE)
        self.logs = mapped((steps + 1).astype(np.uint16))

    def steps(self, contexts: np.ndarray, nexts: np.ndarray) -> np.ndarray:
        """The quantised log-probability of each pair plus 1, or 0 for pairs that were not learned."""
        out = np.zeros(len(contexts), np.uint16)
        at, found = self.contexts.successor(contexts)
        rows = np.flatnonzero(found & (nexts < self.width))
        at = at[rows]
        place, found = self.nexts.successor(
            at.astype(np.uint64) * self.width + nexts[rows],
            self.pointers.get(at).astype(np.int64),
            self.pointers.get(at + 1).astype(np.int64),
        )
        out[rows[found]] = self.logs[place[found]]
        return out

    def fresh(self, contexts: np.ndarray) -> np.ndarray:
        """How many different next words each context has here."""
        out = np.zeros(len(contexts), np.uint32)
        at, found = self.contexts.successor(contexts)
        out[found] = self.pointers.get(at[found] + 1) - self.pointers.get(at[found])
        return out


def look_up_pairs(table: pa.Table) -> pa.Table:
    """Build the shard's trie from the learned pairs of all blocks, then answer every block from it."""
    parts = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()]
    contexts, nexts, counts = np.concatenate(parts), joined(table, "nexts", np.uint64), joined(table, "counts", np.uint32)
    shares = joined(table, "weights", np.uint32).view(np.float32)
    learned = counts > 0
    trie = Trie(contexts[learned], nexts[learned], counts[learned], shares[learned])
    fresh = [trie.fresh(x[np.diff(x, prepend=np.uint64(0)) > 0]) for x in parts]
    return replied(table, [len(x) for x in parts], None, trie.steps(contexts, nexts), fresh)


def fresh_share(counts: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """a(v) of the module's formula; 1 for contexts that were never learned."""
    return np.where(counts > 0, NEW_WORD_SHARE * fresh / np.maximum(counts, 1), 1.0)


def score_texts(documents: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each whole text under a model of the texts for which ``learn`` is true.

    A text's tokens are its words, with A-Z lower-cased, and one end; a null
    text is an empty one. One row per row of ``documents``: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that were learned), ``train_tokens`` (all
    learned tokens), ``base_score`` (the log10 probability by the words' own
    shares alone) and ``score``. With nothing to learn from, all tokens are
    unseen.
    """
    blocks = block_count(documents, text)
    shards = max(1, blocks // 2)
    dealt = documents.select(
        block_of(F.col(f"`{doc_id}`"), blocks).alias("block"),
        F.col(f"`{doc_id}`").alias("id"),
        F.col(f"`{text}`").alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )

    def ask_words(table: pa.Table) -> pa.Table:
        block = Block(table)
        counts = np.bincount(block.tokens[block.learned], minlength=len(block.words))
        return asked(0, table["block"][0].as_py(), shard_slices(block.words, shards), block.words, None, counts, None)

    def known(replies: pa.Table) -> tuple[np.ndarray, ...]:
        rows = replies.filter(pc.equal(replies["step"], 0)).sort_by("shard")
        return tuple(joined(rows, c, np.uint64) for c in ("ids", "counts"))

    def placed(block: Block, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """The block's pairs with a learned context in the order of their shards, contexts and next words.

        Every shard of a context is asked, as each knows only its own next words;
        a request without a pair of the block has the pair number -1.
        """
        contexts, nexts, learned, where = block.pairs()
        rows = np.flatnonzero(ids[contexts] > 0)
        parts = (counts // np.uint64(SPLIT_AT) + np.uint64(1)).astype(np.int64)
        split = np.unique(contexts[rows])
        split = split[parts[split] > 1]
        every = np.repeat(split, parts[split])
        part = np.arange(len(every)) - np.repeat(np.cumsum(parts[split]) - parts[split], parts[split])
        own, w = np.concatenate([contexts[rows], every]), np.concatenate([ids[nexts[rows]], np.zeros(len(every), np.uint64)])
        part = np.concatenate([mixed(w[: len(rows)]) % parts[contexts[rows]].astype(np.uint64), part.astype(np.uint64)])
        rows = np.concatenate([rows, np.full(len(every), -1)])
        v = ids[own]
        shard = (mixed(v + part * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((w, v, shard))
        return rows[order], own[order], v[order], w[order], shard[order], contexts, nexts, learned, where

    def ask_pairs(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(table)
        ids, counts = known(replies)
        rows, own, v, w, shard, _, _, learned, _ = placed(block, ids, counts)
        cuts = np.searchsorted(shard, np.arange(shards + 1)).tolist()
        steps = np.diff(v, prepend=np.uint64(0))
        for a in cuts[:-1]:  # each shard's contexts count from 0
            steps[a : a + 1] = v[a : a + 1]
        share = (1 / np.maximum(counts, 1)).astype(np.float32)[own]
        slices = [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        return asked(1, table["block"][0].as_py(), slices, steps, w, np.where(rows < 0, 0, learned[rows]), share.view(np.uint32))

    def score(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(table)
        ids, counts = known(replies)
        rows, context, _, _, shard, contexts, nexts, _, where = placed(block, ids, counts)
        total, words = replies["n_tokens"][0].as_py(), replies["n_words"][0].as_py()
        own = np.log10(counts + 0.5) - np.log10(total + 0.5 * (words + 1))
        answers = replies.filter(pc.equal(replies["step"], 1)).sort_by("shard")
        steps = np.zeros(len(contexts), np.int64)
        steps[rows[rows >= 0]] = joined(answers, "counts", np.uint16)[rows >= 0]
        first = (np.diff(context, prepend=-1) != 0) | (np.diff(shard, prepend=-1) != 0)
        new = fresh_share(counts, np.bincount(context[first], joined(answers, "fresh", np.uint32), len(counts)))[contexts]
        pair = np.where(steps > 0, 10.0 ** ((1 - steps) / STEPS_PER_DECADE), 0)
        logs = np.log10((1 - new) * pair + new * 10.0 ** own[nexts])
        per_text = lambda values: pa.array(np.add.reduceat(values, block.firsts[:-1]))
        return pa.table(
            {
                "doc_id": block.table["id"],
                "n_tokens": pa.array(block.counts.astype(np.int64)),
                "n_known": per_text((counts > 0)[block.tokens].astype(np.int64)),
                "train_tokens": pa.array([total] * len(table), pa.int64()),
                "base_score": per_text(own[block.tokens]),
                "score": per_text(logs[where]),
            }
        )

    by_block = dealt.groupBy("block")
    words = by_block.applyInArrow(ask_words, ASKED).groupBy("shard").applyInArrow(count_words(shards), ANSWERED)
    pairs = by_block.cogroup(words.groupBy("block")).applyInArrow(ask_pairs, ASKED).groupBy("shard").applyInArrow(look_up_pairs, ANSWERED)
    totals = words.agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words"))
    answers = words.union(pairs).withColumns(
        {"n_tokens": totals.select("tokens").scalar(), "n_words": totals.select("words").scalar()}
    )
    id_type = dealt.schema["id"].dataType.simpleString()
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def text_scores_query(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model learned from four fifths of them; ``held_out`` marks the others."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = lambda doc_id: F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 1
    scored = score_texts(documents, ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
