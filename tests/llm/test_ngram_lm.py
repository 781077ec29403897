"""The word-pair model against counts taken in plain Python, on small texts made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm import ngram_lm


def made_up_rows(seed, documents=80):
    rng = random.Random(seed)
    words = ["the", "The", "of", "é", "É", "x" * 700, *[f"w{k}" for k in range(60)]]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "Unheard of")]
    return rows + [(i, "\t ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(4, documents)]


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def scored(spark, rows, learn):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    return {r.doc_id: r for r in ngram_lm.score_texts(df, learn).collect()}


def test_counts_and_base_score_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("spokewise.llm.words.BLOCK_BYTES", 4000)
    rows = made_up_rows(1)
    got = scored(spark, rows, F.col("doc_id") % 4 > 0)
    seen = Counter(t for i, text in rows if i % 4 for t in tokens(text))
    total = sum(seen.values())
    assert len(got) == len(rows)
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(t in seen for t in own), total)
        assert got[i].base_score == pytest.approx(base, abs=1e-8)


@pytest.mark.parametrize(("split_at", "block_bytes"), [(200_000, 4_000_000), (5, 4_000_000), (200_000, 3000), (5, 3000)])
def test_score_equals_the_formula(spark, monkeypatch, split_at, block_bytes):
    monkeypatch.setattr(ngram_lm, "SPLIT_AT", split_at)
    monkeypatch.setattr("spokewise.llm.words.BLOCK_BYTES", block_bytes)
    rows = made_up_rows(2)
    got = scored(spark, rows, F.col("doc_id") % 4 > 0)
    learned = [tokens(text) for i, text in rows if i % 4]
    counts = Counter(t for own in learned for t in own)
    pairs = Counter(p for own in learned for p in zip([None, *own], own, strict=False))
    fresh = Counter(v for v, _ in pairs)
    total = sum(counts.values())
    for i, text in rows:
        own, score = tokens(text), 0.0
        for v, w in zip([None, *own], own, strict=False):
            a = ngram_lm.NEW_WORD_SHARE * fresh[v] / counts[v] if counts[v] else 1
            score += math.log10((1 - a) * pairs[v, w] / max(1, counts[v]) + a * (counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        assert got[i].score == pytest.approx(score, abs=len(own) / ngram_lm.STEPS_PER_DECADE + 1e-5)


def test_repeated_sentence_gains_in_unseen_text(spark):
    rng = random.Random(3)
    sentence = " ".join(f"s{k}" for k in range(30))
    filler = lambda: " ".join(f"f{rng.randrange(500)}" for _ in range(40))
    rows = [(i, f"{filler()} {sentence} {filler()}") for i in range(1, 40)] + [(0, sentence)]
    got = scored(spark, rows, F.col("doc_id") > 0)
    assert got[0].score > got[0].base_score + 30


def test_nothing_to_learn_and_empty_table(spark):
    got = scored(spark, [(1, "a b"), (None, "c"), (1, "a b")], F.lit(False))
    assert {(r.n_known, r.train_tokens, r.score) for r in got.values()} == {(0, 0, 0.0)}
    assert scored(spark, [], F.lit(True)) == {}


def test_trie_answers_only_learned_pairs():
    trie = ngram_lm.Trie(np.array([3, 3, 9], np.uint64), np.array([1, 8, 1], np.uint64), np.array([1, 3, 2]), np.array([0.25, 0.25, 0.5]))
    got = trie.steps(np.array([3, 3, 3, 9, 9, 1, 20], np.uint64), np.array([1, 8, 2, 1, 8, 1, 99], np.uint64))
    assert (got > 0).tolist() == [True, True, False, True, False, False, False]
    assert 10.0 ** ((1 - int(got[1])) / ngram_lm.STEPS_PER_DECADE) == pytest.approx(0.75, rel=1e-3)
