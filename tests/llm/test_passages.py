"""Passage removal against a brute-force version on small texts made up for the tests."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm import passages


def brute_force(rows, window):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def made_up_rows(seed, documents=60):
    rng = random.Random(seed)
    word = lambda: rng.choice(["ä", "b", "cc", "δd", "e" * 600]) + str(rng.randrange(400))
    shared = [[word() for _ in range(rng.randrange(45, 90))] for _ in range(4)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one")]
    for i in range(4, documents):
        parts = [word() for _ in range(rng.randrange(120))]
        for p in rng.sample(shared, rng.randrange(3)):
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = p
        rows.append((i, rng.choice([" ", "\n ", "  "]).join(parts)))
    rows += [(documents + k, rows[k + 5][1]) for k in range(6)]
    return rows


def test_equals_brute_force(spark):
    for seed in range(3):
        rows = made_up_rows(seed)
        df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.repeated_passages(df).collect()}
        assert got == brute_force(rows, 50)


def test_other_windows_and_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("spokewise.llm.words.BLOCK_BYTES", 3000)
    rows = made_up_rows(7)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for window in (9, 20, 50, 80):
        got = {r.doc_id: (r.n_words, r.n_removed) for r in passages.remove_repeated_passages(df, window).collect()}
        assert got == {i: x[:2] for i, x in brute_force(rows, window).items()}


def test_keeps_other_columns_and_untouched_texts(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(1, long + "\n\nend", 5, "x"), (2, "a  b\n" + long + "\n c ", None, "y"), (None, long, 7, None), (1, long, 8, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words int, block string")
    got = {(r.doc_id, r.block): (r.text, r.n_words, r.n_removed) for r in passages.remove_repeated_passages(df).collect()}
    assert got[(1, "x")] == (rows[0][1], 61, 0)
    assert got[(1, "z")] == (long, 60, 0)
    assert got[(2, "y")] == ("a  b\nc ", 63, 60)
    assert got[(None, None)] == ("", 60, 60)


def test_empty_table(spark):
    assert passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.sampled_from(sorted(passages.COVERS)))
def test_covers_hold_every_distance(period):
    cover = passages.COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
