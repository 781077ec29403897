"""Counts after edits against a full encoding of the edited text; texts and edits are made up for the tests."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm import bpe, token_counts

ALPHABET = "ab'relsdtvm 0\n\t.é🙂"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


def check(text, changes, vocabulary):
    counted = token_counts.CountedText(text, *token_counts.count_all([text], vocabulary)[0])
    for at, removed, inserted in changes:
        counted.edit(at, removed, inserted, vocabulary)
        at = min(at, len(text))
        text = text[:at] + inserted + text[at + removed :]
        assert counted.text == text
        assert counted.tokens[1] == len(vocabulary.encode([text])[0])
        assert counted.chars[1] == len(text)
    return counted


changes = st.lists(st.tuples(st.integers(0, 300), st.integers(0, 80), st.text(ALPHABET, max_size=30)), min_size=1, max_size=6)


@settings(max_examples=600, deadline=None)
@given(text=st.text(ALPHABET, max_size=300), changes=changes)
def test_small_edits(text, changes, vocabulary):
    check(text, changes, vocabulary)


def test_long_texts_encode_only_what_an_edit_touches(vocabulary):
    rng = random.Random(1)
    text = " ".join(rng.choice(["of", "the", "it's", "12", "\n", "strange"]) for _ in range(20_000))
    edits = [(rng.randrange(len(text)), rng.randrange(20), "new 're ") for _ in range(50)]
    assert check(text, edits, vocabulary).encoded < 50 * 2000
    check(text, [(5000, 10, text), (0, 200_000, "x"), (1, 0, text)], vocabulary)


def test_in_spark(spark, vocabulary):
    rows = [(1, "one two", [(3, 0, " and a half")], "x"), (2, None, [(0, 5, "new")], "y"), (3, None, None, "z"), (4, "", [None, (None, None, None)], None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>, tree string")
    counted = token_counts.count_tokens(df, vocabulary)
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {1: 2, 2: 0, 3: 0, 4: 0}
    got = {r.doc_id: r for r in token_counts.apply_edits(counted, vocabulary).collect()}
    assert {k: r.text for k, r in got.items()} == {1: "one and a half two", 2: "new", 3: None, 4: ""}
    assert all(r.n_tokens == len(vocabulary.encode([r.text])[0]) for r in got.values())
