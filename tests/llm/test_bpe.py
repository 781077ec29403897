"""Encoding against the tiktoken library, and exact round trips, on texts made up for the tests."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.tokens, special_tokens={})


TEXTS = [
    None,
    "",
    "   \n\t ",
    "The cat's 1234 hats, they'll <|endoftext|> sit.",
    "naïve Ωmega \u0000   日本語 🙂🙂 é",
    "a" * 20_000 + "!" * 3000 + " " * 5000,
    "unthinkablyantidisestablishmentarianism" * 30,
]


def test_perfect_hash_gives_every_token_its_own_slot(vocabulary):
    assert all(vocabulary.held[k] for k in range(len(vocabulary.tokens)))
    assert sorted(vocabulary.hash.slots(bpe.hashes_of(vocabulary.held)).tolist()) == list(range(len(vocabulary.tokens)))


@settings(max_examples=400, deadline=None)
@given(text=st.text())
def test_equals_the_library(vocabulary, library, text):
    assert vocabulary.encode([text])[0].tolist() == library.encode_ordinary(text)


@settings(max_examples=600, deadline=None)
@given(text=st.text("aZéÖɏ×÷09 '\t\n\r\x0b\x0c\x1c\x1f\x7f_-.srevmltd", max_size=40))
def test_latin_texts_equal_the_library(vocabulary, library, text):
    assert vocabulary.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_round_trip_in_spark(spark, vocabulary, library):
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    coded = bpe.encode_texts(df, vocabulary)
    rows = bpe.decode_ids(coded, vocabulary).collect()
    assert {r.doc_id: r.ids for r in rows} == {k: library.encode_ordinary(t or "") for k, t in enumerate(TEXTS)}
    assert {r.doc_id: bytes(r.decoded) for r in rows} == {k: (t or "").encode() for k, t in enumerate(TEXTS)}


def test_decodes_null_arrays(spark, vocabulary):
    df = spark.createDataFrame([(1, None), (2, [464]), (3, [])], "doc_id long, ids array<int>")
    assert {r.doc_id: bytes(r.decoded) for r in bpe.decode_ids(df, vocabulary).collect()} == {1: b"", 2: b"The", 3: b""}


def test_query_digests(spark, library, scratch):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in bpe.coded_texts_query(spark, scratch).collect():
        ids = library.encode_ordinary(TEXTS[r.doc_id] or "")
        digest = lambda data: hashlib.sha256(data).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), digest(" ".join(map(str, ids)).encode()), digest((TEXTS[r.doc_id] or "").encode())
        )


def test_small_sets_of_keys():
    for size in (1, 2, 5, 40):
        hashes = bpe.hashes_of([bytes([k]) * 3 for k in range(size)])
        assert np.sort(bpe.PerfectHash(hashes).slots(hashes)).tolist() == list(range(size))
