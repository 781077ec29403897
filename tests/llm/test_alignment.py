"""Token alignment against whole texts encoded and compared byte by byte, on texts made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from spokewise.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def words():
    with open(os.path.join(FOLDER, alignment.PIECE_FILE), "rb") as file:
        return alignment.Words(alignment.byte_level_tokens(os.path.join(FOLDER, alignment.BYTE_FILE)), file.read())


@pytest.fixture(scope="module")
def plainly():
    """(groups, links) of a whole text by the two tokenizers' own libraries; None if one of them changes the text."""
    first = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECE_FILE))
    own = {k: x for x, k in alignment.byte_level_tokens(os.path.join(FOLDER, alignment.BYTE_FILE)).items()}

    def piece(k):
        name = second.id_to_piece(k)
        return bytes([int(name[3:5], 16)]) if second.is_byte(k) else name.replace("▁", " ").encode()

    def align(text):
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        spread = [[(n, k) for n, k in enumerate(ids) for _ in named(k)] for ids, named in ((a, own.__getitem__), (b, piece))]
        raw = (" " + text).encode()
        if not text or b"".join(map(own.__getitem__, a)) != raw or b"".join(map(piece, b)) != raw:
            return None
        groups, links = [([], [])], []
        for at, (x, y) in enumerate(zip(*spread, strict=True)):
            if at and spread[0][at - 1] != x and spread[1][at - 1] != y:
                groups.append(([], []))
            for side, token in zip(groups[-1], (x, y), strict=True):
                if token not in side:
                    side.append(token)
            if (x, y) not in links[-1:]:
                links.append((x, y))
        written = ";".join("|".join(",".join(str(k) for _, k in side) for side in g) for g in groups)
        return written, [(x[1], y[1]) for x, y in links], len(a), len(b), len(groups)

    return align


ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b c", " \n", "\n", "a \n b", "a\n\n  b", "x\ty \t z", "▁", "a ▁b c", "a▁ b", "<|endoftext|> x",
    "<s> </s> <unk>", "don't we'll", "日本語 テスト 한국어", "é é  x   y z", "\x00 \x1c \x1f a", "👩‍👩‍👧 🙂🙂 x", "1234 56,789.0", "x" * 3000, "  " * 500 + "x",
    "a\r\nb;\r c", "﻿a ​ b", "ａｂ ﬁ Ⅳ",
]


def test_equals_whole_texts(spark, words, plainly, monkeypatch):
    rng = random.Random(1)
    letters = ["th", "e", "ing", "Q", ".", ",", " ", " ", " ", "\n", "ö", "12", "-", "'s", "日", "tion"]
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(1, 80))) for _ in range(150)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected = [plainly(x) if x is not None else None for x in texts]
    counts = Counter(pair for own in expected if own for pair in own[1])
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    monkeypatch.setattr(alignment, "PAIRS", 300)
    for remembered in (600_000, 20):
        monkeypatch.setattr(alignment, "REMEMBERED", remembered)
        got = {r.doc_id: r for r in alignment.align_texts(documents, words).collect()}
        assert len(got) == len(texts)
        for k, own in enumerate(expected):
            row = got[k]
            if own is None:
                assert tuple(row)[1:] == ("", 0, 0, 0, 0, 0, 0), texts[k]
                continue
            written, links, *sizes = own
            assert row.groups == written, texts[k]
            assert [row.n_a, row.n_b, row.n_groups] == sizes and row.n_links == len(links)
            assert row.n_best == sum(counts[x] == most[x[1]] for x in links)
            assert row.count_sum == sum(counts[x] for x in links)


def test_stretches_of_any_length():
    rng = np.random.default_rng(2)
    for _ in range(200):
        size = int(rng.integers(1, 200))
        share = rng.random(2)
        a, b = ([*np.flatnonzero(rng.random(size) < x).tolist(), size] for x in share)
        if rng.random() < 0.3:
            b = a
        left, right, closes = alignment.aligned(a, b)
        every = sorted(set(a) | set(b))
        assert list(zip(left, right, strict=True)) == [(sum(x < e for x in a), sum(x < e for x in b)) for e in every]
        assert [e for e, last in zip(every, closes, strict=True) if last] == sorted(set(a) & set(b))


def test_empty_table_and_repeated_rows(spark, words):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    rows = alignment.align_texts(documents, words).collect()
    assert len(rows) == 3 and len({tuple(r) for r in rows}) == 2
    assert alignment.align_texts(documents.limit(0), words).count() == 0
