"""Phrases against counts of all word runs taken in plain Python, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from spokewise.llm import collocations


def plainly(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        held = {x for x, n in f.items() if len(x) > 1 and n >= least}
        inside = {y[i:j] for y in held for i in range(len(y)) for j in range(i + 2, len(y) + 1) if j - i < len(y) and 100 * f[y] >= 80 * f[y[i:j]]}
        scored = []
        for x in held - inside:
            score, _, left, right = min((2_000_000 * f[x] // (f[x[:k]] + f[x[k:]]), k, f[x[:k]], f[x[k:]]) for k in range(1, len(x)))
            scored.append((-score, -f[x], " ".join(x).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, totals[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up_rows(documents=300):
    rng = random.Random(1)
    phrases = ["New York City", "as well as", "é É è", "in the, end", "a b c d e f", "the\tthe the the the", "x" * 600 + " y"]
    words = [f"w{k}" for k in range(12)] + ["the", "of", "|"]
    text = lambda: "".join(rng.choice([rng.choice(phrases), *rng.choices(words, k=4)]) + rng.choice([" ", " ", " ", ". ", "\n", "  "]) for _ in range(30))
    rows = [(i, text(), rng.choice(["en", "en", "fr", None, "und"])) for i in range(documents)]
    return rows + [(None, text(), "en"), (None, text(), "en"), (900, None, "de"), (901, "", "en"), (902, " .,", "es"), rows[0]]


@pytest.mark.parametrize(("block_bytes", "rows_per_part", "top"), [(4_000_000, 1_000_000, 2000), (6000, 150, 40)])
def test_equals_plain_counts(spark, monkeypatch, block_bytes, rows_per_part, top):
    monkeypatch.setattr("spokewise.llm.words.BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(collocations, "ROWS_PER_PART", rows_per_part)
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    got = collocations.collocations(collocations.frequent_runs(documents, least=6), top)
    expected = plainly(rows, 6, top)
    assert len(expected) > 100
    assert sorted(map(tuple, got.collect())) == expected


def test_products_beyond_64_bits(spark):
    n = 40_000_000_000_000
    runs = spark.createDataFrame([("en", [], 9 * n), ("en", ["a"], 2 * n), ("en", ["b"], n + 1), ("en", ["a", "b"], n)], "lang string, words array<string>, f long")
    assert [r.score for r in collocations.collocations(runs).collect()] == [2_000_000 * n // (3 * n + 1)]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    assert collocations.collocations(collocations.frequent_runs(documents)).count() == 0
    assert collocations.collocations(collocations.frequent_runs(documents.limit(0))).count() == 0
