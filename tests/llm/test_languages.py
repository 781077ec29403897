"""Language prediction against counts taken in plain Python, on texts made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from spokewise.llm import languages

SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["ché", "ou", "la"], "cc": ["дом", "лес", "mi"]}


def made_up(language, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))).capitalize() for _ in range(words)) + ", 12!"


def plain_runs(text):
    """Runs of 1 to 4 characters with a border, written as a blank, at most first or last."""
    marked = f" {''.join(c if c.isalpha() else ' ' for c in text.lower())} "
    runs = Counter()
    for size in range(1, languages.SIZES + 1):
        for k in range(len(marked) - size + 1):
            own = marked[k : k + size]
            if own.strip() and " " not in own[1:-1]:
                runs[own] += 1
    return runs


def test_equals_plain_naive_bayes(spark):
    rng = random.Random(1)
    learned = [(made_up(x, rng.randrange(5, 40), rng), x) for x in SYLLABLES for _ in range(30)]
    model = languages.learn_languages(spark.createDataFrame(learned, "text string, lang string").repartition(3))
    counts = {x: Counter() for x in SYLLABLES}
    for text, language in learned:
        counts[language].update(plain_runs(text))
    tests = ["mi", "ou mi mi", "Kalomi ché", "Лес mi", *[made_up(x, 3, rng) for x in SYLLABLES]]
    names, scores = model.predict(tests)
    for text, name, score in zip(tests, names, scores, strict=True):
        logs = {
            x: math.log(1 / 3) + sum(
                n * math.log((own[run] + languages.SMOOTHING) / (own.total() + languages.SMOOTHING * languages.COLUMNS))
                for run, n in plain_runs(text).items()
            ) / languages.SIZES
            for x, own in counts.items()
        }
        best = max(logs, key=logs.get)
        assert name == best
        assert score == pytest.approx(1 / sum(math.exp(v - logs[best]) for v in logs.values()), abs=1e-3)


def test_runs_do_not_depend_on_neighbours_or_sections(monkeypatch):
    texts = ["Ab, c", "", None, "é" * 50, "x y  z", "12"]

    def tables():
        out = np.zeros((len(texts), 1025), np.int64)
        for at, owners, starts in languages.hashed_runs(texts, 1024):
            for owner, a, b in zip(owners, starts, [*starts[1:], len(at)], strict=True):
                out[owner] += np.bincount(at[a:b], minlength=1025)
        return out[:, :-1]

    whole = tables()
    assert whole.sum(1).tolist() == [plain_runs(x or "").total() for x in texts]
    monkeypatch.setattr(languages, "SECTION", 7)
    assert (tables() == whole).all()


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, made_up(x, 12, rng), x) for i, x in enumerate(["aa", "bb", "cc"] * 60)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, " 12 !\n", None), (None, "ché ou", None), (903, "kalo" * 100_000, None), (0, rows[0][1], None)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").repartition(4)
    model = languages.learn_languages(documents.where("doc_id % 2 = 0"))
    got = languages.predict_languages(documents, model).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r.lang_pred for r in got}
    assert [by_id[k] for k in (900, 901, 902, None, 903)] == ["und", "und", "und", "bb", "aa"]
    assert np.mean([by_id[i] == x for i, _, x in rows if i % 2]) > 0.95


def test_nothing_to_learn_many_languages_and_empty_table(spark, monkeypatch):
    documents = spark.createDataFrame([(1, "a", None), (2, None, "x")], "doc_id long, text string, lang string")
    model = languages.learn_languages(documents)
    assert {(r.lang_pred, r.score) for r in languages.predict_languages(documents, model).collect()} == {("und", 0.0)}
    assert languages.predict_languages(documents.limit(0), model).count() == 0
    monkeypatch.setattr(languages, "MATRIX", 1 << 12)
    many = spark.createDataFrame([(chr(97 + k) * 9, f"l{k}") for k in range(20)], "text string, lang string")
    assert languages.learn_languages(many).predict(["bbbb"])[0] == ["l1"]
    monkeypatch.setattr(languages, "LANGUAGES", 10)
    with pytest.raises(ValueError, match="more than 10"):
        languages.learn_languages(many)
