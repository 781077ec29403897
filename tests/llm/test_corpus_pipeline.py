"""The corpus pipeline on a small table made up for the test."""

import random

import corpus_pipeline


def test_all_stages(spark, scratch):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n))
    shared = prose(60)
    good = [prose(150) for _ in range(150)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(good)]
    rows += [(200 + i, "BUY!! " * 80 + prose(3).upper(), "en", "s", 500) for i in range(60)]
    rows += [(300, good[3], None, None, None), (301, f"{prose(90)} {shared} {prose(90)}", "en", "s", 1), (302, f"{prose(80)}\n{shared} {prose(99)}", "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(r[0], int(r[0] < 200)) for r in rows[:210] if r[0] % 5]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert kept["quality"].keys() == {*range(150), 300, 301, 302}
    assert kept["near_duplicates"].keys() == {*range(150), 301, 302}
    assert {i for i in kept["repeated_passages"] if kept["repeated_passages"][i] != kept["quality"][i]} == {302}
    assert shared not in kept["repeated_passages"][302]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == kept["near_duplicates"].keys()
