"""Stages of the corpus pipeline on small tables.  All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def prose(seed, n=120):
    pick = random.Random(seed)
    return " ".join(pick.choice(["the", "of", "and"]) if k % 4 == 0 else f"{pick.choice('bcdfg')}a{pick.randint(0, 999)}" for k in range(n))


def test_every_stage_decides_and_leaves_other_columns_alone(spark, tmp_path):
    shared, leak = prose("shared", 60), prose("leak", 20)
    texts = {1: prose(1), 2: prose(1) + " end", 3: "too short", 4: None, 5: prose(5) + " " + shared,
             6: prose(6) + " " + shared, 7: prose(7) + " " + leak, 8: prose(8)}
    docs = spark.createDataFrame([(k, t, "en", f"row {k}") for k, t in texts.items()], "doc_id long, text string, lang string, kept string")
    for name in ("n_words", "_split", "measures", "n_removed"):
        docs = docs.withColumn(name, F.col("kept"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("item", leak), ("none", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        found[name] = {r.doc_id: r.asDict() for r in docs.collect()}
    assert [sorted(rows) for rows in found.values()] == [[1, 2, 5, 6, 7, 8], [1, 5, 6, 7, 8], [1, 5, 6, 7, 8], [1, 5, 6, 8], [1, 5, 6, 8]]
    assert found["repeated passages"][6]["text"].strip() == prose(6)
    for rows in found.values():
        for k, row in rows.items():
            assert {row[c] for c in ("kept", "n_words", "_split", "measures", "n_removed")} == {f"row {k}"}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 5, 6, 8}


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(300))
    rows = [(1, text("a")), (2, text("a")), (2, text("b")),      # an id of a copy and of a clean text
            (3, text("c")), (3, text("c")),                      # equal rows
            (None, text("a")), (None, text("d")), (None, text("d")), (None, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [
        (1, text("a")), (2, text("b")), (3, text("c")), (None, text("d")), (None, text("e"))]
