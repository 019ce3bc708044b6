"""Proofs of the hash tree against a tree built by hand from small tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fairprice.llm import merkle


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_by_hand(nodes):
    while len(nodes) > 1:
        nodes = [H(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def proved(spark, rows):
    table = spark.createDataFrame(rows, "source string, doc_id long, text string, path string")
    table = table.withColumn("digest", merkle.row_digest("doc_id", "text"))
    return merkle.prove_rows(table, "source", "doc_id").withColumn("folded", merkle.fold(F.col("digest"), F.col("path"))).collect()


# 4,097 leaves need a fourth level, whose last run is a single node.
@pytest.mark.parametrize("sizes", [[1], [1, 16, 17], [3, 256, 257], [4097, 1]])
def test_every_row_leads_to_the_root(spark, sizes):
    names = [None, "a", "é"][-len(sizes):]
    rows = [(name, k, f"text {k}" if k % 5 else None, "kept out") for name, n in zip(names, sizes) for k in range(n)]
    found = proved(spark, rows)
    leaf = lambda k, text: H(f"{len(str(k))}:{k}", "-" if text is None else f"{len(text)}:{text}")
    tops = {name: root_by_hand([leaf(k, text) for s, k, text, _ in rows if s == name]) for name in names}
    root = root_by_hand([tops[name] for name in names])
    assert len(found) == len(rows)
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    assert all(r.subroot == tops[r.source] for r in found)


def test_repeated_and_missing_keys(spark):
    found = proved(spark, [("a", 1, "x", ""), ("a", 1, "x", ""), ("a", None, "y", ""), (None, None, None, "")])
    assert len(found) == 4 and all(r.folded == r.root for r in found)
    assert proved(spark, []) == []


def test_altered_rows_are_found(spark):
    old = spark.createDataFrame([("a", k, f"text {k}") for k in range(40)], "source string, doc_id long, verified string")
    rows = old.select("*", merkle.row_digest("doc_id", "verified").alias("leaf"),
                      merkle.row_digest("doc_id", F.when(F.col("doc_id") == 7, "new").otherwise(F.col("verified"))).alias("now"))
    rows = rows.drop("verified").withColumn("now", F.when(F.col("doc_id") != 9, F.col("now")))
    found = merkle.audit(rows, "source", "doc_id", "leaf", "now").collect()
    assert {r.doc_id for r in found if not r.verified} == {7, 9}
