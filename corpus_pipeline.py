"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage to shared storage and reads it again, so a lost executor costs the
work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairprice.llm import bpe, leaks, quality, repeats, simhash
from fairprice.session import materialize
from fairprice.sources.tables import read_table


def _aside(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns of these names renamed, and how to name them back.

    An operator that adds such a column would overwrite the input's.
    """
    held = {f"__input_{name}": name for name in names if name in docs.columns}
    return docs.withColumnsRenamed({name: new for new, name in held.items()}), held


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null texts never do."""
    rows, held = _aside(docs, "measures", "base_failed", "kept")
    return quality.judge(rows).where("kept").select(*rows.columns).withColumnsRenamed(held)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id.

    Ids may repeat or be null, so each row gets a number of its own.  It is
    written with the row, because it would change if it were made again.  Of
    equal ids the smallest text hash stays; rows without an id come last.
    """
    rows = materialize(docs.withColumns({"__row": F.monotonically_increasing_id(), "__hash": F.xxhash64("text")}),
                       spark, "corpus-rows")
    groups = simhash.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("__row"), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__hash", "__row")
    first = (rows.select("doc_id", "__hash", "__row").join(groups, "__row")
             .groupBy("component_id").agg(F.min(place).alias("first")).select("first.__row"))
    copies = rows.select("__row").join(first, "__row", "left_anti")
    return rows.join(copies, "__row", "left_anti").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier in the corpus.

    Documents of which nothing is left go; ``n_chars`` follows the text.  Null
    texts stay.
    """
    rows, held = _aside(docs, "n_words", "n_removed")
    cut = repeats.drop_repeats(rows).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long"))
                             .otherwise(F.col("n_chars")))
    return cut.select(*rows.columns).withColumnsRenamed(held)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return leaks.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_texts(docs).drop("decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, "corpus-" + name.replace(" ", "-"))
    return docs
