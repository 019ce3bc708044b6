"""The corpus operators applied to whole tables, summed up in digests.

Each function reads its tables under ``root`` and returns one row for each
input row, small enough to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairprice.llm import bpe, leaks, packing, quality, repeats, shards, simhash, unigram, urls, warc
from fairprice.session import run_dir
from fairprice.sources.tables import read_table

# Written rules for the crawl: which sections of which sites to take.
SITE_RULES = [
    urls.PathRule("allow", "org", "/"),
    urls.PathRule("block", "example.org", "/es/"),
    urls.PathRule("block", "example.org", "/en/1"),
    urls.PathRule("allow", "com", "/fr/"),
    urls.PathRule("block", "com", "/de/"),
]


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC files and read their records back."""
    folder = run_dir(spark, "warc")
    warc.write_warc(read_table(spark, root, "pages"), folder)
    return warc.read_warc(spark, folder)


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality.judge(read_table(spark, root, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", *[f"measures.{m}" for m in quality.MEASURES], "base_failed", "kept")


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the written and mined URL rules for every page."""
    return urls.judge_urls(read_table(spark, root, "pages"), read_table(spark, root, "labels"), SITE_RULES)


def cut_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    cut = repeats.drop_repeats(_texts(spark, root))
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), f"[{quality.SPACES}]+", " "), F.lit(" "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text decoded from them."""
    encoded = bpe.encode_texts(_texts(spark, root))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def find_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items whose passages occur in each document."""
    hits = leaks.benchmark_hits(_texts(spark, root), read_table(spark, root, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def deal_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document among 40 shards."""
    dealt = shards.deal(_texts(spark, root), 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_texts(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Unigram token count of every document."""
    return unigram.token_counts(_texts(spark, root), unigram.vocabulary_scores())


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(_texts(spark, root))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), ["doc_id", "piece"])
