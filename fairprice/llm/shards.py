"""A reproducible shuffle of a table into shards of equal row counts.

Rows are numbered by id, and a Feistel network permutes the numbers.  Shard
and slot follow from a row's number by arithmetic, so any row can be found,
or its place worked out, without reading the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairprice.session import materialize


def permute(numbers: np.ndarray, n: int, seed: int, rounds: int = 6) -> np.ndarray:
    """Permutation of ``0 .. n - 1``.

    The network permutes the next even number of bits; a result of ``n`` or
    more is permuted again until it falls below (cycle walking).
    """
    half = np.uint64(max(1, -(-max(n - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(1, 1 << 63, rounds, dtype=np.uint64)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= np.uint64(n)]
    return out.astype(np.int64)


def number_rows(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with their place ``row_number`` (from 0) by ``order``, and
    their count.  Only one count for each sorted partition reaches the driver."""
    spark = rows.sparkSession
    sorted_rows = materialize(
        rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), spark, "shards")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted_rows.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    before = np.cumsum([0, *(r["count"] for r in counts)]).tolist()
    offsets = spark.createDataFrame([(r["_part"], b) for r, b in zip(counts, before)], "_part long, _before long")
    numbered = (sorted_rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
                .withColumn("row_number", F.col("_before") + place).drop("_part", "_before", "_at"))
    return numbered, before[-1]


def deal(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    Needs ``doc_id`` and ``text``; texts stay where they are, only their size
    and checksum are sorted.  Row counts of shards differ by one at most, and
    slots of a shard run from 0 without gaps.  ``size`` is the text's UTF-8
    bytes and 16 for the id and length that a shard file stores with it.  A null
    text counts as empty.  Rows with equal or null ids are all kept, ordered by
    checksum and size.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"),
                       (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    numbered, n = number_rows(rows, ["doc_id", "text_crc32", "size"])

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return (numbered.withColumn("place", place("row_number"))
            .select("doc_id", "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"),
                    F.expr(f"place div {shards}").alias("slot")))
