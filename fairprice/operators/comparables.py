"""The cheapest offer that is at least as good, for every listing.

An offer can only be the answer if fewer than two cheaper offers of the same item
are as good in every stat: one of them might be the listing itself, but not both.
Few offers pass, and they are found in chunks of bounded size, over and over until
they no longer shrink.  All listings are then compared with what is left, block by
block.  So no task holds all offers of a popular item, and no pairs are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairprice.session import materialize

CHUNK = 4_000      # offers compared with each other, or with a block, at once
TOLERANCE = 1e-9   # stats this close count as equal

OFFER = "item string, id string, price double, stats array<double>"


def _sorted(offers: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    offers = offers.sort_values(["price", "id"], ignore_index=True)
    return offers, np.stack(offers["stats"].to_list()).reshape(len(offers), -1)


def contenders(offers: pd.DataFrame) -> pd.DataFrame:
    """Offers of one item with fewer than two cheaper ones at least as good."""
    offers, stats = _sorted(offers)
    kept, n = np.empty_like(stats), 0
    keep = np.zeros(len(offers), bool)
    for k, own in enumerate(stats):
        # An offer that was left out is outdone by two that were kept.
        if np.count_nonzero((kept[:n] >= own).all(axis=1)) < 2:
            kept[n], keep[k] = own, True
            n += 1
    return offers[keep]


def cheapest_match(ids: np.ndarray, stats: np.ndarray, offers: pd.DataFrame) -> np.ndarray:
    """Place of the cheapest offer that is as good as each listing, or -1, among
    offers sorted by price."""
    offered = np.stack(offers["stats"].to_list()).reshape(len(offers), -1)
    fits = ids[:, None] != offers["id"].to_numpy()[None]
    for s in range(stats.shape[1]):
        fits &= offered[None, :, s] >= stats[:, s, None] - TOLERANCE
    return np.where(fits.any(axis=1), fits.argmax(axis=1), -1)


def _chunked(offers: DataFrame, chunk: int) -> DataFrame:
    """Offers dealt out by chance, so that no ``part`` of an item exceeds about ``chunk``."""
    sizes = offers.groupBy("item").agg(F.ceil(F.count("*") / chunk).alias("parts"))
    return offers.join(sizes, "item").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))


def comparable_offers(listings: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``id``, ``comparable_id`` and ``comparable_price`` of listings that have one.

    ``listings`` has ``item`` (only equal ones are compared), ``id`` (unique),
    ``price`` and ``stats``, an array of equal length for all.  Of equally cheap
    offers the smallest id is taken.
    """
    spark = listings.sparkSession
    listings = materialize(listings.select("item", "id", "price", "stats"), spark, "comparables")
    offers, count = listings, None
    while True:
        parts = _chunked(offers, chunk)
        offers = materialize(parts.groupBy("item", "part").applyInPandas(
            lambda rows: contenders(rows[["item", "id", "price", "stats"]]), OFFER), spark, "comparables")
        before, count = count, offers.count()
        one_part = offers.groupBy("item").count().where(F.col("count") > chunk).isEmpty()
        if one_part or (before is not None and count > 0.8 * before):
            break

    blocks = _chunked(listings, chunk).groupBy("item", "part").agg(
        F.collect_list("id").alias("ids"), F.collect_list("stats").alias("stats"))
    rivals = _chunked(offers, chunk).groupBy("item", F.col("part").alias("rivals_part")).agg(
        F.collect_list(F.struct("id", "price", F.col("stats"))).alias("rivals"))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, stats, rivals in zip(batch["ids"], batch["stats"], batch["rivals"]):
                rivals, _ = _sorted(pd.DataFrame(list(rivals)))
                ids, stats = np.asarray(ids, object), np.stack(stats).reshape(len(ids), -1)
                for first in range(0, len(ids), 1000):
                    own = ids[first:first + 1000]
                    found = cheapest_match(own, stats[first:first + 1000], rivals)
                    best = rivals.iloc[found[found >= 0]]
                    yield pd.DataFrame({"id": own[found >= 0], "comparable_id": best["id"].to_numpy(),
                                        "comparable_price": best["price"].to_numpy()})

    best = F.min(F.struct("comparable_price", "comparable_id")).alias("best")
    return (blocks.join(rivals, "item").select("ids", "stats", "rivals")
            .mapInPandas(match, "id string, comparable_id string, comparable_price double")
            .groupBy("id").agg(best).select("id", "best.comparable_id", "best.comparable_price"))
