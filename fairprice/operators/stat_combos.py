"""Asking prices by the sets of stats that items carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairprice.session import materialize

MAX_SET = 3
MIN_LISTINGS = 5


def _subsets(stats: Column) -> Column:
    """All sets of up to ``MAX_SET`` of the sorted ``stats``, the empty set included."""
    level = F.array(F.array().cast("array<string>"))
    sets = [level]
    for _ in range(MAX_SET):
        level = F.flatten(F.transform(level, lambda chosen: F.transform(
            F.filter(stats, lambda s: (F.size(chosen) == 0) | (s > F.array_max(chosen))),
            lambda s: F.concat(chosen, F.array(s)))))
        sets.append(level)
    return F.concat(*sets)


def combo_prices(items: DataFrame) -> DataFrame:
    """Listings, median price and lift of each category's stat sets.

    ``items`` has ``category``, ``price`` and ``stats``, the sorted names of the
    stats carried.  An item counts for every set within its stats; sets need five
    listings.  ``lift`` is the median over the highest median among the sets with
    one stat left out; for a single stat that is the median of the category.

    Equal prices of equal items are counted before sets are formed, and prices
    are counted again by set, so a common set is never gathered row by row.
    """
    spark, group = items.sparkSession, ["category", "combo"]
    alike = items.groupBy("category", "stats", "price").agg(F.count("*").alias("n"))
    counts = materialize(alike.select("category", "price", "n", F.explode(_subsets(F.col("stats"))).alias("combo"))
                         .groupBy(*group, "price").agg(F.sum("n").alias("n")), spark, "stat_combos/counts")
    totals = counts.groupBy(*group).agg(F.sum("n").alias("listings")).where(F.col("listings") >= MIN_LISTINGS)
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("price").rowsBetween(Window.unboundedPreceding, 0))
    # The middle listings have ranks floor((n + 1) / 2) and floor(n / 2) + 1.
    reaches = lambda rank: F.min(F.when(F.col("upto") >= F.floor(rank), F.col("price")))
    n = F.col("listings")
    medians = materialize(
        counts.withColumn("upto", upto).join(totals, group).groupBy(*group, "listings")
        .agg(((reaches((n + 1) / 2) + reaches(n / 2 + 1)) / 2).alias("median_price")), spark, "stat_combos/medians")
    sets = medians.where(F.size("combo") > 0)
    within = (sets.select("category", F.col("combo").alias("whole"), F.explode("combo").alias("left_out"))
              .select("category", "whole", F.array_remove("whole", F.col("left_out")).alias("combo"))
              .join(medians, group).groupBy("category", F.col("whole").alias("combo"))
              .agg(F.max("median_price").alias("best_within")))
    return sets.join(within, group).select(
        "category", *[F.get("combo", F.lit(k)).alias(f"stat_{k + 1}") for k in range(MAX_SET)],
        "listings", "median_price", (F.col("median_price") / F.col("best_within")).alias("lift"))
