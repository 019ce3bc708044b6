"""Loops of two or three currency trades that return more than they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = ["realm", "league", "day"]
LEAST_GAIN = 1 + 1e-9


def best_trades(quotes: DataFrame) -> DataFrame:
    """The cheapest quote of each day and ordered currency pair: ``buy`` costs
    ``price`` units of ``pay`` each, up to ``volume`` units.  At equal prices the
    largest volume counts.  Days are UTC days whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int"))
    best = F.min(F.struct("price", (-F.col("volume")).alias("less"))).alias("best")
    return (quotes.where("base != quote").groupBy("realm", "league", day.alias("day"), F.col("base").alias("buy"), F.col("quote").alias("pay"))
            .agg(best).select(*DAY, "buy", "pay", F.col("best.price").alias("price"), (-F.col("best.less")).alias("volume")))


def trade_loops(trades: DataFrame) -> DataFrame:
    """Gainful loops over the pairs of :func:`best_trades`.

    A loop buys ``currency_b`` with ``currency_a``, then ``currency_c`` (null for
    two trades) with that, then ``currency_a`` again.  ``currency_a`` is its
    smallest code, so each loop stands once.  ``gain`` is what one unit returns;
    ``max_return`` is the most that the volumes let it return.
    """
    def step(number: int, pay: str, buy: str) -> DataFrame:
        return trades.select(*DAY, F.col("pay").alias(pay), F.col("buy").alias(buy),
                             F.col("price").alias(f"price_{number}"), F.col("volume").alias(f"volume_{number}"))

    first = step(1, "currency_a", "currency_b").where("currency_a < currency_b")
    two = (first.join(step(2, "currency_b", "currency_a"), [*DAY, "currency_a", "currency_b"])
           .select(*DAY, "currency_a", "currency_b", F.lit(None).cast("string").alias("currency_c"),
                   (1 / (F.col("price_1") * F.col("price_2"))).alias("gain"),
                   F.least("volume_2", F.col("volume_1") / F.col("price_2")).alias("max_return")))
    three = (first.join(step(2, "currency_b", "currency_c").where("currency_b != currency_c"), [*DAY, "currency_b"])
             .where("currency_a < currency_c")
             .join(step(3, "currency_c", "currency_a"), [*DAY, "currency_c", "currency_a"])
             .select(*DAY, "currency_a", "currency_b", "currency_c",
                     (1 / (F.col("price_1") * F.col("price_2") * F.col("price_3"))).alias("gain"),
                     F.least("volume_3", F.col("volume_2") / F.col("price_3"),
                             F.col("volume_1") / (F.col("price_2") * F.col("price_3"))).alias("max_return")))
    return (two.unionByName(three).where(F.col("gain") > LEAST_GAIN)
            .withColumn("profit", F.col("max_return") - F.col("max_return") / F.col("gain")))
