"""Asking prices over time, each at the exchange rates of its own day.

Old listings must not be priced with today's rates, or a currency's rise looks
like a rise of all prices.  So each landed document is priced with the last
snapshot before it was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairprice.operators import fx
from fairprice.operators.features import segment_list, with_unique_name
from fairprice.operators.listings import flatten
from fairprice.operators.quantiles import exact_quantiles
from fairprice.sources.tables import small


def price_when_fetched(rows: DataFrame, cmap: DataFrame, aliases: DataFrame, history: DataFrame) -> DataFrame:
    """Rows with their ``price`` at the rates of ``history`` as of ``fetched_at``.

    A document older than its market's first snapshot takes that one.  Rows
    without a finite price above 0 are left out.
    """
    times = history.groupBy(*fx.MARKET).agg(F.array_sort(F.collect_set("snapshot_ts")).alias("times"))
    dated = rows.join(small(times), fx.MARKET).withColumn("snapshot_ts", F.coalesce(
        F.array_max(F.filter("times", lambda t: t <= F.col("fetched_at"))), F.col("times")[0]))
    rates = history.withColumnRenamed("src", "code")
    price = F.col("amount_original") * F.col("rate")
    return (fx.canonicalize(dated, "currency_token", cmap, aliases)
            .join(small(rates), [*fx.MARKET, "snapshot_ts", "code"])
            .withColumn("price", price).where((F.col("price") > 0) & (F.col("price") < float("inf"))))


def segment_prices(docs: DataFrame, unique_bases: DataFrame, cmap: DataFrame, aliases: DataFrame,
                   history: DataFrame) -> DataFrame:
    """The price of each listing on each day, once for each of its segments.

    All fetches count, but a listing only once a day, with its lowest price.  Its
    segments are those of its latest fetch.
    """
    fetches = Window.partitionBy("id").orderBy(F.col("fetched_at").desc()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    rows = flatten(docs).select("id", "fetched_at", *fx.MARKET, "amount_original", "currency_token",
                                *[F.first(c).over(fetches).alias(c) for c in ("rarity", "category", "base_type")])
    rows = with_unique_name(rows, unique_bases).withColumn("segments", segment_list(
        F.col("rarity"), F.col("category"), F.col("unique_name")))
    return (price_when_fetched(rows, cmap, aliases, history)
            .groupBy("id", *fx.MARKET, F.to_date("fetched_at").alias("day"))
            .agg(F.min("price").alias("price"), F.first("segments").alias("segments"))
            .select(*fx.MARKET, F.explode("segments").alias("segment"), "day", "price"))


def daily_prices(prices: DataFrame) -> DataFrame:
    """``listings``, ``low_price`` and the exact ``median_price`` of each group."""
    key = [*fx.MARKET, "segment", "day"]
    totals = prices.groupBy(*key).agg(F.count("*").alias("listings"), F.min("price").alias("low_price"))
    middle = exact_quantiles(prices, key, "price", [0.5]).select(*key, F.col("q")[0].alias("median_price"))
    return totals.join(middle, key)
