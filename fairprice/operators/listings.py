"""Listing ingestion: landed documents to one priced row per listing.

The latest fetch of each listing id wins (one shuffle on ``id``).  Currency
tokens are canonicalised against the fixed-size catalogue and alias tables and
priced with each market's latest rate snapshot; all of those lookups are
broadcast joins, so the listing rows themselves are shuffled only once.  The
nested ``item`` block is carried along so that feature jobs read it without a
second pass over the raw documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairprice.functions.text import decimal_or_null, integer_or_null, strip_brackets
from fairprice.operators import fx
from fairprice.sources.tables import small

BASE_CURRENCY = "ash"
RARITIES = ("normal", "magic", "rare", "unique")

# Columns of the flat listings table, in order.
LISTING_COLUMNS = [
    "id", "league", "realm", "seller", "indexed", "rarity", "name", "base_type",
    "type_line", "category", "ilvl", "corrupted", "duplicated", "unmodifiable",
    "price_type", "amount_original", "currency_original", "rate", "amount_in_base",
]
REJECT_COLUMNS = ["id", "realm", "league", "currency_token", "reason"]


def latest_fetch(listing_docs: DataFrame) -> DataFrame:
    """One document per listing id: the one fetched last."""
    w = Window.partitionBy("id").orderBy(F.col("fetched_at").desc())
    return (listing_docs.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def flatten(docs: DataFrame) -> DataFrame:
    """Flat listing columns plus the raw currency token and the nested item."""
    item, listing = F.col("item"), F.col("listing")
    first_prop = F.try_element_at(item["properties"], F.lit(1))["name"]
    category = F.when(first_prop != "", strip_brackets(first_prop))
    ilvl_text = F.coalesce(item["ilvl"], item["itemLevel"])
    return docs.select(
        "id", "fetched_at",
        item["league"].alias("league"), item["realm"].alias("realm"),
        listing["account"]["name"].alias("seller"),
        F.try_to_timestamp(listing["indexed"]).alias("indexed"),
        item["rarity"].alias("rarity"), item["name"].alias("name"),
        item["baseType"].alias("base_type"), item["typeLine"].alias("type_line"),
        category.alias("category"),
        integer_or_null(ilvl_text).alias("ilvl"),
        F.coalesce(item["corrupted"], F.lit(False)).alias("corrupted"),
        F.coalesce(item["duplicated"], F.lit(False)).alias("duplicated"),
        F.coalesce(item["unmodifiable"], F.lit(False)).alias("unmodifiable"),
        listing["price"]["type"].alias("price_type"),
        decimal_or_null(listing["price"]["amount"]).alias("amount_original"),
        listing["price"]["currency"].alias("currency_token"),
        "item",
    )


def price_listings(flat: DataFrame, cmap: DataFrame, aliases: DataFrame,
                   base_rates: DataFrame) -> DataFrame:
    """Canonicalise the currency, convert to the base currency and give each
    row a ``status``: ``ok``, ``unknown_currency`` or ``no_rate``.

    A row is only rejected when it has both an amount and a currency token;
    otherwise its price columns stay null.  ``base_rates`` also holds the base
    currency itself, for every market that has rates.
    """
    coded = fx.canonicalize(flat, "currency_token", cmap, aliases).drop("rule")
    rates = base_rates.select(F.col("realm").alias("_realm"), F.col("league").alias("_league"),
                              F.col("src").alias("_src"), F.col("rate").alias("_rate"))
    j = coded.join(small(rates),
                   (F.col("realm") == F.col("_realm")) & (F.col("league") == F.col("_league"))
                   & (F.col("code") == F.col("_src")), "left")
    priced = F.col("amount_original").isNotNull() & F.col("currency_token").isNotNull()
    rate = F.when(priced, F.col("_rate"))
    status = (F.when(~priced, "ok")
              .when(F.col("code").isNull(), "unknown_currency")
              .when(rate.isNull(), "no_rate")
              .otherwise("ok"))
    return (j.withColumn("currency_original", F.coalesce("code", "currency_token"))
            .withColumn("rate", rate)
            .withColumn("amount_in_base", F.col("amount_original") * F.col("rate"))
            .withColumn("status", status)
            .drop("_realm", "_league", "_src", "_rate", "code"))


def accepted(ingested: DataFrame) -> DataFrame:
    return ingested.where(F.col("status") == "ok")


def rejected(ingested: DataFrame) -> DataFrame:
    return (ingested.where(F.col("status") != "ok")
            .select("id", "realm", "league", F.col("currency_token"),
                    F.col("status").alias("reason")))


def listing_table(ingested: DataFrame) -> DataFrame:
    return accepted(ingested).select(*LISTING_COLUMNS)


# --------------------------------------------------------------------------
# Search and profile
# --------------------------------------------------------------------------

def search(listings: DataFrame, league: str, category: str, rarity: str,
           order: str = "asc", limit: int = 150) -> DataFrame:
    """First ``limit`` priced listings of a league, category and rarity in
    base-price order (ties by id).  Unknown category or rarity fails."""
    if order not in ("asc", "desc"):
        raise ValueError(f"order must be 'asc' or 'desc', not {order!r}")
    if rarity.lower() not in RARITIES:
        raise ValueError(f"unknown rarity {rarity!r}")
    known = (listings.where(F.col("category").isNotNull())
             .select(F.lower("category").alias("c")).distinct()
             .where(F.col("c") == category.lower()).limit(1).count())
    if known == 0:
        raise ValueError(f"unknown category {category!r}")
    price = F.col("amount_in_base")
    key = price.asc() if order == "asc" else price.desc()
    hits = (listings.where((F.col("league") == league)
                           & (F.lower("category") == category.lower())
                           & (F.lower("rarity") == rarity.lower())
                           & price.isNotNull())
            .orderBy(key, F.col("id").asc()).limit(limit)
            .select("id", "amount_in_base"))
    w = Window.orderBy(key, F.col("id").asc())
    return hits.withColumn("rank", F.row_number().over(w).cast("int"))


def profile(df: DataFrame) -> DataFrame:
    """Per column: its Spark type, row count, null count and distinct
    non-null values, in one aggregation."""
    aggs = [F.count("*").alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.col(f.name)).alias(f"_nn_{f.name}"))
        aggs.append(F.count_distinct(F.col(f.name)).alias(f"_nd_{f.name}"))
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column"),
                     F.lit(f.dataType.simpleString()).alias("spark_type"),
                     F.col("_rows").alias("rows"),
                     (F.col("_rows") - F.col(f"_nn_{f.name}")).alias("nulls"),
                     F.col(f"_nd_{f.name}").alias("distinct_values"))
            for f in df.schema.fields]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
