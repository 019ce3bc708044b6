"""Currency catalogue, currency canonicalisation and exchange rates.

Rates are derived from exchange offers per market (realm, league) and ordered
currency pair: a percentile trim, a median-absolute-deviation filter, then a
volume-weighted average price.  The per-pair statistics are grouped
aggregates (partial aggregation before the shuffle) that are broadcast back
to the quotes; the number of pairs is bounded by markets times currencies
squared and does not grow with traffic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairprice.functions.text import plain_decimal_or_null
from fairprice.operators.quantiles import exact_quantiles
from fairprice.session import materialize
from fairprice.sources.tables import small

# Catalogue ids that are variants of a currency rather than a currency.
VARIANT_PREFIXES = ("greater-", "perfect-", "lesser-")
VARIANT_SUFFIX = "shard"

# Robust rate settings: minimum quotes before filtering, trim percentiles,
# MAD cut-off on the 0.6745-scaled robust z-score, bound slack.
MIN_QUOTES_TO_FILTER = 5
TRIM_LOW, TRIM_HIGH = 0.05, 0.95
MAD_Z_SCALE, MAD_Z_MAX = 0.6745, 3.5
BOUND_SLACK = 1e-12

MARKET = ["realm", "league"]
PAIR = ["realm", "league", "base", "quote"]

# Largest currency list that is expanded into the rate grid.
MAX_CURRENCIES = 10_000


# --------------------------------------------------------------------------
# Currency catalogue and canonical codes
# --------------------------------------------------------------------------

def currency_map(catalogue: DataFrame) -> DataFrame:
    """Code-to-display-name map from the flattened static catalogue.

    Uses the first section labelled exactly ``Currency``; skips blank entries
    and variant ids; the last entry of a repeated id wins.  Raises when
    nothing is left.
    """
    first_section = (catalogue.where(F.col("section_label") == "Currency")
                     .agg(F.min("section_pos").alias("section_pos")))
    entries = catalogue.join(F.broadcast(first_section), "section_pos")
    eid, etext = F.col("entry_id"), F.col("entry_text")
    keep = (eid.isNotNull() & (eid != "") & etext.isNotNull() & (etext != "")
            & ~eid.startswith(VARIANT_PREFIXES[0])
            & ~eid.startswith(VARIANT_PREFIXES[1])
            & ~eid.startswith(VARIANT_PREFIXES[2])
            & ~eid.endswith(VARIANT_SUFFIX))
    out = (entries.where(keep)
           .groupBy(eid.alias("code"))
           .agg(F.max_by(etext, F.col("entry_pos")).alias("display_name")))
    if out.limit(1).count() == 0:
        raise ValueError("the currency catalogue has no usable Currency entries")
    return out


def currency_codes(cmap: DataFrame) -> list[str]:
    """The catalogue's codes as a sorted list (a bounded dimension)."""
    rows = cmap.select("code").limit(MAX_CURRENCIES + 1).collect()
    if len(rows) > MAX_CURRENCIES:
        raise ValueError("currency catalogue is larger than expected")
    return sorted(r["code"] for r in rows)


def _lookup_tables(cmap: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two small lookup tables, each unique on its key ``_k``.

    ``exact`` matches the token as it is: display name (priority 1), then
    code (2).  ``folded`` matches the lower-cased token: alias (3), then
    display name ignoring case (4).  Ties go to the smallest code.
    """
    exact = (cmap.select(F.col("display_name").alias("_k"), F.col("code").alias("_c"), F.lit(1).alias("_p"))
             .unionByName(cmap.select(F.col("code").alias("_k"), F.col("code").alias("_c"), F.lit(2).alias("_p"))))
    folded = (aliases.select(F.col("alias").alias("_k"), F.col("code").alias("_c"), F.lit(3).alias("_p"))
              .unionByName(cmap.select(F.lower("display_name").alias("_k"), F.col("code").alias("_c"),
                                       F.lit(4).alias("_p"))))

    def best(t: DataFrame, suffix: str) -> DataFrame:
        return (t.where(F.col("_k").isNotNull())
                .groupBy("_k").agg(F.min(F.struct("_p", "_c")).alias("_m"))
                .select(F.col("_k").alias(f"_k{suffix}"), F.col("_m._p").alias(f"_p{suffix}"),
                        F.col("_m._c").alias(f"_c{suffix}")))
    return best(exact, "1"), best(folded, "2")


RULES = {1: "name", 2: "code", 3: "alias", 4: "name_nocase"}


def canonicalize(df: DataFrame, token_col: str, cmap: DataFrame,
                 aliases: DataFrame) -> DataFrame:
    """Add ``code`` and ``rule`` for the currency token in ``token_col``.

    First hit wins: exact display name, exact code, lower-cased alias, display
    name ignoring case.  No trimming.  Unknown tokens get a null code.
    """
    exact, folded = _lookup_tables(cmap, aliases)
    tok = F.col(token_col)
    out = (df.join(small(exact), tok == F.col("_k1"), "left")
           .join(small(folded), F.lower(tok) == F.col("_k2"), "left"))
    prio = F.coalesce(F.col("_p1"), F.col("_p2"))
    rule = F.coalesce(F.try_element_at(F.create_map(*[x for k, v in RULES.items()
                                                    for x in (F.lit(k), F.lit(v))]), prio),
                      F.lit("unknown"))
    return (out.withColumn("code", F.coalesce("_c1", "_c2"))
            .withColumn("rule", rule)
            .drop("_k1", "_p1", "_c1", "_k2", "_p2", "_c2"))


def currency_tokens(listing_docs: DataFrame, cmap: DataFrame,
                    aliases: DataFrame) -> DataFrame:
    """Every distinct currency token on listings with its canonical code,
    the rule that resolved it and the number of rows carrying it."""
    tokens = (listing_docs
              .select(F.col("listing.price.currency").alias("token"))
              .where(F.col("token").isNotNull())
              .groupBy("token").agg(F.count("*").alias("listings")))
    return (canonicalize(tokens, "token", cmap, aliases)
            .select("token", "code", "rule", "listings"))


# --------------------------------------------------------------------------
# Quotes and robust rates
# --------------------------------------------------------------------------

def exchange_quotes(offers: DataFrame) -> DataFrame:
    """One priced quote per valid offer element of the requested pair.

    Repeated ``offer_id`` rows count once.  Price is quote amount over base
    amount; volume is the base amount.  Both amounts must be plain decimals
    above zero.
    """
    once = offers.dropDuplicates(["offer_id"])
    exploded = once.select(
        "offer_id", "realm", "league", "fetched_at",
        F.col("have").alias("base"), F.col("want").alias("quote"),
        F.posexplode("offers").alias("pos", "o"))
    item_amt = plain_decimal_or_null(F.col("o.item.amount"))
    exch_amt = plain_decimal_or_null(F.col("o.exchange.amount"))
    return (exploded
            .where((F.col("o.item.currency") == F.col("base"))
                   & (F.col("o.exchange.currency") == F.col("quote"))
                   & (item_amt > 0) & (exch_amt > 0))
            .select("offer_id", F.col("pos").cast("int").alias("pos"),
                    "realm", "league", "base", "quote", "fetched_at",
                    (exch_amt / item_amt).alias("price"),
                    item_amt.alias("volume")))


def _quantiles(df: DataFrame, col: str, probs: list[float], exact: bool, accuracy: int) -> DataFrame:
    """``(pair..., q)``: per-pair quantiles of ``col``; exact ones never
    hold a whole (possibly hot) pair in one task."""
    if exact:
        return exact_quantiles(df, PAIR, col, probs, accuracy)
    return df.groupBy(*PAIR).agg(F.percentile_approx(col, probs, accuracy).alias("q"))


def robust_rates(quotes: DataFrame, exact: bool = True,
                 accuracy: int = 10_000, use_filter: bool = True) -> DataFrame:
    """Outlier-resistant VWAP per market and ordered pair.

    With at least five quotes: keep prices in [p5, p95] (linear
    interpolation, tiny relative slack on the bounds), then keep robust
    z-scores ``|0.6745 (p - m) / MAD| <= 3.5`` (all kept when MAD is 0).
    Neither step can empty a group: some order statistic always lies
    between p5 and p95 when n >= 5, and at least half of the survivors lie
    within one MAD of their median.

    Every per-pair statistic is a grouped aggregate joined back by
    broadcast (pairs are bounded by markets times currencies squared).
    ``exact=False`` uses ``percentile_approx`` (rank error 1/accuracy)
    instead of exact quantiles and saves their second pass.
    """
    spark = quotes.sparkSession
    # Each filter step reads its input several times (counts, quantile
    # passes, the filter itself); the inputs are written once so that every
    # pass reads a stored table instead of re-deriving the quotes.
    stage = (lambda df, name: materialize(df, spark, f"rates/{name}")) if exact else (lambda df, name: df)
    q = stage(quotes.select(*PAIR, "price", "volume"), "quotes")
    counts = q.groupBy(*PAIR).agg(F.count("*").alias("n"))
    s1 = counts.join(_quantiles(q, "price", [TRIM_LOW, TRIM_HIGH], exact, accuracy)
                     .withColumnRenamed("q", "b"), PAIR)
    lo, hi = F.col("b")[0], F.col("b")[1]
    filt = F.col("n") >= MIN_QUOTES_TO_FILTER if use_filter else F.lit(False)
    in_band = (~filt
               | ((F.col("price") >= lo - F.abs(lo) * BOUND_SLACK)
                  & (F.col("price") <= hi + F.abs(hi) * BOUND_SLACK)))
    q1 = stage(q.join(small(s1), PAIR).where(in_band).select(*PAIR, "n", "price", "volume"), "trimmed")

    s2 = _quantiles(q1, "price", [0.5], exact, accuracy).select(*PAIR, F.col("q")[0].alias("m"))
    q2 = stage(q1.join(small(s2), PAIR).withColumn("dev", F.abs(F.col("price") - F.col("m"))), "centred")
    s3 = _quantiles(q2, "dev", [0.5], exact, accuracy).select(*PAIR, F.col("q")[0].alias("mad"))
    z = F.abs(F.lit(MAD_Z_SCALE) * F.try_divide(F.col("price") - F.col("m"), F.col("mad")))
    keep = ~filt | (F.col("mad") == 0) | (z <= MAD_Z_MAX)
    kept = stage(q2.join(small(s3), PAIR).where(keep).select(*PAIR, "n", "price", "volume"), "kept")
    med = _quantiles(kept, "price", [0.5], exact, accuracy).select(*PAIR, F.col("q")[0].alias("median_price"))
    vwap = (kept.groupBy(*PAIR)
            .agg((F.sum(F.col("price") * F.col("volume")) / F.sum("volume")).alias("rate"),
                 F.first("n").cast("int").alias("quote_count"),
                 F.count("*").cast("int").alias("kept")))
    return vwap.join(small(med), PAIR)


def rate_snapshot(quotes: DataFrame, exact: bool = True,
                  accuracy: int = 10_000) -> DataFrame:
    """Snapshot rows ``(realm, league, snapshot_ts, src, dst, rate,
    quote_count, kept, median_price)``: one per pair with quotes plus an
    identity row (rate 1, no quotes) per currency seen in the market.
    The snapshot time is the market's latest quote fetch."""
    rates = robust_rates(quotes, exact=exact, accuracy=accuracy)
    ts = quotes.groupBy(*MARKET).agg(F.max("fetched_at").alias("snapshot_ts"))
    currencies = (quotes.select(*MARKET, F.explode(F.array("base", "quote")).alias("c"))
                  .distinct())
    identity = currencies.select(
        *MARKET, F.col("c").alias("base"), F.col("c").alias("quote"),
        F.lit(1.0).alias("rate"), F.lit(0).alias("quote_count"),
        F.lit(0).alias("kept"), F.lit(None).cast("double").alias("median_price"))
    both = rates.unionByName(identity)
    return (both.join(F.broadcast(ts), MARKET)
            .select(*MARKET, "snapshot_ts", F.col("base").alias("src"),
                    F.col("quote").alias("dst"), "rate", "quote_count", "kept",
                    "median_price"))


def pair_gaps(quotes: DataFrame, offers: DataFrame, codes: list[str]) -> DataFrame:
    """Ordered pairs of catalogue codes per market without any quote."""
    markets = offers.select(*MARKET).distinct()
    arr = F.array(*[F.lit(c) for c in codes])
    grid = (markets.select(*MARKET, F.explode(arr).alias("src"))
            .select(*MARKET, "src", F.explode(arr).alias("dst"))
            .where(F.col("src") != F.col("dst")))
    seen = quotes.select(*MARKET, F.col("base").alias("src"),
                         F.col("quote").alias("dst")).distinct()
    return grid.join(seen, [*MARKET, "src", "dst"], "left_anti")


# --------------------------------------------------------------------------
# Stored snapshots: latest, resolution, freshness, report
# --------------------------------------------------------------------------

def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of each market's latest snapshot."""
    latest = snapshots.groupBy(*MARKET).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return snapshots.join(F.broadcast(latest), [*MARKET, "snapshot_ts"])


def resolve_rates(snapshots: DataFrame, codes: list[str]) -> DataFrame:
    """Rate from every catalogue code into every other per market, from the
    market's latest snapshot: identity, then direct, then 1 / reverse.
    One hop only; unresolvable pairs have no row."""
    latest = latest_snapshot(snapshots).select(*MARKET, "snapshot_ts", "src", "dst", "rate")
    markets = latest.select(*MARKET, "snapshot_ts").distinct()
    arr = F.array(*[F.lit(c) for c in codes])
    grid = (markets.select(*MARKET, "snapshot_ts", F.explode(arr).alias("src"))
            .select(*MARKET, "snapshot_ts", "src", F.explode(arr).alias("dst")))
    direct = latest.select(*MARKET, "src", "dst", F.col("rate").alias("_direct"))
    reverse = latest.select(*MARKET, F.col("dst").alias("src"), F.col("src").alias("dst"),
                            F.col("rate").alias("_reverse"))
    j = (grid.join(small(direct), [*MARKET, "src", "dst"], "left")
         .join(small(reverse), [*MARKET, "src", "dst"], "left"))
    inv = F.try_divide(F.lit(1.0), F.col("_reverse"))
    rate = (F.when(F.col("src") == F.col("dst"), F.lit(1.0))
            .when(F.col("_direct").isNotNull(), F.col("_direct"))
            .otherwise(inv))
    method = (F.when(F.col("src") == F.col("dst"), "identity")
              .when(F.col("_direct").isNotNull(), "direct")
              .when(inv.isNotNull(), "reverse"))
    return (j.select(*MARKET, "snapshot_ts", "src", "dst", rate.alias("rate"),
                     method.alias("method"))
            .where(F.col("rate").isNotNull()))


def rates_to_base(snapshots: DataFrame, codes: list[str], base: str) -> DataFrame:
    """``(realm, league, src, rate)``: the resolved rate of each code into the
    base currency per market."""
    return (resolve_rates(snapshots, codes).where(F.col("dst") == base)
            .select(*MARKET, "src", "rate"))


def snapshot_freshness(snapshots: DataFrame, offers: DataFrame,
                       as_of: dt.datetime, ttl_hours: float = 1080.0,
                       force: bool = False) -> DataFrame:
    """Per market: the latest snapshot time, its age at ``as_of`` and whether
    the market's rates must be rebuilt."""
    markets = (snapshots.select(*MARKET).unionByName(offers.select(*MARKET)).distinct())
    latest = snapshots.groupBy(*MARKET).agg(F.max("snapshot_ts").alias("latest_ts"))
    age = ((F.lit(as_of).cast("timestamp").cast("double")
            - F.col("latest_ts").cast("double")) / 3600.0)
    return (markets.join(latest, MARKET, "left")
            .select(*MARKET, "latest_ts", age.alias("age_hours"))
            .withColumn("stale", F.lit(force) | F.col("latest_ts").isNull()
                        | (F.col("age_hours") > ttl_hours)))


def rate_report(snapshots: DataFrame) -> DataFrame:
    """Non-identity rates of each market's latest snapshot, sorted by pair."""
    return (latest_snapshot(snapshots).where(F.col("src") != F.col("dst"))
            .select(*MARKET, "src", "dst", "rate", "quote_count")
            .orderBy(*MARKET, "src", "dst"))


def rate_history(snapshots: DataFrame, codes: list[str], base: str) -> DataFrame:
    """``(realm, league, snapshot_ts, src, rate)``: the rate of each code into the
    base currency at every snapshot, resolved as in :func:`resolve_rates`."""
    key = [*MARKET, "snapshot_ts"]
    rate, none = F.col("rate"), F.lit(None).cast("double")
    stored = snapshots.where((F.col("src") != F.col("dst")) & F.array_contains(F.array("src", "dst"), base))
    into = F.col("dst") == base
    found = stored.select(*key, F.when(into, F.col("src")).otherwise(F.col("dst")).alias("src"),
                          F.when(into, rate).alias("direct"), F.when(~into, F.try_divide(F.lit(1.0), rate)).alias("reverse"))
    itself = snapshots.select(*key).distinct().select("*", F.lit(base).alias("src"), F.lit(1.0).alias("direct"), none.alias("reverse"))
    return (found.unionByName(itself).where(F.col("src").isin(codes)).groupBy(*key, "src")
            .agg(F.coalesce(F.max("direct"), F.max("reverse")).alias("rate")).where(F.col("rate").isNotNull()))


def cross_check(snapshots: DataFrame) -> DataFrame:
    """Each latest rate beside the median rate through a third currency.

    ``ratio`` is the stored rate over that median; far from 1, one of them is
    wrong.  Only stored rates make up the two legs of a way; a pair that is only
    stored the other way round has the method ``reverse``.
    """
    rate = F.col("rate")
    latest = latest_snapshot(snapshots).where(
        (F.col("src") != F.col("dst")) & (rate > 0) & (rate < float("inf"))).select(*MARKET, "src", "dst", "rate")
    back = latest.select(*MARKET, F.col("dst").alias("src"), F.col("src").alias("dst"), (1 / rate).alias("back"))
    pairs = latest.join(back, [*MARKET, "src", "dst"], "full")
    ways = (latest.select(*MARKET, "src", F.col("dst").alias("via"), F.col("rate").alias("first"))
            .join(latest.select(*MARKET, F.col("src").alias("via"), "dst", F.col("rate").alias("second")), [*MARKET, "via"])
            .where(F.col("src") != F.col("dst")).groupBy(*MARKET, "src", "dst")
            .agg(F.count("*").alias("ways"), F.median(F.col("first") * F.col("second")).alias("cross_rate")))
    return pairs.join(ways, [*MARKET, "src", "dst"], "left").select(
        *MARKET, "src", "dst", F.coalesce("rate", "back").alias("rate"),
        F.when(rate.isNotNull(), "direct").otherwise("reverse").alias("method"),
        F.coalesce("ways", F.lit(0)).alias("ways"), "cross_rate", (F.coalesce("rate", "back") / F.col("cross_rate")).alias("ratio"))
