"""Prices at the rates of their own time, and rates checked through a third currency.

All rows are made up.
"""

import datetime as dt

from pyspark.sql import functions as F

from fairprice.operators import fx, history

UTC = dt.timezone.utc
CODES = ["ash", "dus", "opal"]


def day(k, hour=0):
    return dt.datetime(2026, 3, k, hour, tzinfo=UTC)


def snapshots(spark, rows):
    return spark.createDataFrame([("pc", "L", *r) for r in rows],
                                 "realm string, league string, snapshot_ts timestamp, src string, dst string, rate double")


def test_rates_of_the_last_snapshot_before_the_fetch(spark):
    rates = fx.rate_history(snapshots(spark, [
        (day(5), "dus", "ash", 2.0), (day(5), "ash", "opal", 0.25), (day(9), "dus", "ash", 3.0), (day(9), "ash", "dus", 9.0)]), CODES, "ash")
    rows = [("early", day(1), 10.0, "dus"), ("between", day(8), 10.0, "dus"), ("at", day(9), 10.0, "dus"),
            ("reverse", day(6), 10.0, "opal"), ("gone", day(10), 10.0, "opal"), ("base", day(10), 10.0, "ash"),
            ("free", day(10), 0.0, "ash"), ("unknown", day(10), 5.0, "pebble")]
    rows = spark.createDataFrame(rows, "id string, fetched_at timestamp, amount_original double, currency_token string")
    rows = rows.select("*", F.lit("pc").alias("realm"), F.lit("L").alias("league"))
    cmap = spark.createDataFrame([(c, c.title()) for c in CODES], "code string, display_name string")
    aliases = spark.createDataFrame([], "alias string, code string")
    found = history.price_when_fetched(rows, cmap, aliases, rates).collect()
    assert {r.id: r.price for r in found} == {"early": 20.0, "between": 20.0, "at": 30.0, "reverse": 40.0, "base": 10.0}


def test_daily_prices(spark):
    rows = [("pc", "L", "craftables", dt.date(2026, 3, 1), p) for p in (4.0, 1.0, 2.0, 9.0)] + [("pc", "L", "b", dt.date(2026, 3, 1), 5.0)]
    table = spark.createDataFrame(rows, "realm string, league string, segment string, day date, price double")
    found = {r.segment: (r.listings, r.low_price, r.median_price) for r in history.daily_prices(table).collect()}
    assert found == {"craftables": (4, 1.0, 3.0), "b": (1, 5.0, 5.0)}


def test_cross_rates(spark):
    found = fx.cross_check(snapshots(spark, [
        (day(1), "dus", "ash", 99.0), (day(2), "dus", "ash", 2.0), (day(2), "ash", "opal", 3.0), (day(2), "dus", "opal", 12.0),
        (day(2), "dus", "dus", 1.0), (day(2), "opal", "dus", float("nan"))])).collect()
    assert {(r.src, r.dst): (r.method, r.ways, r.ratio) for r in found} == {
        ("dus", "ash"): ("direct", 0, None), ("ash", "opal"): ("direct", 0, None), ("dus", "opal"): ("direct", 1, 2.0),
        ("ash", "dus"): ("reverse", 0, None), ("opal", "ash"): ("reverse", 0, None), ("opal", "dus"): ("reverse", 0, None)}
