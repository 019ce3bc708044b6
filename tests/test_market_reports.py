"""Trade loops, price ranges and stat sets against plain Python.  All rows are made up."""

import datetime as dt
import itertools
import math
import random
import statistics

import numpy as np
import pytest
from fairprice.operators.stat_combos import combo_prices
from fairprice.operators.trade_loops import best_trades, trade_loops

QUOTES = "realm string, league string, base string, quote string, fetched_at timestamp, price double, volume double"


def test_worked_trade_loop(spark):
    noon = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
    rows = [("pc", "L", "b", "a", noon, 2.0, 10.0), ("pc", "L", "b", "a", noon, 2.0, 3.0), ("pc", "L", "b", "a", noon, 3.0, 99.0),
            ("pc", "L", "a", "b", noon, 0.4, 5.0), ("pc", "M", "a", "b", noon, 0.1, 5.0),
            ("pc", "M", "b", "a", noon + dt.timedelta(days=1), 0.1, 5.0)]
    found = trade_loops(best_trades(spark.createDataFrame(rows, QUOTES))).collect()
    assert [(r.league, r.day, r.currency_a, r.currency_b, r.currency_c) for r in found] == [("L", noon.date(), "a", "b", None)]
    assert (found[0].gain, found[0].max_return, found[0].profit) == pytest.approx((1.25, 5.0, 1.0))


def test_trade_loops_by_following_each_path(spark):
    pick = random.Random(1)
    noon = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
    trades = {(buy, pay): (pick.uniform(0.5, 1.6), pick.uniform(1, 50)) for buy, pay in itertools.permutations("abcde", 2)}
    want = {}
    for path in [*itertools.permutations("abcde", 2), *itertools.permutations("abcde", 3)]:
        if path[0] != min(path):
            continue
        gain, most = 1.0, math.inf
        for pay, buy in zip(path, path[1:] + path[:1]):
            price, volume = trades[buy, pay]
            gain, most = gain / price, min(most / price, volume)
        if gain > 1 + 1e-9:
            want[path] = (gain, most, most - most / gain)
    rows = [("pc", "L", buy, pay, noon, *trade) for (buy, pay), trade in trades.items()]
    found = {tuple(c for c in (r.currency_a, r.currency_b, r.currency_c) if c): (r.gain, r.max_return, r.profit)
             for r in trade_loops(best_trades(spark.createDataFrame(rows, QUOTES))).collect()}
    assert found.keys() == want.keys()
    for path, values in want.items():
        assert found[path] == pytest.approx(values)


def test_stat_sets_by_listing_every_subset(spark):
    pick = random.Random(3)
    items = [(pick.choice(["bow", "bow", "axe"]), float(pick.randint(1, 9)), sorted(pick.sample("Zabcd", pick.randint(0, 5))))
             for _ in range(80)] + [("rare", 1.0, ["a"])]
    prices: dict = {}
    for category, price, stats in items:
        for size in range(4):
            for combo in itertools.combinations(stats, size):
                prices.setdefault((category, combo), []).append(price)
    median = {key: statistics.median(p) for key, p in prices.items()}
    want = {}
    for (category, combo), p in prices.items():
        if combo and len(p) >= 5:
            within = max(median[category, tuple(s for s in combo if s != out)] for out in combo)
            want[category, combo] = (len(p), median[category, combo], median[category, combo] / within)
    table = spark.createDataFrame(items, "category string, price double, stats array<string>")
    found = {(r.category, tuple(s for s in (r.stat_1, r.stat_2, r.stat_3) if s)): (r.listings, r.median_price, r.lift)
             for r in combo_prices(table).collect()}
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert found[key] == pytest.approx(values)
