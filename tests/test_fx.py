import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairprice.operators import fx

QUOTE_SCHEMA = "realm string, league string, base string, quote string, price double, volume double"


def _rates(spark, groups):
    rows = [("pc", "L", b, q, float(p), float(v)) for (b, q), pv in groups.items() for p, v in pv]
    out = fx.robust_rates(spark.createDataFrame(rows, QUOTE_SCHEMA)).collect()
    return {(r["base"], r["quote"]): r for r in out}


def _brute(prices, vols):
    """Straightforward per-pair rule: trim to [p5, p95] with linear
    interpolation, then a MAD filter, then the volume-weighted mean."""
    p, v = np.asarray(prices, float), np.asarray(vols, float)
    if len(p) >= 5:
        lo, hi = np.quantile(p, [0.05, 0.95])
        keep = (p >= lo - abs(lo) * 1e-12) & (p <= hi + abs(hi) * 1e-12)
        p, v = p[keep], v[keep]
        m = np.median(p)
        mad = np.median(np.abs(p - m))
        if mad != 0:
            keep = np.abs(0.6745 * (p - m) / mad) <= 3.5
            p, v = p[keep], v[keep]
    return float((p * v).sum() / v.sum())


def test_worked_rates(spark):
    got = _rates(spark, {
        ("a", "b"): list(zip([1, 10, 10, 11, 12, 13, 50, 100], [1, 2, 1, 1, 3, 3, 1, 1])),
        ("a", "c"): list(zip([1, 2, 3, 100], [1, 1, 1, 1])),
        ("b", "c"): list(zip([1, 5, 5, 5, 5, 9, 100], [1] * 7)),
    })
    assert got[("a", "b")]["rate"] == pytest.approx(11.6)
    assert got[("a", "c")]["rate"] == pytest.approx(26.5)
    assert got[("b", "c")]["rate"] == pytest.approx(5.8)
    assert got[("a", "b")]["quote_count"] == 8


def test_rates_match_brute_force(spark):
    rnd = random.Random(7)
    groups = {}
    for i in range(12):
        n = rnd.choice([1, 2, 4, 5, 6, 9, 30])
        prices = [round(rnd.lognormvariate(2, 0.3), 3) for _ in range(n)]
        if n > 5:
            prices[0] *= 12  # an outlier far above the market
            prices[1] = prices[2]  # ties
        groups[(f"c{i}", "ash")] = [(p, rnd.choice([1, 2, 5])) for p in prices]
    got = _rates(spark, groups)
    for key, pv in groups.items():
        ps, vs = zip(*pv)
        assert got[key]["rate"] == pytest.approx(_brute(ps, vs), rel=1e-9), key


def test_ties_on_bounds_are_kept(spark):
    got = _rates(spark, {("a", "b"): [(0.1, 1.0)] * 5})
    assert got[("a", "b")]["kept"] == 5
    assert got[("a", "b")]["rate"] == pytest.approx(0.1)


def test_quotes_keep_only_valid_offers(spark):
    # Made-up exchange responses: one valid offer, one for another pair,
    # junk and zero amounts, and a repeated offer id.
    leg = "struct<currency:string, amount:string>"
    schema = (f"offer_id string, realm string, league string, fetched_at timestamp, have string, "
              f"want string, seller string, offers array<struct<item:{leg}, exchange:{leg}>>")
    import datetime as dt
    ts = dt.datetime(2026, 3, 1)
    offers = [
        (("ash", "2"), ("dus", "10")),
        (("dus", "2"), ("ash", "10")),
        (("ash", "1,5"), ("dus", "3")),
        (("ash", "0"), ("dus", "3")),
        (("ash", "NaN"), ("dus", "3")),
        (("ash", "4"), ("dus", "-1")),
    ]
    arr = [{"item": {"currency": a[0], "amount": a[1]}, "exchange": {"currency": b[0], "amount": b[1]}}
           for a, b in offers]
    rows = [("o1", "pc", "L", ts, "ash", "dus", "s", arr), ("o1", "pc", "L", ts, "ash", "dus", "s", arr)]
    q = fx.exchange_quotes(spark.createDataFrame(rows, schema)).collect()
    assert [(r["price"], r["volume"]) for r in q] == [(5.0, 2.0)]


def _snapshots(spark):
    import datetime as dt
    ts = dt.datetime(2026, 3, 1)
    rows = [("pc", "L", ts, "A", "B", 80.0, 3), ("pc", "L", ts, "B", "A", 0.01, 3),
            ("pc", "L", ts, "A", "C", 4.0, 3),
            # an older snapshot must not be used
            ("pc", "L", dt.datetime(2026, 2, 1), "B", "C", 9.0, 3)]
    return spark.createDataFrame(rows, "realm string, league string, snapshot_ts timestamp, src string, "
                                       "dst string, rate double, quote_count int")


def test_resolution(spark):
    out = fx.resolve_rates(_snapshots(spark), ["A", "B", "C"]).collect()
    got = {(r["src"], r["dst"]): (r["rate"], r["method"]) for r in out}
    assert got[("A", "A")] == (1.0, "identity")
    assert got[("A", "B")] == (80.0, "direct")
    assert got[("C", "A")] == (pytest.approx(0.25), "reverse")
    assert got[("A", "C")] == (4.0, "direct")
    assert ("B", "C") not in got


def test_canonical_priority(spark):
    cmap = spark.createDataFrame([("dus", "Dusk Pearl"), ("ash", "Ashen Orb"), ("orb", "dus")],
                                 "code string, display_name string")
    aliases = spark.createDataFrame([("dusk pearls", "dus"), ("ashen orb", "orb")], "alias string, code string")
    toks = spark.createDataFrame([(t,) for t in ["Dusk Pearl", "dus", "DUSK PEARLS", "ASHEN ORB",
                                                 "ash", " dus", "pebble", ""]], "t string")
    got = {r["t"]: (r["code"], r["rule"]) for r in fx.canonicalize(toks, "t", cmap, aliases).collect()}
    assert got["Dusk Pearl"] == ("dus", "name")
    assert got["dus"] == ("orb", "name")
    assert got["DUSK PEARLS"] == ("dus", "alias")
    assert got["ASHEN ORB"] == ("orb", "alias")
    assert got["ash"] == ("ash", "code")
    assert got[" dus"] == (None, "unknown")
    assert got["pebble"] == (None, "unknown")


def test_catalogue_map(spark):
    rows = [(1, "Currency", 1, "ash", "Ashen Orb"), (1, "Currency", 2, "greater-ash", "Greater"),
            (1, "Currency", 3, "dus-shard", "Shard"), (1, "Currency", 4, "", "Blank"),
            (1, "Currency", 5, "dus", "Dusk Pearl"), (1, "Currency", 6, "dus", "Dusk Pearl New"),
            (2, "Fragments", 1, "frag", "Fragment"), (3, "Currency", 1, "late", "Late")]
    cat = spark.createDataFrame(rows, "section_pos int, section_label string, entry_pos int, "
                                      "entry_id string, entry_text string")
    got = {r["code"]: r["display_name"] for r in fx.currency_map(cat).collect()}
    assert got == {"ash": "Ashen Orb", "dus": "Dusk Pearl New"}
