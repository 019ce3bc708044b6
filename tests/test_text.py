import pytest
from pyspark.sql import functions as F

from fairprice.functions import text as T


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_property_mode(spark):
    got = _one(spark, T.property_number, ["40-60", "+20%", "3 of 15%", "1,200", None, "5.00%", "1.20", "10–30"])
    assert got == [50.0, 20.0, 15.0, 1.0, 0.0, 5.0, 1.2, 20.0]


def test_modifier_mode(spark):
    got = _one(spark, T.modifier_number, ["5-10", "adds 5-10 cold damage", "3 of 15%", "abc"])
    assert got == [7.5, 5.0, 3.0, 0.0]


def test_plain_decimal(spark):
    got = _one(spark, T.decimal_or_null, ["2", " 3.5 ", "1,200", "", "abc", "-3", "1e3", None])
    assert got == [2.0, 3.5, None, None, None, -3.0, 1000.0, None]


def test_labels(spark):
    got = _one(spark, T.normalize_label, ["[Dexterity|Dex]", "[Physical] Damage", "  Attacks per   Second "])
    assert got == ["dexteritydex", "physical damage", "attacks per second"]


def test_tier_and_integer(spark):
    assert _one(spark, T.tier_number, ["P4", "s10", "7", "x3", None]) == [4, 10, 7, None, None]
    assert _one(spark, T.integer_or_null, ["80", "80a", " 12 ", None]) == [80, None, 12, None]


def test_slug(spark):
    assert _one(spark, T.slug, ["Two%20Hand Swords", "__Bow__", "Dawn (HC)"]) == [
        "two_hand_swords", "bow", "dawn_hc"]


def test_strip_brackets(spark):
    assert _one(spark, T.strip_brackets, ["[Bow]", "Bow", "[Two] Hand"]) == ["Bow", "Bow", "[Two] Hand"]
