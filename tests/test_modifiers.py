"""Modifiers of listings, from loose JSON.  All items are made up."""

import json

from pyspark.sql import functions as F

from fairprice.functions import items as I


def test_loose_modifiers_and_their_texts(spark):
    mods = [1, None, "text",
            {"name": "Storm's", "tier": "P7", "level": "34", "magnitudes": [{"hash": "explicit.stat_1", "min": "13", "max": 28}]},
            {"name": "Half", "level": 0, "magnitudes": [{"hash": "x", "min": 4}, {"hash": "y", "min": None, "max": 3}, 5]},
            {"name": "Adds 3 Fire  Damage", "level": 9}, {"name": "Grants 7 Charms", "magnitudes": []}, {"name": None}]
    df = spark.createDataFrame([(json.dumps({"mods": {"explicit": mods}}),)], "extended string")
    df = df.select(I.classify_modifiers(I.modifiers(F.col("extended")), ["stat_1"]).alias("mods"))
    row = df.select("mods", I.text_modifiers(F.col("mods")).alias("texts")).select(
        "*", I.known_magnitudes(F.col("mods")).alias("known"), I.other_pool(F.col("mods"), F.col("texts")).alias("pool")).first()
    assert [(m.name, m.tier_num, m.level, [g.value for g in m.mags]) for m in row.mods] == [
        ("Storm's", 7, 34, [20.5]), ("Half", None, 0, [2.0, 0.0, 0.0]), ("Adds 3 Fire  Damage", None, 9, []),
        ("Grants 7 Charms", None, None, []), (None, None, None, [])]
    # Only modifiers without known or non-zero magnitudes are read as text.
    assert [(*t.text, t.level) for t in row.texts] == [("mod_add_fire_avg", 3.0, 9.0), (None, 7.0, 1.0)]
    assert [(g.stat_id, g.value) for g in row.known] == [("stat_1", 20.5)]
    assert [tuple(p) for p in row.pool] == [(2.0, 1.0), (7.0, 1.0)]
