import pytest
from pyspark.sql import functions as F

from fairprice.operators import collection as C
from fairprice.operators import features as FE
from fairprice.operators import scoring as S
from fairprice.plans import jobs
from fairprice.plans.context import Context


def test_collection_takes_unseen_ids_in_rarity_order(spark):
    rows = [("a", "L", "Bow", "normal", 1.0), ("b", "L", "Bow", "normal", 2.0), ("c", "L", "Bow", "normal", 3.0),
            ("b", "L", "Bow", "magic", 1.0), ("c", "L", "Bow", "magic", 2.0), ("d", "L", "Bow", "magic", 3.0)]
    df = spark.createDataFrame(rows, "id string, league string, category string, rarity string, amount_in_base double")
    taken, audit = C.collect(df, cap=2)
    got = {(r["rarity"], r["id"]) for r in taken.collect()}
    assert got == {("normal", "a"), ("normal", "b"), ("magic", "c"), ("magic", "d")}
    a = {r["rarity"]: r for r in audit.collect()}
    assert (a["magic"]["raw"], a["magic"]["new"], a["magic"]["dropped_seen"]) == (3, 2, 1)
    assert a["normal"]["dropped_cap"] == 1


def test_routing_worked_case(spark):
    df = spark.createDataFrame([("Oak", "Unique"), ("Old oak rod", "Unique"), ("Elm", "Unique"), ("Oak", "Rare")],
                               "name string, rarity string")
    keys = ["Oak_model", "craftables_model"]
    got = [r[0] for r in df.select(S.route(F.col("name"), F.lit(None).cast("string"), F.col("rarity"), keys)).collect()]
    assert got == ["Oak_model", "Oak_model", "craftables_model", "craftables_model"]


def test_detection_worked_case(spark):
    df = spark.createDataFrame([("x", "m", 100.0, 75.0), ("y", "m", 100.0, 76.0), ("z", "m", 100.0, None),
                                ("w", "m", float("nan"), 10.0), ("v", "m", 0.0, 10.0)],
                               "id string, model_key string, fair_price double, current_price double")
    got = {r["id"]: r for r in S.detect(df, 0.25).collect()}
    assert got["x"]["undervalued"] and got["x"]["potential_profit"] == pytest.approx(25.0)
    assert got["x"]["discount_pct"] == pytest.approx(25.0)
    assert not got["y"]["undervalued"]
    assert got["z"]["model_key"] == "N/A" and not got["z"]["undervalued"]
    assert not got["w"]["undervalued"] and got["w"]["potential_profit"] is None
    assert not got["v"]["undervalued"] and got["v"]["discount_pct"] is None


def test_open_slots_worked_case(spark):
    df = spark.createDataFrame([("1", "Bow", 0.0, 0.0, 0.0), ("2", "Bow", 2.0, 1.0, 0.0),
                                ("3", "Bow", 4.0, 0.0, 0.0), ("4", "Bow", 6.0, 0.0, 0.0)],
                               "id string, category string, explicit_mod_count double, "
                               "is_corrupted double, is_unmodifiable double")
    caps = FE.fit_slot_caps(df)
    assert caps.first()["cap"] == pytest.approx(5.7)
    got = {r["id"]: r["open_slots_est"] for r in FE.apply_slot_caps(df, caps).collect()}
    assert got == pytest.approx({"1": 5.7, "2": 0.0, "3": 1.7, "4": 0.0})


def test_folds_are_stable_and_balanced(spark):
    df = spark.range(20000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("id"))
    a = S.assign_folds(df, 42)
    shares = {r["k"]: r["n"] / 20000 for r in a.groupBy(F.coalesce(F.col("fold").cast("string"), F.col("split")).alias("k"))
              .agg(F.count("*").alias("n")).collect()}
    assert shares["test"] == pytest.approx(0.2, abs=0.01)
    assert all(shares[str(f)] == pytest.approx(0.16, abs=0.01) for f in range(5))
    again = S.assign_folds(df.repartition(7), 42)
    assert sorted(a.collect()) == sorted(again.collect())


def test_detection_uses_stored_slot_caps(spark, tiny, tmp_path):
    fitted = jobs.undervalued_detection(spark, tiny)
    # Far higher caps than any run would fit: they must change predictions.
    Context(spark, tiny).slot_caps.withColumn("cap", F.lit(1000.0)).write.parquet(f"{tmp_path}/caps")
    stored = jobs.undervalued_detection(spark, tiny, slot_caps=f"{tmp_path}/caps")
    prices = [{r.id: r.fair_price for r in df.collect()} for df in (fitted, stored)]
    assert prices[0].keys() == prices[1].keys() and prices[0] != prices[1]


def test_listings_are_parsed_once_for_caps_and_features(spark, tiny):
    files = Context(spark, tiny).base_table.inputFiles()
    assert files and not any("listing_docs" in f for f in files)
