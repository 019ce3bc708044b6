"""Worked cases of combined files, restored units, price bands and markets without rates."""

import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fairprice.operators import collection, design
from fairprice.operators import listings as L


def test_files_are_combined_by_column_name(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("a", 1.0), ("a", 1.0)], "id string, price double").write.parquet(f"{out}/1")
    spark.createDataFrame([("x", "a")], "name string, id string").write.parquet(f"{out}/2")
    for n, order in enumerate(([1, 2], [2, 1])):
        rows = collection.combine_files(spark, [f"{out}/{i}" for i in order], f"{out}/all{n}")
        assert sorted(rows.select("id", "price", "name").collect(), key=str) == sorted(
            [("a", 1.0, None), ("a", 1.0, None), ("a", None, "x")], key=str)
    with pytest.raises(AnalysisException):
        collection.combine_files(spark, [f"{out}/1", f"{out}/3"], f"{out}/none")


def test_scaled_values_return_to_their_units(spark):
    scaled = spark.createDataFrame([("s", "a", "f", 1.224745), ("s", "b", "f", None)],
                                   "segment string, id string, feature string, z double")
    scaler = spark.createDataFrame([("s", "f", 2.0, 0.816497), ("t", "f", 9.0, 9.0)],
                                   "segment string, feature string, mean double, std double")
    found = {r["id"]: r["value"] for r in design.restore_units(scaled, scaler).collect()}
    assert found["a"] == pytest.approx(3.0, abs=1e-5)
    assert found["b"] is None


def test_market_without_rates_prices_nothing(spark, monkeypatch):
    flat = spark.createDataFrame([("a", "pc", "Old", 5.0, "ash"), ("b", "pc", "New", 5.0, "ash")],
                                 "id string, realm string, league string, amount_original double, currency_token string")
    rates = spark.createDataFrame([("pc", "New", "ash", 1.0)], "realm string, league string, src string, rate double")
    coded = flat.withColumn("code", F.lit("ash")).withColumn("rule", F.lit("code"))
    monkeypatch.setattr(L.fx, "canonicalize", lambda *_: coded)
    found = {r["id"]: (r["status"], r["amount_in_base"]) for r in L.price_listings(flat, None, None, rates).collect()}
    assert found == {"a": ("no_rate", None), "b": ("ok", 5.0)}
