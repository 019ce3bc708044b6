import random

import pytest
from pyspark.sql import functions as F

from fairprice.operators.quantiles import column_quantiles, exact_quantiles, histogram_quantiles

PROBS = [0.0, 0.05, 0.5, 0.95, 1.0]


def test_matches_percentile_with_ties_and_small_groups(spark):
    rnd = random.Random(11)
    rows = []
    for g in range(8):
        n = [1, 2, 3, 5, 40, 400, 3000, 1][g]
        for _ in range(n):
            v = rnd.choice([1.0, 2.0, 2.0, 3.0]) if g % 2 else round(rnd.gauss(10, 3), 4)
            rows.append((f"g{g}", v))
    rows.append(("g0", None))
    df = spark.createDataFrame(rows, "g string, v double")
    want = {r["g"]: r["q"] for r in df.groupBy("g").agg(
        F.percentile("v", F.array(*[F.lit(p) for p in PROBS])).alias("q")).collect()}
    # A coarse sketch forces the bracketing step to do the work.
    got = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], "v", PROBS, accuracy=50).collect()}
    assert set(got) == set(want)
    for g in want:
        assert got[g] == pytest.approx(want[g], rel=1e-12), g


def test_histogram_quantiles_match_percentile(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["Bow", "Wand", None]), float(rnd.randint(0, 6))) for _ in range(2000)]
    rows += [("Solo", 3.0)]
    df = spark.createDataFrame(rows, "c string, v double")
    want = {r["c"]: r["q"] for r in df.groupBy("c").agg(
        F.percentile("v", F.array(*[F.lit(p) for p in PROBS])).alias("q")).collect()}
    got = {r["c"]: r["q"] for r in histogram_quantiles(df, ["c"], "v", PROBS).collect()}
    assert set(got) == set(want)
    for c in want:
        assert got[c] == pytest.approx(want[c], rel=1e-12), c


def _residuals(spark, n=3000, seed=9):
    """Made-up residual table with ties and a few socket groups."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = round(rnd.gauss(0, 1), 3)
        rows.append((f"id{i}", r, abs(r), rnd.randint(0, 3), max(0.0, round(rnd.gauss(50, 30), 1))))
    return spark.createDataFrame(rows, "id string, residual double, abs_residual double, "
                                       "socket_count int, pdps double")


def test_column_quantiles_match_percentile(spark):
    # Small sketches, so that brackets of a few thousand rows are wide; the columns
    # are dense, tied at the median, mostly zero, constant, short, and empty.
    df = spark.range(5001).select(
        F.pmod(F.xxhash64("id"), F.lit(100_003)).cast("double").alias("dense"),
        F.pmod(F.xxhash64("id"), F.lit(7)).cast("double").alias("tied"),
        F.when(F.col("id") % 5 == 0, F.col("id")).otherwise(0).cast("double").alias("sparse"),
        F.lit(3.5).alias("constant"),
        F.when(F.col("id") < 10, F.col("id")).cast("double").alias("short"),
        F.lit(None).cast("double").alias("empty"))
    for prob in (0.0, 0.3, 0.5, 0.9, 1.0):
        want = df.agg(*[F.percentile(c, prob).alias(c) for c in df.columns]).first().asDict()
        got = column_quantiles(df, df.columns, prob, accuracy=100)
        assert got.pop("empty") is None and want.pop("empty") is None
        assert got == pytest.approx(want, rel=1e-12), prob
    even = df.where("id < 5000")
    want = even.agg(F.percentile("dense", 0.5)).first()[0]
    assert column_quantiles(even, ["dense"], 0.5, accuracy=100)["dense"] == pytest.approx(want, rel=1e-12)
