"""Cheapest comparable offers against comparing all pairs.  All rows are made up."""

import random

import pytest

from fairprice.operators.comparables import comparable_offers


@pytest.mark.parametrize("chunk", [4_000, 20])
def test_matches_all_pairs(spark, chunk):
    pick = random.Random(2)
    # One item holds most offers; prices and stats often tie.
    rows = [(pick.choice(["hot"] * 8 + ["rare", "odd"]), f"id{k:03}", float(pick.randint(1, 30)),
             [float(pick.randint(0, 4)) for _ in range(3)]) for k in range(300)]
    rows += [("single", "alone", 1.0, [0.0] * 3), ("close", "c1", 1.0, [1.0, 0.0, 0.0]), ("close", "c2", 2.0, [1.0 + 1e-10, 0.0, 0.0])]
    want = {}
    for item, id_, _, stats in rows:
        better = [(p, i) for other, i, p, s in rows
                  if other == item and i != id_ and all(b >= a - 1e-9 for a, b in zip(stats, s))]
        if better:
            want[id_] = min(better)
    table = spark.createDataFrame(rows, "item string, id string, price double, stats array<double>")
    found = {r.id: (r.comparable_price, r.comparable_id) for r in comparable_offers(table, chunk).collect()}
    assert found == want
    assert comparable_offers(table.where("false")).collect() == []
