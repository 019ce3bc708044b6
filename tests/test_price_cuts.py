"""Price-cut alerts, on made-up fetches and on landed files."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fairprice.plans import jobs
from fairprice.streaming import listings as ST

FETCHES = "id string, fetched_at timestamp, price double, fair_price double, discount_pct double, undervalued boolean"


def _fetch(id_: str, hour: int, price: float, fair: float | None) -> tuple:
    discount = None if fair is None else 100 * (fair - price) / fair
    return (id_, dt.datetime(2026, 5, 1, hour, tzinfo=dt.timezone.utc), price, fair, discount, (discount or 0) >= 25)


def test_cuts_follow_fetch_times(spark):
    rows = [_fetch("a", 1, 90.0, 100.0), _fetch("a", 2, 70.0, 100.0), _fetch("a", 3, 60.0, 100.0),  # two cuts, the first new
            _fetch("a", 4, 65.0, 100.0),                                                            # dearer again
            _fetch("b", 1, 99.0, 100.0), _fetch("b", 2, 80.0, 100.0),                               # cheaper, not undervalued
            _fetch("c", 1, 50.0, 100.0),                                                            # never seen before
            _fetch("d", 1, 9.0, None), _fetch("d", 2, 5.0, None), _fetch("d", 2, 5.0, 8.0), _fetch("d", 2, 7.0, 99.0)]
    want = [("a", 70.0, 60.0, False), ("a", 90.0, 70.0, True), ("d", 9.0, 5.0, True)]
    for landed in (rows, rows[::-1] + rows):
        found = ST.price_cuts(spark.createDataFrame(landed, FETCHES)).collect()
        assert sorted((r.id, r.old_price, r.price, r.newly) for r in found) == want
        assert [r.cut_pct for r in found if r.price == 5.0] == [pytest.approx(100 * 4 / 9)]


def test_order_repeats_and_restarts_change_nothing(spark, tiny):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = pq.read_table(os.path.join(tiny, "listing_docs.parquet"))
    half = docs.num_rows // 2
    staged, landed = os.path.join(work, "staged"), os.path.join(work, "landed")
    os.makedirs(staged)
    os.makedirs(landed)
    # The later half lands first, and some rows land twice.
    pq.write_table(docs.slice(half), f"{staged}/1.parquet")
    pq.write_table(pa.concat_tables([docs.slice(0, half), docs.slice(half, 50)]), f"{staged}/2.parquet")
    shutil.copy(f"{staged}/1.parquet", landed)
    jobs.price_cut_alerts(spark, tiny, source=landed, out=f"{work}/out")
    shutil.copy(f"{staged}/2.parquet", landed)
    resumed = jobs.price_cut_alerts(spark, tiny, source=landed, out=f"{work}/out").collect()
    once = jobs.price_cut_alerts(spark, tiny).collect()
    assert sorted(map(tuple, resumed)) == sorted(map(tuple, once))
    assert len({(r.id, r.fetched_at) for r in once}) == len(once)
