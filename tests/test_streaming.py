import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fairprice.operators import listings as L
from fairprice.plans import jobs
from fairprice.plans.context import Context


def _land(tiny, folder, parts):
    """Split the small listing table into landed files, in order."""
    table = pq.read_table(os.path.join(tiny, "listing_docs.parquet"))
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), name)
        names.append(name)
    return names


def _expected(spark, tiny, files):
    """Brute force: first row of each id in file order, ingested by the
    batch transforms."""
    ctx = Context(spark, tiny)
    docs = (spark.read.parquet(*files)
            .withColumn("_f", F.col("_metadata.file_name"))
            .withColumn("_r", F.col("_metadata.row_index")))
    rows = docs.collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r["_f"], r["_r"])):
        first.setdefault(r["id"], (r["_f"], r["_r"]))
    keep = spark.createDataFrame([(k, f, i) for k, (f, i) in first.items()], "id string, _f string, _r long")
    winners = docs.join(keep, ["id", "_f", "_r"]).drop("_f", "_r")
    ing = L.price_listings(L.flatten(winners), ctx.cmap, ctx.tables.currency_aliases, ctx.base_rates)
    return {r["id"]: r["amount_in_base"] for r in L.accepted(ing).collect()}


def test_stream_matches_batch_and_survives_restart(spark, tiny):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "landed")
    staged = _land(tiny, os.path.join(work, "staged"), 3)
    expected = _expected(spark, tiny, staged)
    out = os.path.join(work, "out")
    os.makedirs(src)
    for f in staged[:2]:
        shutil.copy(f, src)
    jobs.listing_stream_ingest(spark, tiny, source=src, out=out, files_per_trigger=1)
    shutil.copy(staged[2], src)
    got = jobs.listing_stream_ingest(spark, tiny, source=src, out=out, files_per_trigger=1).collect()
    ids = [r["id"] for r in got]
    assert len(ids) == len(set(ids))
    assert {r["id"]: r["amount_in_base"] for r in got} == pytest.approx(expected)


def test_replayed_batch_does_not_duplicate(spark, tiny):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "landed")
    _land(tiny, src, 2)
    out = os.path.join(work, "out")
    first = jobs.listing_stream_ingest(spark, tiny, source=src, out=out, files_per_trigger=1).count()
    # Running again over the same files reads nothing new.
    again = jobs.listing_stream_ingest(spark, tiny, source=src, out=out, files_per_trigger=1).count()
    assert first == again


def test_detection_does_not_depend_on_batching(spark, tiny):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "landed")
    _land(tiny, src, 3)
    one = jobs.stream_detection(spark, tiny, source=src, out=os.path.join(work, "one"))
    many = jobs.stream_detection(spark, tiny, source=src, out=os.path.join(work, "many"),
                                 files_per_trigger=1)
    cols = ["id", "model_key", "fair_price", "current_price", "potential_profit", "discount_pct",
            "undervalued"]
    a = sorted(tuple(r) for r in one.select(*cols).collect())
    b = sorted(tuple(r) for r in many.select(*cols).collect())
    assert len(b) == len({r[0] for r in b})
    assert a == b


def test_streams_fit_slot_caps_without_a_feature_table(spark, tiny):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ctx = Context(spark, tiny)
    jobs._stream_inputs(ctx, scratch, 0.25)
    assert "listing_features" not in vars(ctx)
    caps = lambda table: sorted((str(r.category), r.cap) for r in table.collect())
    assert caps(spark.read.parquet(f"{scratch}/_slot_caps")) == caps(ctx.slot_caps) != []
