"""Listing ingestion and undervaluation detection as Structured Streaming jobs.

Landed listing documents are read with ``readStream`` (a file source, files
in arrival order) and processed per micro-batch with ``foreachBatch``:

1. inside the batch, the first row of each id in arrival order (file name,
   then row position in the file) is kept;
2. ids already seen by earlier batches are removed by an anti-join with the
   ``seen`` table.  That table is partitioned by ingestion day and only the
   days inside the retention window are read, so the de-duplication state
   is bounded by ingestion time, as a watermark would bound it;
3. the winners go through the same ingestion (and, for detection, feature,
   routing and scoring) transforms as the batch jobs;
4. every output is written under ``batch_id=<n>`` with overwrite, so a batch
   that is replayed after a restart replaces its own earlier output instead
   of adding to it.  The query's checkpoint records which files each batch
   read, which makes the replay read the same files.

Static inputs (currency tables, rates, models, slot caps) are planned once
before the stream starts and joined to each micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairprice.operators import features as FE
from fairprice.operators import listings as L
from fairprice.operators import scoring as S

DEFAULT_RETENTION = dt.timedelta(days=30)
STREAM_COLUMNS = ["id", "seller", "category", "rarity", "amount_original", "currency_original",
                  "rate", "amount_in_base"]


def table_glob(root: str, name: str) -> str:
    """A path that matches exactly the table ``<name>.parquet`` under
    ``root``, written as a glob.  A file source needs a folder unless its
    path is a glob; the glob works both for a single landed file and for a
    folder of part files."""
    return f"{root.rstrip('/')}/{name}.[p]arquet"


def read_stream(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Listing documents as a stream, with their arrival position."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return (reader.parquet(source)
            .withColumn("_file", F.col("_metadata.file_name"))
            .withColumn("_row", F.col("_metadata.row_index")))


def first_arrivals(batch: DataFrame, seen_path: str, batch_id: int,
                   retention: dt.timedelta = DEFAULT_RETENTION) -> DataFrame:
    """Rows of ``batch`` that are the first arrival of their id: first in
    arrival order within the batch, and not seen by an earlier batch within
    the retention window."""
    w = Window.partitionBy("id").orderBy(F.col("_file"), F.col("_row"))
    first = batch.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    spark = batch.sparkSession
    try:
        seen = spark.read.parquet(seen_path)
    except Exception as e:  # the first batch finds no table yet
        if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
            raise
        return first
    lo = batch.agg(F.min("fetched_at").alias("lo")).first()["lo"]
    if lo is None:
        return first
    since = (lo - retention).date()
    recent = (seen.where((F.col("day") >= F.lit(since)) & (F.col("batch_id") != batch_id))
              .select("id").distinct())
    return first.join(recent, "id", "left_anti")


def _write(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Idempotent per-batch write: the batch's own folder is replaced."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


class ListingStream:
    """Static lookups for per-batch ingestion, planned once."""

    def __init__(self, cmap: DataFrame, aliases: DataFrame, base_rates: DataFrame):
        self.cmap, self.aliases, self.base_rates = cmap, aliases, base_rates

    def ingest(self, winners: DataFrame) -> DataFrame:
        flat = L.flatten(winners.drop("_file", "_row"))
        return L.price_listings(flat, self.cmap, self.aliases, self.base_rates)


def ingest_batches(stream: ListingStream, out: str, retention: dt.timedelta = DEFAULT_RETENTION,
                   on_accepted=None):
    """The ``foreachBatch`` function of stream ingestion.  ``on_accepted``
    may add further per-batch outputs from the accepted listings."""
    def run(batch: DataFrame, batch_id: int) -> None:
        winners = first_arrivals(batch, f"{out}/seen", batch_id, retention).persist()
        ingested = stream.ingest(winners).persist()
        _write(L.accepted(ingested).select(*STREAM_COLUMNS, "realm", "league", "name", "type_line",
                                           "corrupted", "duplicated", "unmodifiable", "item"),
               f"{out}/listings", batch_id)
        _write(L.rejected(ingested), f"{out}/rejects", batch_id)
        if on_accepted is not None:
            on_accepted(L.accepted(ingested), batch_id)
        # The seen ids go last: a batch that fails before this point is
        # replayed from scratch and still finds its ids unseen.
        _write(winners.select("id", F.to_date("fetched_at").alias("day")), f"{out}/seen", batch_id,
               partition_by=["day"])
        ingested.unpersist()
        winners.unpersist()
    return run


def run_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str, handler,
               files_per_trigger: int | None = None) -> None:
    """Process everything that has landed in ``source`` and stop
    (``availableNow``); a later call resumes from ``checkpoint``."""
    q = (read_stream(spark, source, schema, files_per_trigger).writeStream
         .foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


class DetectionStream:
    """Static inputs for per-batch scoring: stored slot caps, models, the
    list of model keys and rates, all planned once."""

    def __init__(self, stat_feats, unique_bases: DataFrame, caps: DataFrame, models: DataFrame,
                 model_keys: list[str], base_rates: DataFrame,
                 threshold: float = S.DEFAULT_THRESHOLD):
        self.stat_feats, self.unique_bases, self.caps = stat_feats, unique_bases, caps
        self.models, self.model_keys, self.base_rates = models, model_keys, base_rates
        self.threshold = threshold

    def detect(self, accepted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        raw = FE.raw_features(accepted, self.stat_feats)
        rows = FE.feature_rows(raw, self.unique_bases, caps=self.caps,
                               keep=["realm", "league", "name", "type_line", "amount_in_base", *keep])
        routed = rows.withColumn("model_key", S.route(F.col("name"), F.col("type_line"),
                                                      F.col("rarity"), self.model_keys))
        scored = S.predict(routed, self.models, FE.BASE_FEATURES, self.base_rates)
        return S.detect(scored.withColumnRenamed("amount_in_base", "current_price"), self.threshold, keep)


def detection_outputs(detector: DetectionStream, out: str):
    """Per-batch audit and undervalued sinks (``on_accepted`` hook)."""
    def run(accepted: DataFrame, batch_id: int) -> None:
        audit = detector.detect(accepted).persist()
        _write(audit, f"{out}/audit", batch_id)
        _write(audit.where(F.col("undervalued")), f"{out}/undervalued", batch_id)
        audit.unpersist()
    return run


# --------------------------------------------------------------------------
# Price cuts
# --------------------------------------------------------------------------

FETCH_COLUMNS = ["price", "fair_price", "discount_pct", "undervalued"]


def fetch_batches(stream: ListingStream, detector: DetectionStream, out: str):
    """The ``foreachBatch`` function that scores every fetch, refetches
    included, and stores those with a price above zero."""
    def run(batch: DataFrame, batch_id: int) -> None:
        price = F.col("amount_in_base")
        priced = L.accepted(stream.ingest(batch)).where((price > 0) & (price < float("inf")))
        scored = detector.detect(priced, keep=("fetched_at",)).withColumnRenamed("current_price", "price")
        _write(scored.select("id", "fetched_at", *FETCH_COLUMNS), f"{out}/fetches", batch_id)
    return run


def price_cuts(fetches: DataFrame) -> DataFrame:
    """Fetches that are undervalued at a lower price than the id's fetch before.

    Only the times of fetches count, not the order in which they landed.  Of
    fetches of one id at one time the cheapest counts, then the one with the
    highest fair price, so rows that landed twice change nothing."""
    fair = F.col("fair_price")
    best = (fetches.groupBy("id", "fetched_at")
            .agg(F.min(F.struct("price", fair.isNull().alias("unknown"), (-fair).alias("less"), *FETCH_COLUMNS[1:])).alias("f"))
            .select("id", "fetched_at", *[F.col(f"f.{c}").alias(c) for c in FETCH_COLUMNS]))
    before = lambda column: F.lag(column).over(Window.partitionBy("id").orderBy("fetched_at"))
    return (best.withColumn("old_price", before("price")).withColumn("newly", ~before("undervalued"))
            .where(F.col("undervalued") & (F.col("price") < F.col("old_price")))
            .select("id", "fetched_at", "old_price", "price", (100 * (1 - F.col("price") / F.col("old_price"))).alias("cut_pct"),
                    "fair_price", "discount_pct", "newly"))
