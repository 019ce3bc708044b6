"""Readers for the marketplace tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a root
folder.  Reads are lazy, so Catalyst prunes nested columns and pushes filters
into the scan.  A missing table is an error, not an empty frame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables whose size is fixed by the marketplace, not by traffic.  They are
# small enough to broadcast; ``small`` still checks before it does.
DIMENSIONS = ("currency_catalogue", "currency_aliases", "stat_dictionary",
              "unique_bases", "rate_snapshots", "model_registry")

# Rows above which a "small" table is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


# Size checks already made in this process, by plan hash and limit.
_CHECKED: dict[tuple[int, int], bool] = {}


def small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast-hint ``df`` if it holds at most ``limit`` rows.

    The count is one cheap job over a dimension-sized input, made once per
    distinct plan.  Beyond the limit the frame is returned unhinted, and the
    planner picks a shuffle join.
    """
    key = (df.semanticHash(), limit)
    if key not in _CHECKED:
        _CHECKED[key] = df.limit(limit + 1).count() <= limit
    return F.broadcast(df) if _CHECKED[key] else df


class Tables:
    """Lazy handles on the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def listing_docs(self) -> DataFrame:
        return self.read("listing_docs")

    @cached_property
    def exchange_offers(self) -> DataFrame:
        return self.read("exchange_offers")

    @cached_property
    def currency_catalogue(self) -> DataFrame:
        return self.read("currency_catalogue")

    @cached_property
    def currency_aliases(self) -> DataFrame:
        return self.read("currency_aliases")

    @cached_property
    def stat_dictionary(self) -> DataFrame:
        return self.read("stat_dictionary")

    @cached_property
    def unique_bases(self) -> DataFrame:
        return self.read("unique_bases")

    @cached_property
    def rate_snapshots(self) -> DataFrame:
        return self.read("rate_snapshots")

    @cached_property
    def model_registry(self) -> DataFrame:
        return self.read("model_registry")
