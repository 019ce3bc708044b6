"""Shared derived tables for the jobs over one folder of input tables.

A ``Context`` builds each derived table at most once per job (lazily), so a
job that needs, say, both the ingested listings and the feature table plans
them from the same lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairprice.operators import features as FE
from fairprice.operators import fx, listings as L
from fairprice.operators import scoring as S
from fairprice.session import materialize
from fairprice.sources.tables import Tables


class Context:
    def __init__(self, spark: SparkSession, root: str, base: str = L.BASE_CURRENCY):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.base = base

    # currencies and rates ---------------------------------------------------
    @cached_property
    def cmap(self) -> DataFrame:
        return fx.currency_map(self.tables.currency_catalogue)

    @cached_property
    def codes(self) -> list[str]:
        return fx.currency_codes(self.cmap)

    @cached_property
    def quotes(self) -> DataFrame:
        return fx.exchange_quotes(self.tables.exchange_offers)

    @cached_property
    def base_rates(self) -> DataFrame:
        return fx.rates_to_base(self.tables.rate_snapshots, self.codes, self.base)

    # listings ---------------------------------------------------------------
    @cached_property
    def docs(self) -> DataFrame:
        """Latest fetch per id, flattened, with the nested item block."""
        return L.flatten(L.latest_fetch(self.tables.listing_docs))

    @cached_property
    def ingested(self) -> DataFrame:
        return L.price_listings(self.docs, self.cmap, self.tables.currency_aliases,
                                self.base_rates)

    @cached_property
    def listings(self) -> DataFrame:
        """Accepted listings (flat columns plus ``item``)."""
        return L.accepted(self.ingested)

    # features ---------------------------------------------------------------
    @cached_property
    def stat_feats(self) -> dict[str, list[str]]:
        return FE.stat_features(self.tables.stat_dictionary)

    @cached_property
    def doc_features(self) -> DataFrame:
        """Raw features of every latest-fetch document."""
        return FE.raw_features(self.docs, self.stat_feats)

    @cached_property
    def listing_features(self) -> DataFrame:
        """Raw features of accepted listings, written once to shared storage:
        slot caps and feature rows both read them, and parsing is the long part."""
        raw = FE.raw_features(self.listings, self.stat_feats).drop("item")
        return materialize(raw, self.spark, "listing_features")

    @cached_property
    def slot_caps(self) -> DataFrame:
        return FE.fit_slot_caps(self.listing_features)

    SCORING_KEEP = ["realm", "league", "name", "type_line", "amount_in_base"]

    @cached_property
    def wide_table(self) -> DataFrame:
        """Base features plus the listing columns scoring needs."""
        return FE.feature_rows(self.listing_features, self.tables.unique_bases,
                               caps=self.slot_caps, keep=self.SCORING_KEEP)

    @cached_property
    def base_table(self) -> DataFrame:
        return self.wide_table.drop(*self.SCORING_KEEP)

    @cached_property
    def stored_base_table(self) -> DataFrame:
        """The base table written once to shared storage, for jobs that
        take several passes over it."""
        return materialize(self.base_table, self.spark, "base_table")

    @cached_property
    def scoring_input(self) -> DataFrame:
        """Base features plus the columns scoring needs (market, names,
        asking price), routed to a model."""
        route = S.route(F.col("name"), F.col("type_line"), F.col("rarity"), self.model_keys)
        return self.wide_table.withColumn("model_key", route)

    # models -----------------------------------------------------------------
    @cached_property
    def model_keys(self) -> list[str]:
        return S.model_keys(self.tables.model_registry)

    @cached_property
    def models(self) -> DataFrame:
        return S.model_table(self.tables.model_registry, FE.BASE_FEATURES, self.cmap,
                             self.tables.currency_aliases)

    @cached_property
    def scored(self) -> DataFrame:
        """Scoring input with ``pred_log`` and ``fair_price``."""
        return S.predict(self.scoring_input, self.models, FE.BASE_FEATURES, self.base_rates)

    @cached_property
    def residuals(self) -> DataFrame:
        """Residual table, written once to shared storage: diagnostics take
        several passes over it, and the scoring lineage behind it is long."""
        return materialize(S.residuals(self.scored), self.spark, "residuals")

    @cached_property
    def segments(self) -> DataFrame:
        return FE.segments(FE.with_unique_name(self.docs, self.tables.unique_bases))
