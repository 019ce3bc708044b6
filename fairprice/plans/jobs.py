"""One job per named query over a folder of input tables.

Every function takes ``(spark, root)`` where ``root`` holds the input tables
as ``<name>.parquet`` and returns a DataFrame.  Jobs that persist results
write them under a fresh folder in the cluster's shared storage
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairprice.operators import boosting as B
from fairprice.operators import collection as C
from fairprice.operators import design as DS
from fairprice.operators import diagnostics as D
from fairprice.operators import scoring as S
from fairprice.operators.comparables import comparable_offers
from fairprice.operators.stat_combos import combo_prices
from fairprice.operators.trade_loops import best_trades, trade_loops
from fairprice.operators import features as FE
from fairprice.operators import fx, history as H, listings as L
from fairprice.operators import neighbours as N
from fairprice.operators import price_ranges as PR
from fairprice.operators import training as TR
from fairprice.operators import trees as T
from fairprice.operators.tree_values import explain
from fairprice.plans.context import Context
from fairprice.streaming import listings as ST
from fairprice.functions.items import TEXT_FEATURES, known_magnitudes, stat_sums
from fairprice.session import materialize, run_dir
from fairprice.sources.sinks import write_nonempty, write_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

# Descriptive columns one-hot encoded for design matrices, and the baseline
# column preferred in each family.
ONEHOT_COLUMNS = ["rarity", "category"]
ONEHOT_BASELINES = {"rarity_": "rarity_normal"}


# --------------------------------------------------------------------------
# Currencies and rates
# --------------------------------------------------------------------------

def currency_catalogue_map(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).cmap


def currency_canonicalize(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    return fx.currency_tokens(ctx.tables.listing_docs, ctx.cmap, ctx.tables.currency_aliases)


def exchange_quotes(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).quotes


def fx_rate_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the rate snapshot and save it partitioned by market."""
    ctx = Context(spark, root)
    path = run_dir(spark, "rate_snapshot")
    write_nonempty(fx.rate_snapshot(ctx.quotes), path, "rate snapshot", ["realm", "league"])
    return spark.read.parquet(path).select(
        "realm", "league", "snapshot_ts", "src", "dst", "rate", "quote_count", "kept",
        "median_price")


def fx_rate_approx(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    return fx.rate_snapshot(ctx.quotes, exact=False).select(
        "realm", "league", "src", "dst", "rate", "quote_count")


def fx_pair_gaps(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    return fx.pair_gaps(ctx.quotes, ctx.tables.exchange_offers, ctx.codes)


def fx_rate_resolve(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    return fx.resolve_rates(ctx.tables.rate_snapshots, ctx.codes)


def fx_snapshot_freshness(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          ttl_hours: float = 1080.0, force: bool = False) -> DataFrame:
    ctx = Context(spark, root)
    return fx.snapshot_freshness(ctx.tables.rate_snapshots, ctx.tables.exchange_offers,
                                 as_of, ttl_hours, force)


def fx_rate_report(spark: SparkSession, root: str) -> DataFrame:
    return fx.rate_report(Context(spark, root).tables.rate_snapshots)


# --------------------------------------------------------------------------
# Listings
# --------------------------------------------------------------------------

def listing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest landed documents: write the listings table (with the nested
    item block for feature jobs) and the reject table; return the listings."""
    ctx = Context(spark, root)
    out = run_dir(spark, "listings")
    ingested = ctx.ingested
    write_table(L.accepted(ingested).drop("status"), f"{out}/listings")
    write_table(L.rejected(ingested), f"{out}/rejects")
    return spark.read.parquet(f"{out}/listings").select(*L.LISTING_COLUMNS)


def listing_rejects(spark: SparkSession, root: str) -> DataFrame:
    return L.rejected(Context(spark, root).ingested)


def listing_search(spark: SparkSession, root: str, league: str = "Standard",
                   category: str = "Bow", rarity: str = "rare", order: str = "asc",
                   limit: int = 150) -> DataFrame:
    return L.search(Context(spark, root).listings, league, category, rarity, order, limit)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return L.profile(L.listing_table(Context(spark, root).ingested))


def training_set_collect(spark: SparkSession, root: str, cap: int = C.DEFAULT_CAP) -> DataFrame:
    """Collect and save the training sets; return the taken rows."""
    ctx = Context(spark, root)
    out = run_dir(spark, "training_sets")
    taken, _ = C.collect(ctx.listings, cap)
    C.write_training_sets(taken, out)
    return (spark.read.parquet(f"{out}/by_stratum")
            .select("id", "league", "category", "rarity", "amount_in_base", "rank"))


def training_manifest(spark: SparkSession, root: str, cap: int = C.DEFAULT_CAP) -> DataFrame:
    ctx = Context(spark, root)
    out = run_dir(spark, "training_sets")
    taken, _ = C.collect(ctx.listings, cap)
    C.write_training_sets(taken, out)
    return C.manifest(spark.read.parquet(f"{out}/by_stratum"), out)


def collection_audit(spark: SparkSession, root: str, cap: int = C.DEFAULT_CAP) -> DataFrame:
    _, audit = C.collect(Context(spark, root).listings, cap)
    return audit


# --------------------------------------------------------------------------
# Features
# --------------------------------------------------------------------------

def attribute_table(spark: SparkSession, root: str) -> DataFrame:
    return FE.attribute_rows(Context(spark, root).docs)


def modifier_table(spark: SparkSession, root: str) -> DataFrame:
    return FE.modifier_rows(Context(spark, root).docs)


def price_targets(spark: SparkSession, root: str) -> DataFrame:
    return FE.with_targets(Context(spark, root).listings).select("id", "price", "log_price")


def unique_name_resolve(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    return FE.with_unique_name(ctx.docs, ctx.tables.unique_bases).select("id", "unique_name")


def feature_segments(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).segments


def min_support_segments(spark: SparkSession, root: str) -> DataFrame:
    return FE.min_support_segments(Context(spark, root).listings)


def requirement_features(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).doc_features.select("id", *FE.REQUIREMENT_FEATURES)


def property_features(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).doc_features.select("id", *FE.PROPERTY_FEATURES)


def known_stat_sums(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    return FE.stat_rows(ctx.doc_features, ctx.stat_feats)


def modifier_summary(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).doc_features.select("id", *FE.SUMMARY_FEATURES)


def modifier_text_features(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).doc_features.select("id", *TEXT_FEATURES)


def flag_features(spark: SparkSession, root: str) -> DataFrame:
    f = Context(spark, root).doc_features
    return f.select("id", "is_corrupted", "is_unmodifiable", "is_duplicated", "socket_count",
                    F.col("ilvl_f").alias("ilvl"))


def dps_features(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).doc_features.select("id", *FE.DPS_FEATURES)


def open_slot_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Fit and store the per-category slot caps; return the estimates."""
    ctx = Context(spark, root)
    path = run_dir(spark, "slot_caps")
    write_table(ctx.slot_caps, path)
    caps = spark.read.parquet(path)
    return FE.apply_slot_caps(ctx.listing_features, caps).select(
        "id", "category", "cap", "open_slots_est")


def base_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).base_table


# --------------------------------------------------------------------------
# Scoring and detection
# --------------------------------------------------------------------------

def holdout_folds(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    rows = Context(spark, root).listings.where(F.col("amount_in_base").isNotNull()).select("id")
    return S.assign_folds(rows, seed).select("id", "split", "fold")


def model_routing(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    item = F.col("item")
    return ctx.docs.select("id", S.route(item["name"], item["typeLine"], item["rarity"],
                                         ctx.model_keys).alias("model_key"))


def fair_price_scoring(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).scored.select("id", "model_key", "pred_log", "fair_price")


def _detection(ctx: Context, threshold: float) -> DataFrame:
    return S.detect(ctx.scored.withColumnRenamed("amount_in_base", "current_price"), threshold)


def undervalued_detection(spark: SparkSession, root: str,
                          threshold: float = S.DEFAULT_THRESHOLD, slot_caps: str | None = None) -> DataFrame:
    """Score every listing with stored caps and registered models; write the
    audit table (every listing) and the undervalued table.

    ``slot_caps`` is the path of the caps that a former run stored.  Only the first
    run, which has none, fits them; it stores them in its folder."""
    ctx = Context(spark, root)
    out = run_dir(spark, "detection")
    if slot_caps is None:
        slot_caps = write_table(ctx.slot_caps, f"{out}/slot_caps")
    ctx.slot_caps = spark.read.parquet(slot_caps)
    detected = _detection(ctx, threshold)
    write_table(detected, f"{out}/audit")
    audit = spark.read.parquet(f"{out}/audit")
    write_table(audit.where(F.col("undervalued")), f"{out}/undervalued")
    return audit


def opportunity_ranking(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    return S.rank_opportunities(_detection(Context(spark, root), S.DEFAULT_THRESHOLD), limit)


def metrics_by_split(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    ctx = Context(spark, root)
    rows = S.assign_folds(ctx.scored.where(F.col("pred_log").isNotNull() & (F.col("price") > 0)), seed)
    rows = rows.select("model_key", "split", F.col("log_price").alias("actual"),
                       F.col("pred_log").alias("predicted"))
    both = rows.unionByName(rows.withColumn("split", F.lit("all")))
    return S.regression_metrics(both, ["model_key", "split"])


def coefficient_ranking(spark: SparkSession, root: str) -> DataFrame:
    return S.coefficient_ranking(Context(spark, root).tables.model_registry)


def price_attribution(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    return S.attribution(ctx.scored, ctx.tables.model_registry, FE.BASE_FEATURES)


def residual_table(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).residuals


def residual_bias_by_group(spark: SparkSession, root: str) -> DataFrame:
    return D.bias_by_group(Context(spark, root).residuals)


def residual_histogram(spark: SparkSession, root: str) -> DataFrame:
    return D.histogram(Context(spark, root).residuals)


def residual_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return D.box_stats(Context(spark, root).residuals)


def residual_qq(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    res = S.assign_folds(Context(spark, root).residuals, seed)
    return D.qq_table(res.where(F.col("split") == "train"))


def error_by_price_band(spark: SparkSession, root: str) -> DataFrame:
    return D.error_by_price_band(Context(spark, root).residuals)


def error_by_rarity_dps(spark: SparkSession, root: str) -> DataFrame:
    return D.error_by_rarity_dps(Context(spark, root).residuals)


def bias_alerts(spark: SparkSession, root: str) -> DataFrame:
    return D.bias_alerts(Context(spark, root).residuals)


def worst_predictions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return D.worst_predictions(Context(spark, root).residuals, n)


# --------------------------------------------------------------------------
# Feature-table statistics, scaling and collinearity
# --------------------------------------------------------------------------

def _features_of(ctx: Context) -> tuple[DataFrame, list[str]]:
    return ctx.stored_base_table, list(FE.BASE_FEATURES)


def feature_prune(spark: SparkSession, root: str, deny: list[str] | None = None) -> DataFrame:
    df, feats = _features_of(Context(spark, root))
    return DS.prune(df, feats, deny)


def feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    df, feats = _features_of(Context(spark, root))
    return DS.coverage(df, feats)


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    df, feats = _features_of(Context(spark, root))
    return DS.profile(df, feats + ["log_price"])


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    df, feats = _features_of(Context(spark, root))
    return DS.quality_gate(df, feats)


def zscore_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit per-segment scalers and write the scaler table."""
    ctx = Context(spark, root)
    df, feats = _features_of(ctx)
    rows = FE.by_segment(df)
    path = run_dir(spark, "scalers")
    write_table(DS.zscore_fit(rows, feats, ["segment"]), path)
    return spark.read.parquet(path)


def correlated_pairs(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    df, feats = _features_of(Context(spark, root))
    pairs = DS.correlated_pairs(DS.moments(df, feats), threshold)
    return spark.createDataFrame(pairs, "feature_a string, feature_b string, r double, abs_r double")


def _kept(ctx: Context) -> tuple[DataFrame, list[str]]:
    df, feats = _features_of(ctx)
    return df, DS.kept_features(DS.prune(df, feats))


def vif_table(spark: SparkSession, root: str) -> DataFrame:
    df, kept = _kept(Context(spark, root))
    v = DS.vif(DS.moments(df, kept))
    rows = [(f, x, 0.0 if x == float("inf") else 1.0 / x, DS.vif_band(x)) for f, x in v.items()]
    return spark.createDataFrame(rows, "feature string, vif double, tolerance double, band string")


def vif_elimination(spark: SparkSession, root: str, threshold: float = 10.0,
                    max_rounds: int = 100) -> DataFrame:
    df, kept = _kept(Context(spark, root))
    rows = DS.vif_elimination(DS.moments(df, kept), threshold, max_rounds)
    return spark.createDataFrame(
        rows, "feature string, removed_round int, vif_at_removal double, final_vif double")


def design_validation(spark: SparkSession, root: str) -> DataFrame:
    df, feats = _features_of(Context(spark, root))
    return spark.createDataFrame(DS.validation_findings(df, feats),
                                 "kind string, column string, count bigint")


def feature_census(spark: SparkSession, root: str) -> DataFrame:
    df, feats = _features_of(Context(spark, root))
    return DS.census(df, feats)


def onehot_baseline(spark: SparkSession, root: str) -> DataFrame:
    """One-hot rarity and category of every landed listing and report, per
    family, whether a baseline column is dropped."""
    ctx = Context(spark, root)
    encoded, families = FE.onehot(ctx.docs, ONEHOT_COLUMNS)
    return DS.onehot_baselines(encoded, families, ONEHOT_BASELINES)


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: report constant columns dropped, one-hot baselines
    removed and the scaler of every scaled column; the scaled matrix is
    written to shared storage."""
    ctx = Context(spark, root)
    df, feats = _features_of(ctx)
    encoded, families = FE.onehot(df, ONEHOT_COLUMNS)
    rows = FE.by_segment(encoded)
    report, scaled = DS.design_matrix(rows, feats + [c for cols in families.values() for c in cols],
                                      families, ONEHOT_BASELINES, "segment")
    write_table(scaled, run_dir(spark, "design_matrix"), ["segment"])
    return report


# --------------------------------------------------------------------------
# Feature tables: full, per unique item, older profile, hooks
# --------------------------------------------------------------------------

def item_features(spark: SparkSession, root: str, hooks: list | None = None,
                  deny: list[str] | None = None) -> DataFrame:
    """The full feature table: base features plus one column per known
    stat, user hooks, variance pruning fitted on all rows, and each
    listing's model segments."""
    ctx = Context(spark, root)
    known = FE.known_stat_columns(ctx.stat_feats)
    raw = ctx.listing_features if not hooks else FE.raw_features_with_hooks(
        ctx.listings, ctx.stat_feats, hooks)
    rows = FE.feature_rows(raw, ctx.tables.unique_bases, caps=ctx.slot_caps,
                           extra_features=[f"stat_{k}" for k in known])
    rows = rows.withColumnsRenamed({f"stat_{k}": k for k in known})
    stored = materialize(rows, spark, "item_features")
    feats = list(FE.BASE_FEATURES) + known
    kept = set(DS.kept_features(DS.prune(stored, feats, deny)))
    segs = FE.segment_list(F.col("rarity"), F.col("category"), F.col("unique_name"))
    return stored.select("id", *FE.METADATA, segs.alias("segments"),
                         *[f for f in feats if f in kept], *FE.TARGETS)


def segment_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of unique items, fitted per unique-item segment: the
    open-slot cap is the segment's own 95th percentile, and features
    constant within the segment are pruned (set to null) for it."""
    ctx = Context(spark, root)
    raw = FE.with_unique_name(ctx.listing_features, ctx.tables.unique_bases)
    unique = F.lower(F.col("rarity")).eqNullSafe(F.lit("unique")) & (F.col("unique_name") != "Unknown")
    raw = raw.where(unique).withColumn("segment", F.concat(F.lit("unique_"), F.col("unique_name")))
    caps = FE.fit_slot_caps(raw, key="segment")
    rows = FE.with_targets(FE.apply_slot_caps(raw, caps, key="segment"))
    feats = list(FE.BASE_FEATURES)
    rows = rows.select("id", "segment", *FE.METADATA,
                       *[FE.finite_or_zero(F.col("ilvl_f" if n == "ilvl" else n)).alias(n) for n in feats],
                       *FE.TARGETS)
    stored = materialize(rows, spark, "segment_features")
    var = stored.groupBy("segment").agg(
        F.map_from_arrays(F.array(*[F.lit(f) for f in feats]),
                          F.array(*[F.var_samp(f) for f in feats])).alias("_v"))
    j = stored.join(F.broadcast(var), "segment")
    kept = {f: F.col("_v")[f].isNull() | (F.col("_v")[f] > DS.VAR_EPS) for f in feats}
    return j.select("id", "segment", *FE.METADATA,
                    *[F.when(kept[f], F.col(f)).alias(f) for f in feats], *FE.TARGETS)


def legacy_feature_profile(spark: SparkSession, root: str, compute_dps: bool = True) -> DataFrame:
    """The older feature profile of every landed listing, with columns
    constant over all rows pruned."""
    ctx = Context(spark, root)
    table, feats = FE.legacy_features(ctx.docs, ctx.stat_feats, compute_dps)
    stored = materialize(table, spark, "legacy_features")
    kept = set(DS.kept_features(DS.prune(stored, feats)))
    return stored.select("id", "category", "rarity", *[f for f in feats if f in kept])


def feature_hooks(spark: SparkSession, root: str, hooks: list | None = None) -> DataFrame:
    """Run user feature steps between parsing and damage per second.  The
    default step normalises physical damage to full quality, so the
    physical damage per second reflects it."""
    ctx = Context(spark, root)
    steps = hooks if hooks is not None else [FE.quality_normalized_damage]
    raw = FE.raw_features_with_hooks(ctx.docs, ctx.stat_feats, steps)
    return raw.select("id", "quality", "aps", "phys_avg", *FE.DPS_FEATURES)


# --------------------------------------------------------------------------
# Robust linear models per segment
# --------------------------------------------------------------------------

def _store(spark: SparkSession, job: str):
    def store(df: DataFrame, name: str) -> DataFrame:
        return materialize(df, spark, f"{job}/{name}")
    return store


def _model_rows(ctx: Context, seed: int, segments: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Priced base-table rows in each of their segments, with split and
    fold, and the globally kept features."""
    df, feats = _features_of(ctx)
    kept = DS.kept_features(DS.prune(df, feats))
    segs = ctx.segments if segments is None else segments
    rows = S.assign_folds(df.where(F.col("price") > 0), seed).join(segs, "id")
    return rows, kept


def _segment_models(spark: SparkSession, root: str, seed: int, job: str) -> TR.SegmentModels:
    ctx = Context(spark, root)
    rows, kept = _model_rows(ctx, seed)
    return TR.SegmentModels(rows, kept, _store(spark, job))


def huber_fit(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Unpenalised Huber fit per segment on its training rows, with
    coefficients on the z-scored scale and test metrics in log space."""
    m = _segment_models(spark, root, seed, "huber_fit")
    fits = m.fits("huber", [TR.FULL_FIT])
    coefs = {seg: fits[(seg, TR.FULL_FIT)].beta for seg in m.segments
             if (seg, TR.FULL_FIT) in fits and fits[(seg, TR.FULL_FIT)].error is None}
    metrics = m.test_metrics(coefs)
    rows = [(seg, term, c, *metrics.get(seg, (None, None, None, 0))[:3])
            for seg, term, c in m.coefficient_rows(coefs)]
    return spark.createDataFrame(rows, "segment string, term string, coefficient double, "
                                       "test_r2 double, test_rmse double, test_mae double")


def huber_cv_r2(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Held-out R-squared of the Huber model per segment and fold, and the
    mean and population std over folds (fold -1)."""
    m = _segment_models(spark, root, seed, "huber_cv_r2")
    rows = []
    for seg, scores in m.cv_r2("huber").items():
        for f, r2 in enumerate(scores):
            rows.append((seg, f, r2, None))
        mean, std = TR.mean_std(scores)
        rows.append((seg, -1, mean, std))
    return spark.createDataFrame(rows, "segment string, fold int, r2 double, r2_std double")


def _search_table(spark: SparkSession, m: TR.SegmentModels, kind: str) -> DataFrame:
    best = m.best(kind)
    refits = m.refits(kind)
    metrics = m.test_metrics({seg: s.beta for seg, s in refits.items() if s.error is None})
    rows = []
    for seg, scored in m.search(kind).items():
        for pen, scores in scored:
            mean, _ = TR.mean_std(scores)
            is_best = seg in best and best[seg][0] == pen
            test = metrics.get(seg, (None,))[0] if is_best else None
            if kind == "ridge":
                rows.append((seg, pen.alpha, mean, is_best, test))
            else:
                spec = refits.get(seg)
                nz = int(np.count_nonzero(np.abs(spec.beta[1:]) > 1e-12)) \
                    if is_best and spec is not None and spec.error is None else None
                rows.append((seg, pen.alpha, pen.l1_ratio, mean, is_best, test, nz))
    if kind == "ridge":
        return spark.createDataFrame(rows, "segment string, alpha double, cv_mean_r2 double, "
                                           "best boolean, test_r2 double")
    return spark.createDataFrame(rows, "segment string, alpha double, l1_ratio double, "
                                       "cv_mean_r2 double, best boolean, test_r2 double, nonzero int")


def huber_ridge_search(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Five-fold search of the ridge penalty of the Huber model per segment;
    the best penalty is refitted on all training rows."""
    return _search_table(spark, _segment_models(spark, root, seed, "ridge_search"), "ridge")


def huber_elasticnet_search(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Five-fold search of penalty and L1 ratio of the elastic-net Huber
    model per segment; the best candidate is refitted."""
    return _search_table(spark, _segment_models(spark, root, seed, "elasticnet_search"), "elasticnet")


def _compare_rows(m: TR.SegmentModels) -> list[tuple]:
    out = []
    for kind in ("ridge", "elasticnet"):
        best = m.best(kind)
        refits = m.refits(kind)
        metrics = m.test_metrics({seg: s.beta for seg, s in refits.items() if s.error is None})
        for seg, (pen, _) in best.items():
            scores = next(s_ for p_, s_ in m.search(kind)[seg] if p_ == pen)
            mean, std = TR.mean_std(scores)
            r2, rmse, mae, _ = metrics.get(seg, (None, None, None, 0))
            out.append((seg, kind, pen.alpha, pen.l1_ratio if kind == "elasticnet" else None,
                        mean, std, r2, rmse, mae))
    by_seg: dict[str, list] = {}
    for r in out:
        by_seg.setdefault(r[0], []).append(r)
    rows = []
    for seg, rs in by_seg.items():
        def key(r):
            return (-(r[6] if r[6] is not None else -np.inf), 0 if r[1] == "ridge" else 1)
        winner = sorted(rs, key=key)[0][1]
        rows += [(*r, r[1] == winner) for r in rs]
    return rows


COMPARE_SCHEMA = ("segment string, family string, best_alpha double, best_l1_ratio double, "
                  "cv_mean_r2 double, cv_std_r2 double, test_r2 double, test_rmse double, "
                  "test_mae double, winner boolean")


def model_compare(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Best ridge and elastic-net Huber model per segment; the higher test
    R-squared wins, ridge on ties."""
    m = _segment_models(spark, root, seed, "model_compare")
    return spark.createDataFrame(_compare_rows(m), COMPARE_SCHEMA)


def segment_model_training(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED,
                           vif_threshold: float = 10.0) -> DataFrame:
    """Train and register one model for craftables and one per unique name.

    Features are built once and stored; pruning, scaling and VIF
    elimination are fitted on each segment's training rows; the winner of
    the ridge / elastic-net comparison is refitted and registered.  The
    registry and comparison tables are written to shared storage; segments
    that fail get one row with their reason."""
    ctx = Context(spark, root)
    segs = ctx.segments.where((F.col("segment") == "craftables") | F.col("segment").startswith("unique_"))
    df, feats = _features_of(ctx)
    rows = S.assign_folds(df.where(F.col("price") > 0), seed).join(segs, "id")
    m = TR.SegmentModels(rows, feats, _store(spark, "segment_models"), vif_threshold=vif_threshold)
    compare = _compare_rows(m)
    out_dir = run_dir(spark, "segment_models")
    write_table(spark.createDataFrame(compare, COMPARE_SCHEMA), f"{out_dir}/comparison")
    winners = {r[0]: r[1] for r in compare if r[-1]}
    scal = {(r["segment"], r["feature"]): (r["mean"], r["std"]) for r in m.scaler.collect()}
    registry = []
    named = {r["segment"] for r in segs.select("segment").distinct().collect()}
    for seg in sorted(named | set(m.segments)):
        key = "craftables_model" if seg == "craftables" else f"{seg[len('unique_'):]}_model"
        kind = winners.get(seg)
        spec = m.refits(kind).get(seg) if kind else None
        if spec is None or spec.error is not None:
            reason = (spec.error if spec is not None else "no candidate could be scored"
                      if seg in m.segments else "no training rows")
            registry.append((key, None, None, None, None, L.BASE_CURRENCY, f"failed: {reason}"))
            continue
        registry.append((key, S.INTERCEPT, float(spec.beta[0]), None, None, L.BASE_CURRENCY, "ok"))
        for i in spec.active:
            f = feats[i - 1]
            mu, sd = scal.get((seg, f), (0.0, 1.0))
            registry.append((key, f, float(spec.beta[i]), mu, sd, L.BASE_CURRENCY, "ok"))
    schema = ("model_key string, term string, coefficient double, scaler_mean double, "
              "scaler_std double, currency string, status string")
    write_table(spark.createDataFrame(registry, schema), f"{out_dir}/model_registry")
    return spark.read.parquet(f"{out_dir}/model_registry")


# --------------------------------------------------------------------------
# Streaming ingestion and detection
# --------------------------------------------------------------------------

def listing_stream_ingest(spark: SparkSession, root: str, source: str | None = None,
                          out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed listing documents as a stream: first arrival per id
    wins across micro-batches, rejects go to a side table, outputs are
    written per batch id, and a rerun resumes from the checkpoint.

    ``source`` is the folder (or file) the documents land in, by default
    the ``listing_docs`` table under ``root``; ``out`` the output folder
    (a fresh one under the shared folder when omitted)."""
    ctx = Context(spark, root)
    out = out or run_dir(spark, "listing_stream")
    source = source or ST.table_glob(ctx.tables.root, "listing_docs")
    stream = ST.ListingStream(ctx.cmap, ctx.tables.currency_aliases, ctx.base_rates)
    ST.run_stream(spark, source, ctx.tables.listing_docs.schema, out, f"{out}/_checkpoint",
                  ST.ingest_batches(stream, out), files_per_trigger)
    return spark.read.parquet(f"{out}/listings").select(*ST.STREAM_COLUMNS)


def _stream_inputs(ctx: Context, out: str, threshold: float) -> tuple[ST.ListingStream, ST.DetectionStream]:
    """Rates, models and slot caps, written once for all micro-batches.  Batches
    parse the features themselves, so the caps come from modifier counts alone."""
    slot_caps = FE.fit_slot_caps(FE.explicit_counts(ctx.listings))
    caps, models, rates = (
        ctx.spark.read.parquet(write_table(table, f"{out}/{name}", mode="overwrite"))
        for name, table in (("_slot_caps", slot_caps), ("_models", ctx.models), ("_rates", ctx.base_rates)))
    detector = ST.DetectionStream(ctx.stat_feats, ctx.tables.unique_bases, caps, models,
                                  ctx.model_keys, rates, threshold=threshold)
    return ST.ListingStream(ctx.cmap, ctx.tables.currency_aliases, rates), detector


def stream_detection(spark: SparkSession, root: str, source: str | None = None,
                     out: str | None = None, files_per_trigger: int | None = None,
                     threshold: float = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Score and flag listings as they land.  Rates, models and the
    open-slot caps (fitted on the stored listings table) are loaded once;
    each micro-batch writes its audit and undervalued rows idempotently."""
    ctx = Context(spark, root)
    out = out or run_dir(spark, "detection_stream")
    source = source or ST.table_glob(ctx.tables.root, "listing_docs")
    stream, detector = _stream_inputs(ctx, out, threshold)
    handler = ST.ingest_batches(stream, out, on_accepted=ST.detection_outputs(detector, out))
    ST.run_stream(spark, source, ctx.tables.listing_docs.schema, out, f"{out}/_checkpoint",
                  handler, files_per_trigger)
    return spark.read.parquet(f"{out}/audit").drop("batch_id")


def price_cut_alerts(spark: SparkSession, root: str, source: str | None = None,
                     out: str | None = None, files_per_trigger: int | None = None,
                     threshold: float = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts for listings that got cheaper and are undervalued at their new price.

    Fetches are scored as they land and kept under ``out``, where a later call
    resumes.  Each call then writes all alerts so far to a new folder there: a
    fetch that lands late can change the alert of the one after it."""
    ctx = Context(spark, root)
    out = out or run_dir(spark, "price_cuts")
    source = source or ST.table_glob(ctx.tables.root, "listing_docs")
    handler = ST.fetch_batches(*_stream_inputs(ctx, out, threshold), out)
    ST.run_stream(spark, source, ctx.tables.listing_docs.schema, out, f"{out}/_checkpoint", handler, files_per_trigger)
    alerts = ST.price_cuts(spark.read.parquet(f"{out}/fetches"))
    return spark.read.parquet(write_table(alerts, f"{out}/alerts/{uuid.uuid4().hex}"))


# --------------------------------------------------------------------------
# Prices over time
# --------------------------------------------------------------------------

def fx_rate_crosscheck(spark: SparkSession, root: str) -> DataFrame:
    """Latest exchange rates beside those through a third currency."""
    return fx.cross_check(Context(spark, root).tables.rate_snapshots)


def segment_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily number of listings, lowest and median price per market and segment."""
    ctx = Context(spark, root)
    t = ctx.tables
    rates = materialize(fx.rate_history(t.rate_snapshots, ctx.codes, ctx.base), spark, "price_history/rates")
    prices = H.segment_prices(t.listing_docs, t.unique_bases, ctx.cmap, t.currency_aliases, rates)
    return H.daily_prices(materialize(prices, spark, "price_history/prices"))


def unique_comparables(spark: SparkSession, root: str) -> DataFrame:
    """For each unique item on sale, the cheapest other one of its name and
    market whose known stats are all at least as high."""
    ctx = Context(spark, root)
    uniques = ctx.listings.where((F.lower("rarity") == "unique") & (F.col("amount_in_base") > 0))
    # One sum for each stat, even where several stats share a feature.
    stats = {stat: [stat] for ids in ctx.stat_feats.values() for stat in ids}
    rows = FE.with_unique_name(FE.parse_blocks(uniques, stats), ctx.tables.unique_bases)
    rows = rows.withColumn("_known", known_magnitudes(F.col("_mods")))
    sums = [value for value, _ in stat_sums(F.col("_known"), stats).values()]
    name = F.regexp_replace("name", r"(?U)^\s+|\s+$", "")
    rows = materialize(rows.select(
        "id", "realm", "league", F.coalesce(F.when(name != "", name), "unique_name").alias("item_name"),
        F.col("amount_in_base").alias("price"), F.array(*sums).cast("array<double>").alias("stats")), spark, "comparables")
    item = F.to_json(F.array("realm", "league", "item_name"))
    known = rows.where("realm is not null and league is not null and item_name != 'Unknown'")
    found = comparable_offers(known.withColumn("item", item))
    return rows.join(found, "id", "left").select("id", "item_name", "price", "comparable_id", "comparable_price")


def currency_trade_loops(spark: SparkSession, root: str) -> DataFrame:
    """Loops of two or three trades, open on one day, that return more than they cost."""
    return trade_loops(materialize(best_trades(Context(spark, root).quotes), spark, "trade_loops"))


def fair_price_range(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's price range by its model's errors at that price level.

    Band edges and error ranges are saved in the run's folder, for scoring new
    listings with ``price_ranges.with_band`` and ``price_ranges.price_ranges``."""
    out = run_dir(spark, "fair_price_range")
    residuals = Context(spark, root).residuals
    edges = spark.read.parquet(write_table(PR.fit_edges(residuals), f"{out}/edges"))
    banded = PR.with_band(residuals, edges)
    errors = spark.read.parquet(write_table(PR.fit_errors(banded), f"{out}/errors"))
    return PR.price_ranges(banded, errors)


def stat_combo_prices(spark: SparkSession, root: str) -> DataFrame:
    """Asking prices by category and every set of up to three known stats."""
    ctx = Context(spark, root)
    price = F.col("amount_in_base")
    rows = ctx.listing_features.where((price > 0) & (price < float("inf")) & F.col("category").isNotNull()
                                      & ~F.lower("rarity").eqNullSafe(F.lit("unique")))
    stats = F.array_compact(F.array(*[F.when(F.col(f"has_{f}"), F.lit(f)) for f in sorted(ctx.stat_feats)]).cast("array<string>"))
    return combo_prices(rows.select("category", price.alias("price"), stats.alias("stats")))


# --------------------------------------------------------------------------
# Boosted trees per item category
# --------------------------------------------------------------------------

def _category_rows(ctx: Context, seed: int) -> DataFrame:
    """Priced listings other than uniques, with folds and the features as numbers."""
    rows = ctx.stored_base_table.where(
        (F.col("price") > 0) & F.col("category").isNotNull() & ~F.lower("rarity").eqNullSafe(F.lit("unique")))
    features = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FE.BASE_FEATURES]
    return S.assign_folds(rows, seed).select("id", "category", "fold", F.col("log_price").alias("label"), *features)


def category_price_models(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED,
                          how: B.Boosting = B.Boosting()) -> DataFrame:
    """Scores and feature importances of one boosted-tree model per item
    category; the models are saved in the run's folder."""
    path = run_dir(spark, "category_price_models")
    return B.train(_category_rows(Context(spark, root), seed), FE.BASE_FEATURES, path, how)


def category_price_explain(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED,
                           how: B.Boosting = B.Boosting(), saved: str | None = None) -> DataFrame:
    """What each feature adds to each listing's price, as predicted by the
    model of its category.  Models are trained first, unless ``saved`` names the
    folder of a former training."""
    rows = _category_rows(Context(spark, root), seed)
    if saved is None:
        saved = run_dir(spark, "category_price_models")
        B.train(rows, FE.BASE_FEATURES, saved, how)
    return explain(rows, FE.BASE_FEATURES, B.models(spark, saved))


# --------------------------------------------------------------------------
# Prices of the most similar listings
# --------------------------------------------------------------------------

def knn_price_approx(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED,
                     how: N.Search = N.Search()) -> DataFrame:
    """Log price of each craftable test listing as the mean over its nearest
    training listings, by scaled features; near cells of the index are searched."""
    df, kept = _kept(Context(spark, root))
    craft = S.assign_folds(df.where((F.col("price") > 0) & ~F.lower("rarity").eqNullSafe(F.lit("unique"))), seed)
    scale = {r["feature"]: r for r in DS.zscore_fit(craft.where("split = 'train'"), kept).collect()}
    scaled = [(F.coalesce(F.col(f).cast("double"), F.lit(0.0)) - F.lit(scale[f]["mean"])) / F.lit(scale[f]["std"]) for f in kept]
    rows = materialize(craft.select("id", "split", F.col("log_price").alias("label"),
                                    F.array(*scaled).cast("array<double>").alias("vector")), spark, "neighbours")
    return N.neighbour_prices(rows.where("split = 'train'"), rows.where("split = 'test'"), how)


def knn_price(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED, neighbours: int = 5,
              weights: str = "uniform", metric: str = "l2") -> DataFrame:
    """As :func:`knn_price_approx`, but every cell that may hold a nearer
    listing is searched too, so the neighbours are exact."""
    return knn_price_approx(spark, root, seed, N.Search(neighbours, metric, weights, exact=True))


# --------------------------------------------------------------------------
# Tree ensembles, leaderboard and ensemble
# --------------------------------------------------------------------------

def _tree_data(spark: SparkSession, ctx: Context, seed: int) -> tuple[DataFrame, list[str]]:
    """Priced craftable rows with folds, kept features assembled as a
    vector, written once and cached for the many fits."""
    df, feats = _features_of(ctx)
    kept = DS.kept_features(DS.prune(df, feats))
    craft = df.where((F.col("price") > 0) & ~F.lower(F.col("rarity")).eqNullSafe(F.lit("unique")))
    data = materialize(T.assemble(S.assign_folds(craft, seed), kept), spark, "tree_data").cache()
    return data, kept


def _boosted(spark: SparkSession, root: str, seed: int):
    ctx = Context(spark, root)
    data, kept = _tree_data(spark, ctx, seed)
    cands = T.boosted_search(data)
    b = T.best(cands)
    return data, kept, cands, b, T.refit(T.gbt(b.params), data)


def _forests(spark: SparkSession, root: str, seed: int):
    ctx = Context(spark, root)
    data, kept = _tree_data(spark, ctx, seed)
    cands = T.forest_search(data)
    b = T.best(cands)
    return data, kept, cands, b, T.refit(T.forest(b.params), data)


def boosted_tree_search(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Five-fold grid search of gradient-boosted trees on craftable listings;
    the best candidate is refitted and scored on the test rows."""
    _, _, cands, b, ref = _boosted(spark, root, seed)
    rows = [(c.params["rounds"], c.params["learning_rate"], c.params["depth"], c.params["subsample"],
             c.cv_mean, ref.test_r2 if c is b else None, c is b) for c in cands]
    return spark.createDataFrame(rows, "rounds int, learning_rate double, depth int, subsample double, "
                                       "cv_mean_r2 double, test_r2 double, best boolean")


def forest_search(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Five-fold grid search of random forests (with and without
    bootstrap) on craftable listings."""
    _, _, cands, b, ref = _forests(spark, root, seed)
    rows = [(c.params["trees"], c.params["max_depth"], c.params["bootstrap"], c.cv_mean,
             ref.test_r2 if c is b else None, c is b) for c in cands]
    return spark.createDataFrame(rows, "trees int, max_depth int, bootstrap boolean, cv_mean_r2 double, "
                                       "test_r2 double, best boolean")


def tree_importance(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """The fifteen most important features of the best boosted and forest
    models."""
    rows = []
    for name, run in (("boosted_trees", _boosted), ("random_forest", _forests)):
        _, kept, _, _, ref = run(spark, root, seed)
        rows += [(name, f, v, r) for f, v, r in T.importances(ref.model, kept)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def _leaderboard(spark: SparkSession, root: str, seed: int):
    """Leaderboard rows and each family's test predictions."""
    ctx = Context(spark, root)
    rows, preds = [], {}
    df, feats = _features_of(ctx)
    kept = DS.kept_features(DS.prune(df, feats))
    craft = ctx.segments.where(F.col("segment") == "craftables")
    lin = S.assign_folds(df.where(F.col("price") > 0), seed).join(craft, "id")
    m = TR.SegmentModels(lin, kept, _store(spark, "leaderboard"))
    for kind, name in (("ridge", "huber_ridge"), ("elasticnet", "huber_elasticnet")):
        t0 = time.perf_counter()
        best = m.best(kind).get("craftables")
        spec = m.refits(kind).get("craftables")
        if best is None or spec is None or spec.error:
            continue
        r2, rmse, _, _ = m.test_metrics({"craftables": spec.beta}).get("craftables", (None, None, None, 0))
        train_r2 = m.base[("craftables", TR.FULL_FIT)].r2(spec.beta)
        pen = best[0]
        params = f"alpha={pen.alpha:.3g}" + (f", l1_ratio={pen.l1_ratio}" if kind == "elasticnet" else "")
        rows.append((name, best[1], train_r2, r2, rmse, time.perf_counter() - t0, params))
        coefs = spark.createDataFrame([("craftables", name, [float(v) for v in spec.beta])],
                                      "segment string, family string, beta array<double>")
        preds[name] = TR.score_rows(m.design, F.broadcast(coefs), m.p).select("id", "predicted", "actual")
    for name, run, where in (("boosted_trees", _boosted, None),
                             ("random_forest", _forests, lambda c: c.params["bootstrap"]),
                             ("extra_trees", _forests, lambda c: not c.params["bootstrap"])):
        data, _, cands, _, _ = run(spark, root, seed)
        b = T.best(cands, where)
        est = T.gbt(b.params) if name == "boosted_trees" else T.forest(b.params)
        ref = T.refit(est, data)
        rows.append((name, b.cv_mean, ref.train_r2, ref.test_r2, ref.test_rmse, ref.seconds,
                     ", ".join(f"{k}={v}" for k, v in b.params.items())))
        preds[name] = ref.test_predictions
    top = max((r[3] for r in rows if r[3] is not None), default=None)
    rows = [(*r, r[3] is not None and r[3] == top) for r in rows]
    return rows, preds


def model_leaderboard(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """One row per model family with its best candidate's cross-validated,
    train and test scores and fit time."""
    rows, _ = _leaderboard(spark, root, seed)
    return spark.createDataFrame(rows, "model string, cv_mean_r2 double, train_r2 double, test_r2 double, "
                                       "test_rmse double, fit_seconds double, params string, best boolean")


def ensemble_price(spark: SparkSession, root: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Mean test prediction of the three best leaderboard models."""
    rows, preds = _leaderboard(spark, root, seed)
    ranked = sorted((r for r in rows if r[3] is not None), key=lambda r: (-r[3], r[0]))[:3]
    parts = [preds[r[0]].select("id", "predicted", "actual") for r in ranked]
    allp = parts[0]
    for p_ in parts[1:]:
        allp = allp.unionByName(p_)
    return allp.groupBy("id").agg(F.avg("predicted").alias("predicted"), F.first("actual").alias("actual"))
