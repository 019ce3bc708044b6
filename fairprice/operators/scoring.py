"""Scoring listings with registered linear log-price models.

A registered model is a set of rows ``(model_key, term, coefficient,
scaler_mean, scaler_std, currency)``; its prediction is
``intercept + sum(coefficient * (x - mean) / std)`` in log(1 + price) of the
model's currency.  Models are few (one per market segment), so the registry is
reshaped to one row per model and broadcast; routing uses the list of model
keys as a literal array.  Scoring therefore never shuffles the listings,
and the same functions serve batch jobs and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairprice.operators import fx
from fairprice.operators.ordering import global_rank
from fairprice.sources.tables import small

INTERCEPT = "__intercept__"
CRAFTABLES_MODEL = "craftables_model"
MODEL_SUFFIX = "_model"
MAX_MODELS = 100_000
DEFAULT_THRESHOLD = 0.25
DEFAULT_SEED = 42


# --------------------------------------------------------------------------
# Routing
# --------------------------------------------------------------------------

def model_keys(registry: DataFrame) -> list[str]:
    rows = registry.select("model_key").distinct().limit(MAX_MODELS + 1).collect()
    if len(rows) > MAX_MODELS:
        raise ValueError("model registry holds more models than expected")
    return sorted(r["model_key"] for r in rows)


def route(name: Column, type_line: Column, rarity: Column, keys: list[str]) -> Column:
    """Model key for a listing.

    Non-unique items use the craftables model.  A unique item uses
    ``<trimmed name>_model`` when registered, else the registered key whose
    readable form (no suffix, ``_`` as space, lower case) is the longest
    substring of its lower-cased name (ties alphabetical), else the
    craftables model.
    """
    item_name = F.when(name.isNull() | (name == ""), type_line).otherwise(name)
    exact = F.concat(F.trim(item_name), F.lit(MODEL_SUFFIX))
    key_arr = F.array(*[F.lit(k) for k in keys]) if keys else F.array().cast("array<string>")
    named = [k for k in keys if k.endswith(MODEL_SUFFIX) and k != CRAFTABLES_MODEL]
    readable = [(k, k[: -len(MODEL_SUFFIX)].replace("_", " ").lower()) for k in named]
    readable.sort(key=lambda kv: (-len(kv[1]), kv[0]))
    cands = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(r).alias("text")) for k, r in readable]) \
        if readable else F.array().cast("array<struct<key:string,text:string>>")
    lowered = F.lower(item_name)
    hit = F.try_element_at(F.filter(cands, lambda c: F.coalesce(lowered.contains(c["text"]), F.lit(False))),
                           F.lit(1))["key"]
    unique = F.lower(rarity) == "unique"
    return (F.when(~F.coalesce(unique, F.lit(False)), F.lit(CRAFTABLES_MODEL))
            .when(F.coalesce(F.array_contains(key_arr, exact), F.lit(False)), exact)
            .when(hit.isNotNull(), hit)
            .otherwise(F.lit(CRAFTABLES_MODEL)))


# --------------------------------------------------------------------------
# Model table
# --------------------------------------------------------------------------

def model_table(registry: DataFrame, features: list[str], cmap: DataFrame,
                aliases: DataFrame) -> DataFrame:
    """One row per model: ``model_key``, ``intercept`` (including the
    constant part of terms that are not feature columns, whose value is 0),
    ``coefs`` (map of feature to struct<coefficient, mean, std>) and the
    canonical ``model_currency``."""
    reg = registry.dropDuplicates(["model_key", "term"])
    is_icpt = F.col("term") == INTERCEPT
    in_feats = F.col("term").isin(*features)
    const = F.when(~is_icpt & ~in_feats,
                   F.col("coefficient") * F.try_divide(-F.col("scaler_mean"), F.col("scaler_std")))
    per_model = reg.groupBy("model_key").agg(
        F.coalesce(F.sum(F.when(is_icpt, F.col("coefficient"))), F.lit(0.0)).alias("_icpt"),
        F.coalesce(F.sum(const), F.lit(0.0)).alias("_const"),
        F.map_from_entries(F.filter(F.collect_list(F.when(~is_icpt & in_feats, F.struct(
            F.col("term"), F.struct(F.col("coefficient").alias("coefficient"),
                                    F.col("scaler_mean").alias("mean"),
                                    F.col("scaler_std").alias("std"))))),
            lambda e: e.isNotNull())).alias("coefs"),
        F.min("currency").alias("currency"))
    coded = fx.canonicalize(per_model, "currency", cmap, aliases)
    return coded.select("model_key", (F.col("_icpt") + F.col("_const")).alias("intercept"),
                        "coefs", F.col("code").alias("model_currency"))


def predict(features: DataFrame, models: DataFrame, feature_cols: list[str],
            base_rates: DataFrame) -> DataFrame:
    """Add ``pred_log`` and ``fair_price`` (base currency) to rows that
    carry ``model_key``, ``realm``, ``league`` and the feature columns.

    The model's terms are aligned to ``feature_cols`` as one array, so the
    prediction is a single ``zip_with`` / ``aggregate`` over the row's
    feature vector."""
    weights = models.select(
        "model_key", "intercept", "model_currency",
        F.array(*[F.col("coefs")[f] for f in feature_cols]).alias("_w"))
    j = features.join(small(weights), "model_key", "left")
    x = F.array(*[F.col(f).cast("double") for f in feature_cols])
    terms = F.zip_with(x, F.col("_w"), lambda xv, wv: F.coalesce(
        wv["coefficient"] * F.try_divide(xv - wv["mean"], wv["std"]),
        F.when(wv.isNull(), F.lit(0.0))))
    pred = F.col("intercept") + F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)
    rates = base_rates.select(F.col("realm").alias("_r"), F.col("league").alias("_l"),
                              F.col("src").alias("_s"), F.col("rate").alias("_rate"))
    j = j.withColumn("pred_log", F.when(F.col("intercept").isNotNull(), pred)).drop("_w")
    j = j.join(small(rates), (F.col("realm") == F.col("_r")) & (F.col("league") == F.col("_l"))
               & (F.col("model_currency") == F.col("_s")), "left")
    fair = (F.exp(F.col("pred_log")) - 1.0) * F.col("_rate")
    return (j.withColumn("fair_price", fair)
            .drop("_r", "_l", "_s", "_rate", "intercept", "model_currency"))


def detect(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Undervaluation flags from ``current_price`` and ``fair_price``, beside
    the id and the columns to ``keep``."""
    cur, fair = F.col("current_price"), F.col("fair_price")
    usable = cur.isNotNull() & fair.isNotNull() & ~F.isnan(fair) & (fair > 0)
    profit = F.when(usable, fair - cur)
    discount = F.when(usable, (fair - cur) / fair)
    return scored.select(
        "id", *keep,
        F.when(cur.isNull(), F.lit("N/A")).otherwise(F.col("model_key")).alias("model_key"),
        F.when(cur.isNotNull(), fair).alias("fair_price"),
        cur.alias("current_price"),
        profit.alias("potential_profit"),
        (discount * 100.0).alias("discount_pct"),
        F.coalesce(discount >= threshold, F.lit(False)).alias("undervalued"))


def rank_opportunities(detected: DataFrame, limit: int | None = None) -> DataFrame:
    """Flagged listings by potential profit, descending, ties by id."""
    flagged = detected.where(F.col("undervalued")).select(
        "id", "model_key", "fair_price", "current_price", "potential_profit", "discount_pct")
    order = [F.col("potential_profit").desc(), F.col("id").asc()]
    if limit is not None:
        top = flagged.orderBy(*order).limit(limit)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return global_rank(flagged, order)


# --------------------------------------------------------------------------
# Splits and evaluation
# --------------------------------------------------------------------------

def split_fraction(id_col: Column, seed: int = DEFAULT_SEED) -> Column:
    """A uniform number in [0, 1) derived from the seed and the id only."""
    h = F.xxhash64(F.concat(F.lit(f"{seed}:"), id_col))
    return F.pmod(h, F.lit(1_000_000)).cast("double") / 1_000_000.0


def assign_folds(df: DataFrame, seed: int = DEFAULT_SEED, test_share: float = 0.2,
                 n_folds: int = 5) -> DataFrame:
    """Add ``split`` ('test' / 'train') and ``fold`` (0..n-1 for train rows)."""
    u = split_fraction(F.col("id"), seed)
    fold_width = (1.0 - test_share) / n_folds
    fold = F.least(F.floor((u - test_share) / fold_width), F.lit(n_folds - 1)).cast("int")
    return (df.withColumn("split", F.when(u < test_share, "test").otherwise("train"))
            .withColumn("fold", F.when(u >= test_share, fold)))


def regression_metrics(df: DataFrame, group: list[str], actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """n, r2 (1 - SSE/SST, null when SST is 0), rmse and mae per group."""
    err = F.col(actual) - F.col(predicted)
    agg = df.groupBy(*group).agg(
        F.count("*").alias("n"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(actual) * F.count("*")).alias("_sst"),
        F.avg(F.abs(err)).alias("mae"))
    return agg.select(*group, "n",
                      (F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(F.col("_sst") > 0, F.col("_sst")))).alias("r2"),
                      F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), "mae")


def coefficient_ranking(registry: DataFrame) -> DataFrame:
    reg = registry.dropDuplicates(["model_key", "term"]).where(F.col("term") != INTERCEPT)
    w = Window.partitionBy("model_key").orderBy(F.abs("coefficient").desc(), F.col("term").asc())
    wm = Window.partitionBy("model_key")
    return reg.select("model_key", "term", "coefficient",
                      F.row_number().over(w).cast("int").alias("rank"),
                      F.count_if(F.col("coefficient") != 0).over(wm).cast("int").alias("nonzero"))


def attribution(scored: DataFrame, registry: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Per listing and non-intercept term of its model: the term's log
    contribution ``phi`` and ``lift = exp(phi) - 1``."""
    terms = (registry.dropDuplicates(["model_key", "term"]).where(F.col("term") != INTERCEPT)
             .select("model_key", "term", "coefficient", "scaler_mean", "scaler_std"))
    values = F.create_map(*[x for f in feature_cols for x in (F.lit(f), F.col(f))])
    rows = scored.where(F.col("pred_log").isNotNull()).select("id", "model_key", values.alias("_x"))
    j = rows.join(small(terms), "model_key")
    x = F.coalesce(F.col("_x")[F.col("term")], F.lit(0.0))
    phi = F.col("coefficient") * F.try_divide(x - F.col("scaler_mean"), F.col("scaler_std"))
    return j.select("id", "model_key", "term", phi.alias("phi"), (F.exp(phi) - 1.0).alias("lift"))


def residuals(scored: DataFrame) -> DataFrame:
    """Residual table of scored rows with a prediction and a positive price."""
    rows = scored.where(F.col("pred_log").isNotNull() & (F.col("price") > 0))
    actual, pred = F.col("log_price"), F.col("pred_log")
    return rows.select(
        "id", "model_key", actual.alias("actual"), pred.alias("predicted"),
        (actual - pred).alias("residual"), F.abs(actual - pred).alias("abs_residual"),
        (F.exp(actual) - 1.0).alias("actual_price"),
        F.greatest(F.exp(pred) - 1.0, F.lit(0.0)).alias("predicted_price"),
        F.lower("rarity").alias("rarity"), "is_corrupted", "socket_count", "pdps")

