"""Feature-table statistics, pruning, scaling and collinearity.

Everything that looks at the whole feature table is a grouped aggregate:

* per-feature statistics (variance, counts, ranges) are one wide ``agg``
  that Spark computes with partial aggregation, so each task ships one row
  per group to the shuffle;
* correlation and variance inflation come from co-moments: each task sums the
  products of its centred rows, and Spark adds the sums.  The resulting
  ``p x p`` matrix is model-sized (``p`` is the number of features, about
  sixty), so it is the only thing that reaches the driver, and the
  iterative steps (VIF elimination, one regression per feature) reuse it
  without scanning the data again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairprice.sources.tables import small

from fairprice.operators.quantiles import column_quantiles, exact_quantiles

# Variance at or below this counts as constant.
VAR_EPS = 1e-12
# Standard deviations below this are replaced by 1 when scaling.
STD_EPS = 1e-12
# R-squared this close to 1 means exact collinearity (infinite VIF).
COLLINEAR_EPS = 1e-9
VIF_HIGH, VIF_MODERATE = 10.0, 5.0
INTERCEPT = "__intercept__"


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def _long(stats: DataFrame, features: list[str], fields: list[str],
          keys: list[str] | None = None) -> DataFrame:
    """Turn ``<field>__<feature>`` columns of a wide stats row into one row
    per feature (and per group ``keys``)."""
    keys = keys or []
    entries = [F.struct(F.lit(f).alias("feature"),
                        *[F.col(f"{k}__{f}").alias(k) for k in fields]) for f in features]
    return stats.select(*keys, F.explode(F.array(*entries)).alias("e")).select(*keys, "e.*")


def feature_cells(df: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """``(keys..., i, v)``: each value with its column's position.

    A narrow aggregate over these is compiled by the JVM; hundreds of aggregates
    side by side are too much code for it and run several times slower."""
    each = [F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)]
    return df.select(*(keys or []), F.explode(F.array(*each)).alias("e")).select(*(keys or []), "e.*")


# --------------------------------------------------------------------------
# Per-feature statistics
# --------------------------------------------------------------------------

def sample_variances(df: DataFrame, features: list[str]) -> DataFrame:
    """``(feature, var_samp)`` over all rows (null with fewer than two)."""
    stats = df.agg(*[F.var_samp(f).alias(f"var_samp__{f}") for f in features])
    return _long(stats, features, ["var_samp"])


def prune(df: DataFrame, features: list[str], deny: list[str] | None = None) -> DataFrame:
    """``(feature, var_samp, kept)``: drop deny-listed columns and those of
    sample variance at most 1e-12; a null variance keeps the column."""
    deny_arr = F.array(*[F.lit(d) for d in (deny or [])]).cast("array<string>")
    v = sample_variances(df, features)
    kept = ~F.coalesce(F.array_contains(deny_arr, F.col("feature")), F.lit(False)) & \
        (F.col("var_samp").isNull() | (F.col("var_samp") > VAR_EPS))
    return v.select("feature", "var_samp", kept.alias("kept"))


def kept_features(pruned: DataFrame) -> list[str]:
    """The kept feature names of a :func:`prune` table, in name order of
    the input (the table is one row per feature, so it is small)."""
    return [r["feature"] for r in pruned.where("kept").select("feature").collect()]


def coverage(df: DataFrame, features: list[str], price: str = "price") -> DataFrame:
    """Per feature: rows, non-zero count and mean of non-zero values; for
    ``price`` also min, max, mean and exact median."""
    aggs = [F.count("*").alias("_rows")]
    for f in features + [price]:
        nz = F.col(f) != 0
        aggs += [F.count_if(nz).alias(f"nonzero__{f}"),
                 F.avg(F.when(nz, F.col(f))).alias(f"nonzero_mean__{f}")]
    aggs += [F.min(price).alias("_min"), F.max(price).alias("_max"),
             F.avg(price).alias("_mean")]
    med = exact_quantiles(df, [], price, [0.5]).select(F.col("q")[0].alias("_median"), F.lit(0).alias("_k"))
    stats = df.agg(*aggs).withColumn("_k", F.lit(0)).join(med, "_k", "left")
    feats = _long(stats, features, ["nonzero", "nonzero_mean"], ["_rows"]).select(
        "feature", F.col("_rows").alias("rows"), "nonzero", "nonzero_mean",
        *[F.lit(None).cast("double").alias(c) for c in ("min", "max", "mean", "median")])
    p = stats.select(F.lit(price).alias("feature"), F.col("_rows").alias("rows"),
                     F.col(f"nonzero__{price}").alias("nonzero"),
                     F.col(f"nonzero_mean__{price}").alias("nonzero_mean"),
                     F.col("_min").cast("double").alias("min"), F.col("_max").cast("double").alias("max"),
                     F.col("_mean").alias("mean"), F.col("_median").cast("double").alias("median"))
    return feats.unionByName(p)


def profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing, infinite and near-constant profile of each column: null or
    NaN count, infinite count, population and sample std, mean, min, max
    and median of the finite values."""
    v = F.col("v")
    fin = F.when(_finite(v), v)
    stats = feature_cells(df, columns).groupBy("i").agg(
        F.count_if(v.isNull() | F.isnan(v)).alias("nulls"), F.count_if(F.abs(v) == float("inf")).alias("infinite"),
        F.stddev_pop(fin).alias("std_pop"), F.avg(fin).alias("mean"), F.stddev_samp(fin).alias("std_samp"),
        F.min(fin).alias("min"), F.max(fin).alias("max"))
    medians = column_quantiles(df.select(*[F.when(_finite(F.col(f)), F.col(f)).alias(f) for f in columns]), columns, 0.5)
    names = df.sparkSession.createDataFrame([(i, f, medians[f]) for i, f in enumerate(columns)],
                                            "i int, feature string, median double")
    out = F.broadcast(names).join(stats, "i", "left").fillna(0, ["nulls", "infinite"])
    # Added up from parts, the deviation of a constant may miss 0 by a rounding error.
    for std in ("std_pop", "std_samp"):
        out = out.withColumn(std, F.when(F.col("min") == F.col("max"), F.col(std) * 0).otherwise(F.col(std)))
    return out.select("feature", "nulls", "infinite", "std_pop",
                      (F.col("std_pop") == 0).alias("zero_std"),
                      (F.col("std_pop") < 0.01).alias("low_std"),
                      "mean", "std_samp", "min", "max", "median")


def quality_gate(df: DataFrame, features: list[str], target: str = "log_price") -> DataFrame:
    """One row per check with its count and whether it passed; ``all``
    sums the blocking checks.  Non-numeric columns only warn."""
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    types = dict(df.dtypes)
    non_numeric = [f for f in features if types[f] not in numeric and not types[f].startswith("decimal")]
    num = [f for f in features if f not in non_numeric]

    def cells(pred) -> Column:
        if not num:
            return F.lit(0).cast("bigint")
        return sum((F.count_if(pred(F.col(f))) for f in num), F.lit(0).cast("bigint"))
    stats = df.agg(cells(lambda c: c.isNull() | F.isnan(c)).alias("nan"),
                   cells(lambda c: F.abs(c) == float("inf")).alias("inf"),
                   F.count_if(F.col(target).isNull()).alias("target_missing"))
    rows = F.array(
        F.struct(F.lit("nan").alias("check"), F.col("nan").alias("count"), (F.col("nan") == 0).alias("passed")),
        F.struct(F.lit("inf").alias("check"), F.col("inf").alias("count"), (F.col("inf") == 0).alias("passed")),
        F.struct(F.lit("target_missing").alias("check"), F.col("target_missing").alias("count"),
                 (F.col("target_missing") == 0).alias("passed")),
        F.struct(F.lit("non_numeric").alias("check"), F.lit(len(non_numeric)).cast("bigint").alias("count"),
                 F.lit(True).alias("passed")),
        F.struct(F.lit("all").alias("check"),
                 (F.col("nan") + F.col("inf") + F.col("target_missing")).alias("count"),
                 ((F.col("nan") + F.col("inf") + F.col("target_missing")) == 0).alias("passed")))
    return stats.select(F.explode(rows).alias("r")).select("r.*")


# --------------------------------------------------------------------------
# Scaling
# --------------------------------------------------------------------------

def zscore_fit(df: DataFrame, features: list[str], group: list[str] | None = None) -> DataFrame:
    """``(group..., feature, mean, std)``: mean and population standard
    deviation per group; a std below 1e-12 becomes 1."""
    group = group or []
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"mean__{f}"), F.stddev_pop(f).alias(f"std__{f}")]
    stats = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    out = _long(stats, features, ["mean", "std"], group)
    std = F.when(F.col("std").isNull() | (F.col("std") < STD_EPS), F.lit(1.0)).otherwise(F.col("std"))
    return out.select(*group, "feature", "mean", std.alias("std"))


def scaler_arrays(scaler: DataFrame, features: list[str], group: list[str]) -> DataFrame:
    """One row per group with ``_mu`` and ``_sd`` arrays aligned to
    ``features`` (absent features get mean 0 and std 1)."""
    per = scaler.groupBy(*group).agg(F.map_from_entries(F.collect_list(
        F.struct("feature", F.struct("mean", "std")))).alias("_m"))
    return per.select(*group,
                      F.array(*[F.coalesce(F.col("_m")[f]["mean"], F.lit(0.0)) for f in features]).alias("_mu"),
                      F.array(*[F.coalesce(F.col("_m")[f]["std"], F.lit(1.0)) for f in features]).alias("_sd"))


def apply_scaler(df: DataFrame, scaler: DataFrame, features: list[str],
                 group: list[str] | None = None) -> DataFrame:
    """Replace each feature with ``(x - mean) / std`` using a fitted scaler;
    features the scaler does not know are left alone."""
    group = group or []
    known = {r["feature"] for r in scaler.select("feature").distinct().collect()}
    arr = scaler_arrays(scaler, features, group)
    j = df.join(F.broadcast(arr), group) if group else df.crossJoin(F.broadcast(arr))
    cols = []
    for i, f in enumerate(features):
        cols.append(((F.col(f) - F.col("_mu")[i]) / F.col("_sd")[i]).alias(f) if f in known else F.col(f))
    others = [c for c in df.columns if c not in features]
    return j.select(*others, *cols)


def restore_units(scaled: DataFrame, scaler: DataFrame) -> DataFrame:
    """Original ``value`` of each ``z`` in a long table ``(segment, id,
    feature, z)``, from the scaler of its segment and feature; a null stays
    null, as does a value without a scaler."""
    return (scaled.join(small(scaler.select("segment", "feature", "mean", "std")), ["segment", "feature"], "left")
            .select("segment", "id", "feature", "z", (F.col("z") * F.col("std") + F.col("mean")).alias("value")))


def invert_scaler(df: DataFrame, scaler: DataFrame, features: list[str],
                  group: list[str] | None = None) -> DataFrame:
    """Undo :func:`apply_scaler`: ``z * std + mean``."""
    group = group or []
    known = {r["feature"] for r in scaler.select("feature").distinct().collect()}
    arr = scaler_arrays(scaler, features, group)
    j = df.join(F.broadcast(arr), group) if group else df.crossJoin(F.broadcast(arr))
    cols = [((F.col(f) * F.col("_sd")[i]) + F.col("_mu")[i]).alias(f) if f in known else F.col(f)
            for i, f in enumerate(features)]
    others = [c for c in df.columns if c not in features]
    return j.select(*others, *cols)


# --------------------------------------------------------------------------
# Co-moments: correlation and variance inflation
# --------------------------------------------------------------------------

@dataclass
class Moments:
    """Count, means and population covariance of a set of features."""
    features: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    def corr(self) -> np.ndarray:
        sd = np.sqrt(np.clip(np.diag(self.cov), 0.0, None))
        with np.errstate(divide="ignore", invalid="ignore"):
            r = self.cov / np.outer(sd, sd)
        r[~np.isfinite(r)] = np.nan
        return r

    def subset(self, names: list[str]) -> "Moments":
        idx = [self.features.index(n) for n in names]
        return Moments(list(names), self.n, self.mean[idx], self.cov[np.ix_(idx, idx)])


def moments(df: DataFrame, features: list[str]) -> Moments:
    """Count, means and covariance of ``features``; non-finite values count as 0.

    A first pass takes the means.  In the second, each task sums the products of
    its centred rows, and Spark adds the sums.  So a large constant column has a
    variance of 0, and large values with a small spread keep their precision."""
    p = len(features)
    values = df.select(*[F.when(_finite(F.col(f)), F.col(f).cast("double")).otherwise(F.lit(0.0)).alias(f"x{i}")
                         for i, f in enumerate(features)])
    n, *means = values.agg(F.count("*"), *[F.avg(c) for c in values.columns]).first()
    if n == 0 or p == 0:
        return Moments(features, n, np.zeros(p), np.full((p, p), np.nan))
    mean = np.array(means)

    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((p + 1, p))
        for batch in batches:
            centred = batch.to_numpy() - mean
            total += np.vstack([centred.T @ centred, centred.sum(axis=0)])
        yield pd.DataFrame({"sums": [total.ravel()]})

    sums = values.mapInPandas(sum_up, "sums array<double>").agg(Summarizer.sum(array_to_vector("sums"))).first()[0]
    sums = sums.toArray().reshape(p + 1, p) / n
    # The means carry rounding errors, which the sums of centred values show.
    return Moments(features, n, mean, sums[:p] - np.outer(sums[p], sums[p]))


def correlated_pairs(mom: Moments, threshold: float = 0.8, inclusive: bool = False) -> list[tuple]:
    """``(a, b, r, |r|)`` for pairs with ``a < b`` by name whose absolute
    correlation exceeds ``threshold`` (or reaches it with ``inclusive``);
    pairs with a constant column are skipped."""
    r = mom.corr()
    var = np.diag(mom.cov)
    out = []
    names = mom.features
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            if var[i] <= VAR_EPS or var[j] <= VAR_EPS or not np.isfinite(r[i, j]):
                continue
            rij = float(np.clip(r[i, j], -1.0, 1.0))
            hit = abs(rij) >= threshold if inclusive else abs(rij) > threshold
            if hit:
                a, b = sorted((names[i], names[j]))
                out.append((a, b, rij, abs(rij)))
    return sorted(out, key=lambda t: (-t[3], t[0], t[1]))


def vif(mom: Moments) -> dict[str, float]:
    """VIF of each feature: ``1 / (1 - R^2)`` of its least-squares fit on
    all the others with an intercept, from the covariance matrix.  Exact
    collinearity gives infinity.  Uses a minimum-norm solve, so collinear
    *other* features do not break the fit."""
    cov = mom.cov
    names = mom.features
    out = {}
    for j, name in enumerate(names):
        var = cov[j, j]
        if var <= VAR_EPS:
            out[name] = math.inf
            continue
        others = [k for k in range(len(names)) if k != j]
        if not others:
            out[name] = 1.0
            continue
        c = cov[np.ix_(others, others)]
        b = np.linalg.lstsq(c, cov[others, j], rcond=1e-12)[0]
        r2 = float(cov[others, j] @ b) / var
        r2 = min(max(r2, 0.0), 1.0)
        out[name] = math.inf if r2 >= 1.0 - COLLINEAR_EPS else float(1.0 / (1.0 - r2))
    return out


def vif_band(v: float) -> str:
    return "high" if v > VIF_HIGH else "moderate" if v > VIF_MODERATE else "ok"


def vif_elimination(mom: Moments, threshold: float = 10.0, max_rounds: int = 100) -> list[tuple]:
    """Drop the worst feature while its VIF exceeds ``threshold`` and more
    than one feature remains (infinite first, ties by name).  Returns
    ``(feature, removed_round, vif_at_removal, final_vif)`` per feature."""
    remaining = list(mom.features)
    removed: dict[str, tuple[int, float]] = {}
    for rnd in range(1, max_rounds + 1):
        if len(remaining) <= 1:
            break
        v = vif(mom.subset(remaining))
        worst = sorted(remaining, key=lambda f: (-v[f], f))[0]
        if not v[worst] > threshold:
            break
        removed[worst] = (rnd, float(v[worst]))
        remaining.remove(worst)
    final = vif(mom.subset(remaining)) if remaining else {}
    return [(f, removed[f][0] if f in removed else None,
             removed[f][1] if f in removed else None,
             float(final[f]) if f not in removed else None) for f in mom.features]


# --------------------------------------------------------------------------
# Design-matrix checks, one-hot baselines and census
# --------------------------------------------------------------------------

def validation_findings(df: DataFrame, features: list[str], corr_threshold: float = 0.99) -> list[tuple]:
    """``(kind, column, count)`` findings: columns with missing or infinite
    cells, constant columns, and near-duplicate pairs (``|r| >=
    corr_threshold``)."""
    aggs = [F.count("*").alias("_rows")]
    for f in features:
        c = F.col(f)
        aggs += [F.count_if(c.isNull() | F.isnan(c)).alias(f"m__{f}"),
                 F.count_if(F.abs(c) == float("inf")).alias(f"i__{f}"),
                 F.var_pop(F.when(_finite(c), c)).alias(f"v__{f}")]
    row = df.agg(*aggs).first()
    out = []
    for f in features:
        if row[f"m__{f}"]:
            out.append(("missing", f, int(row[f"m__{f}"])))
        if row[f"i__{f}"]:
            out.append(("infinite", f, int(row[f"i__{f}"])))
        v = row[f"v__{f}"]
        if v is not None and v == 0:
            out.append(("constant", f, int(row["_rows"])))
    mom = moments(df, features)
    for a, b, _, _ in correlated_pairs(mom, corr_threshold, inclusive=True):
        out.append(("collinear", f"{a}|{b}", 0))
    return out


def onehot_families(columns: list[str], prefixes: list[str]) -> dict[str, list[str]]:
    return {p: sorted(c for c in columns if c.startswith(p)) for p in prefixes
            if any(c.startswith(p) for c in columns)}


def onehot_baselines(df: DataFrame, families: dict[str, list[str]],
                     preferences: dict[str, str] | None = None,
                     group: list[str] | None = None, varying: bool = False) -> DataFrame:
    """Per family (and group): the min and max of the row sum of its
    columns, and the baseline to drop.  A family summing to exactly one on
    every row drops its preferred column if present, else the
    alphabetically first; a constant sum below one keeps all; a varying
    sum keeps all and is marked ``warn``.  With ``varying``, only columns that
    vary in the group can be the baseline, for use after constant ones went."""
    group = group or []
    preferences = preferences or {}
    aggs = []
    for fam, cols in families.items():
        s = sum((F.col(c) for c in cols), F.lit(0.0))
        aggs += [F.min(s).alias(f"lo__{fam}"), F.max(s).alias(f"hi__{fam}")]
        if varying:
            aggs += [(F.min(c) < F.max(c)).alias(f"varies__{c}") for c in cols]
    stats = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    entries = []
    for fam, cols in families.items():
        pref = preferences.get(fam)
        order = sorted(cols, key=lambda c: c != pref)
        baseline = (F.coalesce(*[F.when(F.col(f"varies__{c}"), F.lit(c)) for c in order]) if varying
                    else F.lit(pref if pref in cols else cols[0]))
        lo, hi = F.col(f"lo__{fam}"), F.col(f"hi__{fam}")
        action = (F.when((lo == 1) & (hi == 1), F.lit("drop_baseline"))
                  .when(lo == hi, F.lit("keep"))
                  .otherwise(F.lit("warn")))
        entries.append(F.struct(F.lit(fam).alias("family"), F.lit(",".join(cols)).alias("columns"),
                                lo.alias("min_sum"), hi.alias("max_sum"), action.alias("action"),
                                F.when(action == "drop_baseline", baseline).alias("dropped")))
    return stats.select(*group, F.explode(F.array(*entries)).alias("e")).select(*group, "e.*")


CENSUS_PATTERNS = [
    ("requirement", r"^req_"),
    ("modifier_text", r"^mod_"),
    ("modifier_summary", r"(_mod_count|_mods_|^highest_explicit_)"),
    ("damage_per_second", r"dps$"),
    ("flag", r"^is_"),
    ("defence", r"^(armor|evasion|energy_shield)$"),
    ("known_stat", r"^stat_"),
]


def census_group(name: str) -> str:
    import re
    for label, pat in CENSUS_PATTERNS:
        if re.search(pat, name):
            return label
    return "other"


def census(df: DataFrame, features: list[str]) -> DataFrame:
    """Per name-pattern group: features, binary (0/1 only) features,
    variance bands (zero, below 1e-6), mean variance and the overall min and
    max.  One aggregation pass; the grouping of the per-feature row happens
    on the ``p``-row result."""
    aggs = []
    for f in features:
        c = F.col(f)
        aggs += [F.bool_and(c.isin(0, 1)).alias(f"binary__{f}"), F.var_pop(f).alias(f"var__{f}"),
                 F.min(f).cast("double").alias(f"min__{f}"), F.max(f).cast("double").alias(f"max__{f}")]
    per = _long(df.agg(*aggs), features, ["binary", "var", "min", "max"])
    groups = F.create_map(*[x for f in features for x in (F.lit(f), F.lit(census_group(f)))])
    per = per.withColumn("group", groups[F.col("feature")])
    return (per.groupBy("group").agg(
        F.count("*").alias("features"),
        F.count_if(F.coalesce(F.col("binary"), F.lit(False))).alias("binary_features"),
        F.count_if(F.col("var") == 0).alias("zero_variance"),
        F.count_if((F.col("var") > 0) & (F.col("var") < 1e-6)).alias("low_variance"),
        F.avg("var").alias("mean_variance"),
        F.min("min").alias("min"), F.max("max").alias("max"),
        F.array_sort(F.collect_list("feature")).alias("columns")))


def design_matrix(rows: DataFrame, features: list[str], families: dict[str, list[str]],
                  preferences: dict[str, str], segment: str = "segment") -> tuple[DataFrame, DataFrame]:
    """Per segment: drop constant columns (population variance 0), drop
    one-hot baselines, z-score the rest.

    Returns ``(report, scaled)``: the report has one row per segment and
    feature with ``action`` (``dropped_constant``, ``dropped_baseline`` or
    ``scaled``), ``mean`` and ``std``; the scaled table carries every input
    column with dropped features set to null.  Both come from grouped
    aggregates, so a hot segment is combined map-side."""
    names = F.array(*[F.lit(f) for f in features])
    stats = (feature_cells(rows, features, [segment]).groupBy(segment, "i")
             .agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"),
                  (F.min("v") < F.max("v")).alias("varies"))
             .select(segment, F.get(names, F.col("i")).alias("feature"), "varies", "mean", "std"))
    base = (onehot_baselines(rows, families, preferences, [segment], varying=True)
            .where(F.col("dropped").isNotNull())
            .select(segment, F.col("dropped").alias("feature"), F.lit(True).alias("_baseline")))
    # Not the variance: added up from parts, that of a constant may miss 0 by a rounding error.
    constant = ~F.coalesce(F.col("varies"), F.lit(False))
    std = F.when(F.col("std").isNull() | (F.col("std") < STD_EPS), F.lit(1.0)).otherwise(F.col("std"))
    action = (F.when(constant, F.lit("dropped_constant"))
              .when(F.col("_baseline"), F.lit("dropped_baseline"))
              .otherwise(F.lit("scaled")))
    report = (stats.join(base, [segment, "feature"], "left")
              .select(segment, "feature", action.alias("action"), "mean", std.alias("std")))
    # Means and deviations by position, so that a row looks up none by name.
    # Those of dropped features are null, and so are their scaled values.
    per = (report.where("action = 'scaled'").groupBy(segment)
           .agg(F.map_from_entries(F.collect_list(F.struct("feature", F.struct("mean", "std")))).alias("_m")))
    scales = (report.select(segment).distinct().join(per, segment, "left")
              .select(segment, F.array(*[F.col("_m")[f] for f in features]).alias("_scales")))
    values = F.array(*[F.col(f).cast("double") for f in features])
    j = rows.join(F.broadcast(scales), segment).withColumn(
        "_z", F.zip_with(values, "_scales", lambda x, s: (x - s["mean"]) / s["std"]))
    cols = [F.col("_z")[i].alias(f) for i, f in enumerate(features)]
    others = [c for c in rows.columns if c not in features]
    return report, j.select(*others, *cols)
