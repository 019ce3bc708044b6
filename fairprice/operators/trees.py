"""Tree-ensemble price models: boosted trees and random forests with MLlib.

Both searches use the holdout folds of the linear models, unscaled
features and the log price as label.  Each candidate is fitted once per
fold; the fits of a search are submitted from a small thread pool, so
Spark schedules several fits' jobs side by side (as ``CrossValidator``
does with ``parallelism``).

A boosted model of ``R`` rounds contains the models of every smaller round
count, so one 300-round fit per fold yields the held-out error after 100,
200 and 300 rounds through ``evaluateEachIteration``; the round count is
not a separate fit.
"""

from __future__ import annotations

import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairprice.operators.training import N_FOLDS

GBT_ROUNDS = [100, 200, 300]
GBT_RATES = [0.05, 0.1]
GBT_DEPTHS = [3, 5, 7]
GBT_SUBSAMPLE = [0.8, 1.0]
RF_TREES = [200, 300]
RF_DEPTHS = [10, 20, 30]
RF_BOOTSTRAP = [True, False]
SEED = 42
PARALLELISM = 4


def assemble(rows: DataFrame, features: list[str]) -> DataFrame:
    """``(id, split, fold, features, label)`` with the features as a vector."""
    va = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    return va.transform(rows).select("id", "split", "fold", "features",
                                     F.col("log_price").cast("double").alias("label"))


def r2_rmse(pred: DataFrame) -> tuple[float | None, float | None]:
    """R-squared ``1 - SSE/SST`` and RMSE of ``(label, prediction)``."""
    err = F.col("label") - F.col("prediction")
    r = pred.agg(F.sum(err * err).alias("sse"), (F.var_pop("label") * F.count("*")).alias("sst"),
                 F.count("*").alias("n")).first()
    if not r["n"]:
        return None, None
    r2 = 1.0 - r["sse"] / r["sst"] if r["sst"] else None
    return r2, (r["sse"] / r["n"]) ** 0.5


@dataclass
class Candidate:
    params: dict
    cv: list[float | None]

    @property
    def cv_mean(self) -> float | None:
        v = [x for x in self.cv if x is not None]
        return sum(v) / len(v) if v else None


def _pool_map(fn, items):
    with ThreadPoolExecutor(max_workers=PARALLELISM) as pool:
        return list(pool.map(fn, items))


def _folds(data: DataFrame):
    train = data.where(F.col("split") == "train")
    out = []
    for f in range(N_FOLDS):
        fit_rows = train.where(F.col("fold") != f)
        held = train.where(F.col("fold") == f)
        var = held.agg(F.var_pop("label").alias("v")).first()["v"]
        out.append((f, fit_rows, held, var))
    return out


def gbt(params: dict) -> GBTRegressor:
    return GBTRegressor(maxIter=params["rounds"], stepSize=params["learning_rate"],
                        maxDepth=params["depth"], subsamplingRate=params["subsample"],
                        lossType="squared", seed=SEED)


def boosted_search(data: DataFrame) -> list[Candidate]:
    """Cross-validated R-squared of every boosted-tree candidate."""
    folds = _folds(data)
    shapes = list(itertools.product(GBT_RATES, GBT_DEPTHS, GBT_SUBSAMPLE))
    top = max(GBT_ROUNDS)

    def run(job):
        (lr, depth, sub), (f, fit_rows, held, var) = job
        model = gbt({"rounds": top, "learning_rate": lr, "depth": depth, "subsample": sub}).fit(fit_rows)
        losses = model.evaluateEachIteration(held, "squared")
        return (lr, depth, sub), f, {r: (1.0 - losses[r - 1] / var) if var else None for r in GBT_ROUNDS}

    results = _pool_map(run, list(itertools.product(shapes, folds)))
    by = {}
    for shape, f, scores in results:
        for r, s in scores.items():
            by.setdefault((r, *shape), [None] * N_FOLDS)[f] = s
    return [Candidate({"rounds": r, "learning_rate": lr, "depth": d, "subsample": s}, cv)
            for (r, lr, d, s), cv in sorted(by.items())]


def forest(params: dict) -> RandomForestRegressor:
    return RandomForestRegressor(numTrees=params["trees"], maxDepth=params["max_depth"],
                                 bootstrap=params["bootstrap"],
                                 subsamplingRate=1.0, featureSubsetStrategy="onethird", seed=SEED)


def forest_search(data: DataFrame) -> list[Candidate]:
    """Cross-validated R-squared of every forest candidate.  Without
    bootstrap every tree sees all rows (the closest MLlib has to extra
    trees)."""
    folds = _folds(data)
    grid = [{"trees": t, "max_depth": d, "bootstrap": b}
            for t, d, b in itertools.product(RF_TREES, RF_DEPTHS, RF_BOOTSTRAP)]

    def run(job):
        i, (f, fit_rows, held, var) = job
        model = forest(grid[i]).fit(fit_rows)
        return i, f, r2_rmse(model.transform(held))[0]

    cv = {i: [None] * N_FOLDS for i in range(len(grid))}
    for i, f, s in _pool_map(run, list(itertools.product(range(len(grid)), folds))):
        cv[i][f] = s
    return [Candidate(grid[i], cv[i]) for i in range(len(grid))]


def best(cands: list[Candidate], where=None) -> Candidate | None:
    pool = [c for c in cands if c.cv_mean is not None and (where is None or where(c))]
    return max(pool, key=lambda c: c.cv_mean) if pool else None


@dataclass
class Refit:
    model: object
    train_r2: float | None
    test_r2: float | None
    test_rmse: float | None
    seconds: float
    test_predictions: DataFrame


def refit(estimator, data: DataFrame) -> Refit:
    """Fit on all training rows; score training and test rows."""
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    t0 = time.perf_counter()
    model = estimator.fit(train)
    seconds = time.perf_counter() - t0
    tr2, _ = r2_rmse(model.transform(train))
    pred = model.transform(test)
    te2, rmse = r2_rmse(pred)
    return Refit(model, tr2, te2, rmse, seconds,
                 pred.select("id", F.col("prediction").alias("predicted"), F.col("label").alias("actual")))


def importances(model, features: list[str], top: int = 15) -> list[tuple[str, float, int]]:
    """Top features by importance (normalised to sum 1), ranked."""
    vals = model.featureImportances.toArray()
    total = float(vals.sum()) or 1.0
    pairs = sorted(((f, float(v) / total) for f, v in zip(features, vals)), key=lambda t: (-t[1], t[0]))
    return [(f, v, i + 1) for i, (f, v) in enumerate(pairs[:top])]
