import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fairprice.operators import scoring as S
from fairprice.operators import training as TR


def _planted(spark, n=600, outliers=0.05, seed=1):
    """Made-up rows with an exact linear log price and gross outliers."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [2.0, 1.0, 5.0] + [10.0, 0.0, 3.0]
    y = 1.0 + 0.5 * x[:, 0] - 0.8 * x[:, 1] + 0.1 * x[:, 2]
    bad = rng.random(n) < outliers
    y[bad] += rng.choice([-4.0, 6.0], size=bad.sum())
    rows = [(f"id{i:05d}", "seg", float(a), float(b), float(c), float(v))
            for i, ((a, b, c), v) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id string, segment string, a double, b double, c double, log_price double")
    return S.assign_folds(df, 42)


def _models(spark, rows):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def store(df, name):
        path = f"{scratch}/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    return TR.SegmentModels(rows, ["a", "b", "c"], store)


def test_huber_recovers_planted_coefficients(spark):
    m = _models(spark, _planted(spark))
    fit = m.fits("huber")[("seg", TR.FULL_FIT)]
    sd = {r["feature"]: r["std"] for r in m.scaler.collect()}
    raw = [fit.beta[1] / sd["a"], fit.beta[2] / sd["b"], fit.beta[3] / sd["c"]]
    assert raw == pytest.approx([0.5, -0.8, 0.1], rel=0.05)


def test_searches_pick_a_candidate_and_score_it(spark):
    m = _models(spark, _planted(spark, n=400, seed=2))
    cv = m.cv_r2("huber")["seg"]
    assert all(v is not None for v in cv)
    ridge = m.best("ridge")["seg"]
    en = m.best("elasticnet")["seg"]
    # The smallest penalties are nearly unpenalised, so the best ridge
    # candidate is at least as good as the plain fit.
    assert ridge[1] >= TR.mean_std(cv)[0] - 0.01
    assert en[1] > 0.5
    metrics = m.test_metrics({"seg": m.refits("ridge")["seg"].beta})
    assert metrics["seg"][0] > 0.5


def test_gram_r2_matches_direct_computation(spark):
    rows = _planted(spark, n=300, outliers=0.0, seed=3)
    m = _models(spark, rows)
    fit = m.fits("huber")[("seg", 0)]
    gram_r2 = m.base[("seg", TR.HOLDOUT_BASE + 0)].r2(fit.beta)
    coefs = spark.createDataFrame([("seg", "m", [float(v) for v in fit.beta])],
                                  "segment string, family string, beta array<double>")
    scored = TR.score_rows(m.design.where(F.col("fold") == 0).withColumn("split", F.lit("test")), coefs, 3)
    pdf = scored.toPandas()
    direct = 1 - ((pdf.actual - pdf.predicted) ** 2).sum() / ((pdf.actual - pdf.actual.mean()) ** 2).sum()
    assert gram_r2 == pytest.approx(direct, abs=1e-9)


def test_elastic_net_batch_matches_ridge_limit():
    rng = np.random.default_rng(0)
    a = np.hstack([np.ones((50, 1)), rng.normal(size=(50, 3))])
    y = a @ np.array([1.0, 2.0, 0.0, -1.0]) + 0.1 * rng.normal(size=50)
    g = TR.Gram(4, a.T @ a, a.T @ y, float(y @ y), 50.0)
    b = TR.elastic_net_batch(g, np.array([0.01]), np.array([0.0]), max_iter=20000, tol=1e-14)[:, 0]
    reg = np.eye(4) * 0.01 * 50
    reg[0, 0] = 0
    want = np.linalg.solve(a.T @ a + reg, a.T @ y)
    assert b == pytest.approx(want, abs=1e-6)


def _huber_objective(a, y, alpha, l1_ratio, epsilon=1.35):
    """Mean Huber loss with a fixed threshold and an elastic-net penalty."""
    def value(b):
        r = np.abs(y - a @ b)
        loss = np.where(r <= epsilon, r * r / 2, epsilon * r - epsilon ** 2 / 2).mean()
        return loss + alpha * ((1 - l1_ratio) / 2 * (b[1:] ** 2).sum() + l1_ratio * np.abs(b[1:]).sum())
    return value


def test_every_candidate_is_fitted_to_the_minimum(spark):
    m = _models(spark, _planted(spark, n=300, outliers=0.1, seed=5))
    pens = [TR.Penalty(1e-6, 0.5, True), TR.Penalty(1e-2, 0.95, True)]
    found = m._run("fixed", {"seg": pens}, [0])[("seg", 0)]
    rows = m.design.where("split = 'train' and fold != 0").toPandas()
    a, y = np.hstack([np.ones((len(rows), 1)), np.stack(rows.x)]), rows.y.to_numpy()
    assert not len(found.open)
    for i, pen in enumerate(pens):
        value = _huber_objective(a, y, pen.alpha, pen.l1_ratio)
        best = value(found.beta[:, i])
        for j in range(4):
            for step in (-1e-2, 1e-2):
                assert value(found.beta[:, i] + step * np.eye(4)[j]) > best


def test_scaled_fit_meets_its_equations(spark):
    m = _models(spark, _planted(spark, n=300, outliers=0.1, seed=6))
    # Noise, so that the residual scale is not zero.
    m.design = m.design.withColumn("y", F.col("y") + F.randn(3) * 0.2)
    m.design = m.design.cache()
    m.base = TR.base_grams(m.design, 3)
    found = m._run("huber", {"seg": [TR.Penalty(), TR.Penalty(10.0)]}, [TR.FULL_FIT])[("seg", TR.FULL_FIT)]
    rows = m.design.where("split = 'train'").toPandas()
    a, y = np.hstack([np.ones((len(rows), 1)), np.stack(rows.x)]), rows.y.to_numpy()
    for i, alpha in enumerate([0.0, 10.0]):
        b, scale = found.beta[:, i], found.scale[i]
        r = np.clip(y - a @ b, -1.35 * scale, 1.35 * scale)
        assert scale ** 2 == pytest.approx((r ** 2).mean(), rel=1e-3)
        assert a.T @ r == pytest.approx(alpha * scale * np.array([0, *b[1:]]), abs=0.02)


def test_fits_with_heavy_tails_need_few_passes():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 10))
    x[:, 1] = x[:, 0] + 0.1 * x[:, 1]
    a, y = np.hstack([np.ones((4000, 1)), x]), x.sum(axis=1) + rng.standard_t(1.5, size=4000)
    gram = TR.Gram(11, a.T @ a, a.T @ y, float(y @ y), 4000.0)
    fits = TR.Fits("seg", TR.FULL_FIT, "fixed", list(range(1, 11)), [TR.Penalty(1e-6, 0.5, True)], gram)
    rows = pd.DataFrame({"x": [*x], "y": y, "fold": 0})
    passes = 0
    while len(fits.open) and passes < 15:
        (_, sums), = TR._pulls({"seg": [(TR.FULL_FIT, fits.at[:-1], np.full(1, 1.35))]})("seg", rows)
        fits.step(sums, 1e-8)
        passes += 1
    assert not len(fits.open)
    pull = a.T @ np.clip(y - a @ fits.beta[:, 0], -1.35, 1.35) / 4000
    assert pull == pytest.approx(np.zeros(11), abs=1e-5)
