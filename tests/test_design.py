import math

import numpy as np
import pytest

from fairprice.operators import design as DS


def _df(spark, cols: dict):
    names = list(cols)
    rows = list(zip(*[cols[n] for n in names]))
    return spark.createDataFrame([tuple(float(v) for v in r) for r in rows],
                                 ", ".join(f"{n} double" for n in names))


def test_worked_correlation_and_vif(spark):
    df = _df(spark, {"x": [1, 2, 3, 4], "y": [2, 1, 4, 3]})
    mom = DS.moments(df, ["x", "y"])
    assert mom.corr()[0, 1] == pytest.approx(0.6)
    assert DS.correlated_pairs(mom, 0.8) == []
    v = DS.vif(mom)
    assert v["x"] == pytest.approx(1.5625) and v["y"] == pytest.approx(1.5625)


def test_vif_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    n = 200
    a, b = rng.normal(size=n), rng.normal(size=n)
    c = a + 0.3 * b + 0.1 * rng.normal(size=n)
    d = 2 * a - b  # exactly collinear with a and b
    cols = {"a": a, "b": b, "c": c, "d": d}
    mom = DS.moments(_df(spark, cols), list(cols))
    got = DS.vif(mom)
    x = np.column_stack(list(cols.values()))
    for j, name in enumerate(cols):
        others = np.column_stack([np.ones(n), np.delete(x, j, axis=1)])
        beta, *_ = np.linalg.lstsq(others, x[:, j], rcond=None)
        resid = x[:, j] - others @ beta
        r2 = 1 - resid.var() / x[:, j].var()
        want = math.inf if r2 > 1 - 1e-9 else 1 / (1 - r2)
        if math.isinf(want):
            assert math.isinf(got[name])
        else:
            assert got[name] == pytest.approx(want, rel=1e-6)


def test_vif_elimination_removes_collinear_first(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=100), rng.normal(size=100)
    cols = {"a": a, "b": b, "d": a + b, "e": rng.normal(size=100)}
    rows = {r[0]: r for r in DS.vif_elimination(DS.moments(_df(spark, cols), list(cols)))}
    assert rows["a"][1] == 1 and math.isinf(rows["a"][2])  # infinite VIF, first by name
    assert rows["e"][1] is None and rows["e"][3] == pytest.approx(1.0, abs=0.2)


def test_zscore_round_trip(spark):
    df = _df(spark, {"g": [1, 1, 1, 2, 2], "x": [1, 2, 3, 5, 5]})
    sc = DS.zscore_fit(df, ["x"], ["g"])
    got = {r["g"]: (r["mean"], r["std"]) for r in sc.collect()}
    assert got[1.0][0] == pytest.approx(2.0) and got[2.0][1] == 1.0  # constant: std 1
    z = DS.apply_scaler(df, sc, ["x"], ["g"])
    zs = sorted(r["x"] for r in z.where("g = 1").collect())
    assert zs == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    back = DS.invert_scaler(z, sc, ["x"], ["g"])
    assert sorted(r["x"] for r in back.collect()) == pytest.approx([1, 2, 3, 5, 5])


def test_prune_and_gate(spark):
    df = _df(spark, {"a": [1, 1, 1], "b": [1, 2, 3], "log_price": [0, 1, 2]})
    got = {r["feature"]: r["kept"] for r in DS.prune(df, ["a", "b"], deny=["b"]).collect()}
    assert got == {"a": False, "b": False}
    one = _df(spark, {"a": [4.0]})
    assert DS.prune(one, ["a"]).first()["kept"] is True  # null variance keeps
    gate = {r["check"]: (r["count"], r["passed"]) for r in DS.quality_gate(df, ["a", "b"]).collect()}
    assert gate["all"] == (0, True)


def test_onehot_baselines(spark):
    df = _df(spark, {"r_a": [1, 0, 0], "r_b": [0, 1, 1], "c_x": [1, 0, 0], "c_y": [0, 0, 1]})
    fams = DS.onehot_families(df.columns, ["r_", "c_"])
    got = {r["family"]: (r["action"], r["dropped"]) for r in DS.onehot_baselines(df, fams, {"r_": "r_b"}).collect()}
    assert got == {"r_": ("drop_baseline", "r_b"), "c_": ("warn", None)}


def test_profile_and_coverage_medians(spark):
    df = _df(spark, {"a": [1, 2, 3, 4], "b": [0, 0, 5, 7], "price": [1, 3, 2, 10]})
    prof = {r["feature"]: r["median"] for r in DS.profile(df, ["a", "b"]).collect()}
    assert prof == {"a": 2.5, "b": 2.5}
    cov = {r["feature"]: r for r in DS.coverage(df, ["a", "b"]).collect()}
    assert cov["price"]["median"] == 2.5 and cov["b"]["nonzero"] == 2
    assert cov["a"]["median"] is None


def test_baseline_is_a_column_that_varies(spark):
    # In segment "a" the preferred column is constant, so another must go.
    rows = [("a", 0.0, float(k % 2), float(1 - k % 2)) for k in range(6)] + [("b", float(k % 2), float(1 - k % 2), 0.0) for k in range(6)]
    df = spark.createDataFrame(rows, "segment string, r_x double, r_y double, r_z double")
    report, _ = DS.design_matrix(df, ["r_x", "r_y", "r_z"], {"r_": ["r_x", "r_y", "r_z"]}, {"r_": "r_x"})
    assert {(r.segment, r.feature): r.action for r in report.collect()} == {
        ("a", "r_x"): "dropped_constant", ("a", "r_y"): "dropped_baseline", ("a", "r_z"): "scaled",
        ("b", "r_x"): "dropped_baseline", ("b", "r_y"): "scaled", ("b", "r_z"): "dropped_constant"}


def test_moments_of_large_values_with_a_small_spread(spark):
    rng = np.random.default_rng(6)
    a = rng.normal(size=3000)
    b = a + rng.normal(size=3000)
    odd = [None, math.nan, math.inf, 1.0] * 750  # the first three count as 0
    rows = [(1e9 + 0.1, 1e8 + x, 1e8 + y, z) for x, y, z in zip(a.tolist(), b.tolist(), odd)]
    names = ["constant", "a", "b", "odd"]
    mom = DS.moments(spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)), names)
    assert mom.n == 3000 and mom.cov[0, 0] <= DS.VAR_EPS and DS.vif(mom)["constant"] == math.inf
    assert mom.corr()[1, 2] == pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-6)
    assert mom.mean[3] == pytest.approx(0.25) and mom.cov[3, 3] == pytest.approx(0.1875)
    assert DS.moments(spark.createDataFrame([], "a double"), ["a"]).n == 0


def _nodes(plan: str, name: str) -> int:
    return sum(line.strip(" :+-*()0123456789").startswith(name) for line in plan.splitlines())


def test_profile_gathers_no_column(spark):
    df = spark.range(30_000).selectExpr("cast(id % 1000 as double) a", "if(id % 3 = 0, double('NaN'), id) b",
                                        "if(id = 5, double('Infinity'), 0d) c")
    out = DS.profile(df, ["a", "b", "c"])
    got = {r["feature"]: r for r in out.collect()}
    assert (got["a"]["median"], got["a"]["nulls"], got["a"]["max"]) == (499.5, 0, 999.0)
    assert (got["b"]["median"], got["b"]["nulls"]) == (15_000.0, 10_000)
    assert (got["c"]["infinite"], got["c"]["zero_std"], got["c"]["median"]) == (1, True, 0.0)
    # The table is read once for the statistics; medians need no further joins with it.
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert _nodes(plan, "Range") == 1


def test_design_matrix_scales_by_position(spark):
    df = spark.createDataFrame([("s", 1.0, 5.0), ("s", 3.0, 5.0), ("t", 2.0, 1.0), ("t", 2.0, 3.0)],
                               "segment string, x double, y double")
    _, scaled = DS.design_matrix(df, ["x", "y"], {"kind_": ["x"]}, {})
    assert sorted(map(tuple, scaled.collect()), key=str) == [
        ("s", -1.0, None), ("s", 1.0, None), ("t", None, -1.0), ("t", None, 1.0)]
    # Scalers are read by position: a look-up by name in every cell grows with the square of the features.
    plan = scaled._jdf.queryExecution().optimizedPlan().toString()
    assert "_m#" not in plan.splitlines()[0]


def test_constants_spread_over_many_tasks_stay_constant(spark):
    df = spark.range(0, 1470, 1, 30).selectExpr("'s' segment", "1d x", "cast(id as double) y")
    report, _ = DS.design_matrix(df, ["x", "y"], {"kind_": ["y"]}, {})
    assert {r["feature"]: r["action"] for r in report.collect()} == {"x": "dropped_constant", "y": "scaled"}
    assert DS.profile(df, ["x"]).first()["zero_std"]
