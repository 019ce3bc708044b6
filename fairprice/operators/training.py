"""Robust (Huber) linear models of log prices per segment, fitted on Spark.

A *fit* is a set of training rows: fits 0 to 4 leave out one fold, the full
fit takes all.  Two things are summed over the rows:

* once, the Gram matrix ``A'A`` and ``A'y`` of each fold (``A`` = intercept
  plus z-scored features).  Sums of folds give those of every fit, and the
  R-squared of any coefficients on a held-out fold, without another pass;
* in each pass, ``A' clip(y - A b)`` for the coefficients ``b`` of every
  candidate that still moves, a short vector each.

A task adds up its own rows in NumPy and Spark adds the tasks' sums, so a hot
segment costs no more shuffle than a small one.  The step to the next
coefficients is solved from those sums on the driver.

Two Huber variants are fitted.  ``huber`` scales its threshold by a residual
scale fitted jointly with the coefficients (it solves
``scale^2 = sum(min(r^2, (eps scale)^2)) / n``, from sums of the same pass);
``fixed`` takes the threshold as a distance in log price, as the elastic-net
search does.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairprice.sources.tables import small

log = logging.getLogger(__name__)

EPSILON = 1.35
SCALE_FLOOR = 1e-6
N_FOLDS = 5
FULL_FIT = N_FOLDS          # fit id of the fit on all training rows
HOLDOUT_BASE = 10           # key 10 + g: unweighted Gram of training fold g
TEST_KEY = 20               # key of the unweighted Gram of test rows
MAX_PASSES = 200
MEMORY = 6            # earlier steps from which the next start is extrapolated
TOL = 1e-5            # change of predictions, in log price
LOT_BYTES = 64 << 20  # coefficients sent to the tasks at once
RIDGE_ALPHAS = list(np.logspace(-6, 1, 18))
EN_ALPHAS = list(np.logspace(-6, -2, 10))
EN_RATIOS = [0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 0.95]
FAMILY = {"ridge": "huber", "elasticnet": "fixed"}
# Trial multiples of the current scale summed in each pass.
SCALE_GRID = [0.6, 0.8, 1.0, 1.25, 1.6]


# --------------------------------------------------------------------------
# Design rows
# --------------------------------------------------------------------------

def design_rows(rows: DataFrame, features: list[str], scaler: DataFrame,
                segment: str = "segment", label: str = "log_price") -> DataFrame:
    """``(segment, id, split, fold, x, y)`` with ``x`` the z-scored feature
    vector (scaler per segment; a missing scaler entry leaves 0 mean, unit
    std)."""
    from fairprice.operators.design import scaler_arrays
    arr = scaler_arrays(scaler, features, [segment])
    j = rows.join(small(arr), segment)
    x = F.array(*[F.coalesce((F.col(f).cast("double") - F.col("_mu")[i]) / F.col("_sd")[i], F.lit(0.0))
                  for i, f in enumerate(features)])
    return j.select(segment, "id", "split", "fold", x.alias("x"), F.col(label).cast("double").alias("y"))


def _predict(x: Column, beta: Column, p: int) -> Column:
    """``beta[0] + sum(beta[i + 1] * x[i])``."""
    return sum((x[i] * beta[i + 1] for i in range(p)), beta[0])


# --------------------------------------------------------------------------
# Sums over rows
# --------------------------------------------------------------------------

@dataclass
class Gram:
    """Sums over ``n`` rows of ``A`` (intercept and features) and ``y``:
    ``g = A'A``, ``c = A'y`` and ``yy = y'y``."""
    k: int
    g: np.ndarray
    c: np.ndarray
    yy: float
    n: float

    def sub(self, idx: list[int]) -> "Gram":
        return Gram(len(idx), self.g[np.ix_(idx, idx)], self.c[idx], self.yy, self.n)

    def __add__(self, other: "Gram") -> "Gram":
        return Gram(self.k, self.g + other.g, self.c + other.c, self.yy + other.yy, self.n + other.n)

    def sse(self, b: np.ndarray) -> float:
        return float(self.yy - 2.0 * b @ self.c + b @ self.g @ b)

    def sst(self) -> float:
        if self.n <= 0:
            return float("nan")
        ybar = self.c[0] / self.n
        return float(self.yy - self.n * ybar * ybar)

    def r2(self, b: np.ndarray) -> float | None:
        sst = self.sst()
        if not self.n or not np.isfinite(sst) or sst <= 0:
            return None
        return 1.0 - self.sse(b) / sst


def _matrix(rows) -> np.ndarray:
    return np.hstack([np.ones((len(rows), 1)), np.stack(rows["x"].to_numpy())])


def _summed(rows: DataFrame, sums_of) -> dict[tuple[str, int], np.ndarray]:
    """Add up ``sums_of(segment, rows)``, pairs of a key and an array, over
    all rows: in NumPy inside a task, then by segment and key in Spark."""
    def run(batches):
        import pandas as pd
        sums: dict = {}
        for pdf in batches:
            for segment, part in pdf.groupby("segment", sort=False):
                for key, found in sums_of(segment, part):
                    at = (segment, key)
                    sums[at] = sums[at] + found if at in sums else found
        for (segment, key), found in sums.items():
            yield pd.DataFrame({"segment": [segment], "key": [key], "s": [found.ravel()]})

    partial = (rows.select("segment", "split", "fold", "x", "y")
               .mapInPandas(run, "segment string, key int, s array<double>"))
    out = (partial.groupBy("segment", "key").agg(Summarizer.sum(array_to_vector("s")).alias("s"))
           .select("segment", "key", vector_to_array("s").alias("s")).collect())
    return {(r["segment"], r["key"]): np.array(r["s"]) for r in out}


def base_grams(design: DataFrame, p: int) -> dict[tuple[str, int], Gram]:
    """Grams per segment of each training fold (``10 + fold``), of the test
    rows (``20``) and of the training rows of each fit, which are sums of
    folds.  Every row is sent to Python once."""
    k = p + 1

    def sums_of(_, rows):
        keys = np.where(rows["split"] == "train", rows["fold"].fillna(0) + HOLDOUT_BASE, TEST_KEY)
        a, y = _matrix(rows), rows["y"].to_numpy(dtype=float)
        for key in np.unique(keys):
            own = keys == key
            yield int(key), np.concatenate([(a[own].T @ a[own]).ravel(), a[own].T @ y[own],
                                            [float(y[own] @ y[own]), float(own.sum())]])

    base = {at: Gram(k, v[:k * k].reshape(k, k), v[k * k:-2], float(v[-2]), float(v[-1]))
            for at, v in _summed(design, sums_of).items()}
    for segment in {s for s, _ in base}:
        for fit in range(N_FOLDS + 1):
            folds = [base[(segment, HOLDOUT_BASE + g)] for g in range(N_FOLDS)
                     if g != fit and (segment, HOLDOUT_BASE + g) in base]
            if folds:
                base[(segment, fit)] = sum(folds[1:], folds[0])
    return base


# --------------------------------------------------------------------------
# Huber fits
# --------------------------------------------------------------------------

@dataclass
class Penalty:
    """The penalty of a candidate.

    ``per_row`` (elastic net): ``alpha * ((1 - l1) / 2 |b|^2 + l1 |b|_1)``
    added to the mean Huber loss.  Otherwise (ridge on the scaled Huber
    objective): ``alpha |b|^2``, so the normal equations gain
    ``alpha * scale`` on the diagonal."""
    alpha: float = 0.0
    l1_ratio: float = 0.0
    per_row: bool = False


def elastic_net_batch(sub: Gram, alphas: np.ndarray, ratios: np.ndarray,
                      max_iter: int = 1000, tol: float = 1e-8,
                      init: np.ndarray | None = None, targets: np.ndarray | None = None) -> np.ndarray:
    """Elastic net for many penalties on one Gram matrix at once: minimise
    ``(b'Gb - 2 b'c) / (2 n) + alpha ((1 - l1) / 2 |b|^2 + l1 |b|_1)`` with
    an unpenalised intercept (row 0), by accelerated proximal gradient
    (FISTA).  ``targets`` gives each penalty its own ``c``.  Returns one
    coefficient column per penalty."""
    k = sub.k
    g, c = sub.g / sub.n, (sub.c[:, None] if targets is None else targets) / sub.n
    l2 = alphas * (1.0 - ratios)
    l1 = alphas * ratios
    lip = float(np.linalg.eigvalsh(g)[-1]) + float(l2.max(initial=0.0))
    if lip <= 0:
        return np.zeros((k, len(alphas)))
    step = 1.0 / lip
    mask = np.ones((k, 1))
    mask[0, 0] = 0.0
    b = np.zeros((k, len(alphas))) if init is None else np.array(init, dtype=float).reshape(k, -1).copy()
    z, t = b.copy(), 1.0
    for _ in range(max_iter):
        grad = g @ z - c + mask * (l2[None, :] * z)
        u = z - step * grad
        thr = step * l1[None, :] * mask
        new = np.sign(u) * np.maximum(np.abs(u) - thr, 0.0)
        t_next = (1.0 + np.sqrt(1.0 + 4.0 * t * t)) / 2.0
        z = new + ((t - 1.0) / t_next) * (new - b)
        moved = float(np.max(np.abs(new - b)))
        b, t = new, t_next
        if moved < tol:
            break
    return b


def solve_scale(clipped: np.ndarray, old: np.ndarray, n: float) -> np.ndarray:
    """Scales of the scaled Huber objective at the current residuals.

    ``clipped[j]`` is ``sum(min(r^2, (eps * old * SCALE_GRID[j])^2))``, a
    column for each fit; the scale solves ``S(s) / n = s^2``.  A sign change
    of ``sqrt(S / n) - s`` between two trial scales is interpolated;
    otherwise one fixed-point step from the nearest trial scale is taken."""
    trial = np.array(SCALE_GRID)[:, None] * old
    root = np.sqrt(np.maximum(clipped, 0.0) / n)
    h = root - trial
    crosses = (h[:-1] >= 0) & (h[1:] <= 0)
    j, col = crosses.argmax(axis=0), np.arange(len(old))
    fall = h[j, col] - h[j + 1, col]
    inside = trial[j, col] + (trial[j + 1, col] - trial[j, col]) * h[j, col] / np.where(fall > 0, fall, 1.0)
    edge = root[np.where(h[0] < 0, 0, len(trial) - 1), col]
    return np.maximum(np.where(crosses.any(axis=0), inside, edge), SCALE_FLOOR)


class Fits:
    """Huber fits of several penalties on the same training rows.

    ``beta`` has a column for each penalty.  ``step`` replaces the loss by a
    parabola with the curvature of ``A'A`` that touches it at ``at`` and
    lies above it, so only ``A' clip(r)`` is needed from the rows.  Such steps
    shrink slowly, so the next one starts from a point extrapolated from the last
    few (Anderson acceleration); ``beta`` is always the result of a plain step."""

    def __init__(self, segment: str, fit: int, family: str, active: list[int],
                 penalties: list[Penalty], gram: Gram | None):
        self.segment, self.fit, self.family = segment, fit, family
        self.active, self.penalties, self.gram = active, penalties, gram
        self.error = None if gram is not None else "no rows"
        self.open = np.arange(len(penalties) if gram is not None else 0)
        if gram is None:
            return
        self._alphas = np.array([p.alpha for p in penalties])
        self._ratios = np.array([p.l1_ratio for p in penalties])
        self._mean = gram.g[0, active] / gram.n
        centred = gram.g[np.ix_(active, active)] - gram.n * np.outer(self._mean, self._mean)
        self._values, self._vectors = np.linalg.eigh(centred)
        self.beta = np.zeros((gram.k, len(penalties)))
        self.scale = np.ones(len(penalties))
        self.beta = self._solve(np.repeat(gram.c[:, None], len(penalties), axis=1), 1000)
        if family == "huber":
            sse = np.array([gram.sse(b) for b in self.beta.T])
            self.scale = np.maximum(np.sqrt(np.maximum(sse, 0.0) / gram.n), SCALE_FLOOR)
        # Coefficients and, in the last row, scales from which the next step starts.
        self.at = np.vstack([self.beta, self.scale])
        values, vectors = np.linalg.eigh(gram.g / gram.n)
        self._root = np.sqrt(np.maximum(values, 0.0))[:, None] * vectors.T
        self._past: list[tuple[np.ndarray, np.ndarray]] = []
        self._change = np.full(len(penalties), np.inf)

    def _solve(self, targets: np.ndarray, max_iter: int) -> np.ndarray:
        """Penalised least squares of the open fits, with ``targets`` for ``A'y``."""
        out = np.zeros_like(targets)
        if self.penalties[0].per_row:
            idx = [0, *self.active]
            out[idx] = elastic_net_batch(self.gram.sub(idx), self._alphas[self.open], self._ratios[self.open],
                                         max_iter, init=self.beta[np.ix_(idx, self.open)], targets=targets[idx])
            return out
        known = self._values > 1e-10 * self._values.max(initial=0.0)
        vectors = self._vectors[:, known]
        bend = self._values[known][:, None] + self._alphas[self.open] * self.scale[self.open]
        out[self.active] = vectors @ (vectors.T @ (targets[self.active] - self._mean[:, None] * targets[0]) / bend)
        out[0] = targets[0] / self.gram.n - self._mean @ out[self.active]
        return out

    def step(self, sums: np.ndarray, tol: float) -> None:
        sums = sums.reshape(-1, len(self.open))
        pull, clipped = sums[:self.gram.k], sums[self.gram.k:]
        self.scale[self.open] = self.at[-1]
        old, steady = self.at[:-1], True
        if self.family == "huber":
            scale = solve_scale(clipped, self.scale[self.open], self.gram.n)
            steady = np.abs(scale - self.scale[self.open]) <= 10 * tol * scale
            self.scale[self.open] = scale
        self.beta[:, self.open] = old
        new = self._solve(self.gram.g @ old + pull, 100)
        self.beta[:, self.open] = new
        # Mean change of the predictions, which no scaling of features alters.
        change = np.sqrt(np.maximum(((new - old) * (self.gram.g @ (new - old))).sum(axis=0), 0.0) / self.gram.n)
        going = ~((change <= tol) & steady)
        self._extrapolate(np.vstack([new, self.scale[self.open]]), change)
        self.open, self.at, self._change = self.open[going], self.at[:, going], change[going]
        self._past = [(found[:, going], move[:, going]) for found, move in self._past]

    def _extrapolate(self, found: np.ndarray, change: np.ndarray) -> None:
        """Set ``at`` to the mix of the last results whose moves cancel out best,
        measured by predictions.  A fit whose moves grew forgets its past."""
        move = found - self.at
        move = np.vstack([self._root @ move[:-1], move[-1:]])
        lost = change > 2 * self._change
        self._past = [(np.where(lost, found, f), np.where(lost, move, m)) for f, m in self._past][-MEMORY:]
        self._past.append((found, move))
        steps, moves = (np.diff(np.stack(part), axis=0) for part in zip(*self._past))
        self.at = found
        if len(moves):
            products = np.einsum("ikc,jkc->cij", moves, moves)
            ridge = 1e-10 * np.trace(products, axis1=1, axis2=2) + 1e-300
            aims = np.einsum("ikc,kc->ci", moves, move)
            shares = np.linalg.solve(products + ridge[:, None, None] * np.eye(len(moves)), aims[..., None])[..., 0]
            mixed = found - np.einsum("ci,ikc->kc", shares, steps)
            sound = np.isfinite(mixed).all(axis=0) & (np.abs(mixed[-1] - found[-1]) <= 0.5 * found[-1])
            self.at = np.where(sound, mixed, found)


@dataclass
class Fit:
    """One fitted model; ``beta`` is null where it failed."""
    active: list[int]
    beta: np.ndarray | None
    error: str | None

    @staticmethod
    def of(fits: Fits, i: int = 0) -> "Fit":
        return Fit(fits.active, None if fits.error else fits.beta[:, i], fits.error)


def _lots(fits: list[Fits]) -> list[list[Fits]]:
    """Fits whose coefficients are sent to the tasks together."""
    lots, size = [], LOT_BYTES
    for f in fits:
        own = f.gram.k * len(f.open) * 8
        if size + own > LOT_BYTES:
            lots.append([])
            size = 0
        lots[-1].append(f)
        size += own
    return lots


def fit_huber(design: DataFrame, fits: list[Fits], epsilon: float = EPSILON,
              max_passes: int = MAX_PASSES, tol: float = TOL) -> None:
    """Run ``fits`` until they converge; each pass over the rows serves all
    that are still open.  Those open after ``max_passes`` are logged."""
    going = [f for f in fits if len(f.open)]
    for _ in range(max_passes):
        if not going:
            return
        for lot in _lots(going):
            state: dict = {}
            for f in lot:
                reach = epsilon * (f.at[-1] if f.family == "huber" else np.ones(len(f.open)))
                state.setdefault(f.segment, []).append((f.fit, f.at[:-1], reach))
            rows = design.where((F.col("split") == "train") & F.col("segment").isin(list(state)))
            sums = _summed(rows, _pulls(state))
            for f in lot:
                f.step(sums[(f.segment, f.fit)], tol)
        going = [f for f in going if len(f.open)]
    for f in going:
        log.warning("%d of %d Huber fits of segment %s (fit %d) still moved after %d passes",
                    len(f.open), len(f.penalties), f.segment, f.fit, max_passes)


def _pulls(state: dict):
    """``A' clip(r)`` and the clipped squares at the trial scales, for each fit."""
    def sums_of(segment, rows):
        a, y, fold = _matrix(rows), rows["y"].to_numpy(dtype=float), rows["fold"].to_numpy()
        for fit, beta, reach in state[segment]:
            own = fold != fit
            r = y[own, None] - a[own] @ beta
            clipped = [np.square(np.clip(r, -reach * g, reach * g)).sum(axis=0) for g in SCALE_GRID]
            yield fit, np.vstack([a[own].T @ np.clip(r, -reach, reach), *clipped])
    return sums_of


# --------------------------------------------------------------------------
# Cross-validated search
# --------------------------------------------------------------------------

def candidates(kind: str) -> list[Penalty]:
    if kind == "ridge":
        return [Penalty(float(a), 0.0, per_row=False) for a in RIDGE_ALPHAS]
    return [Penalty(float(a), float(r), per_row=True) for a in EN_ALPHAS for r in EN_RATIOS]


def mean_std(values: list[float | None]) -> tuple[float | None, float | None]:
    v = [x for x in values if x is not None and np.isfinite(x)]
    if not v:
        return None, None
    return float(np.mean(v)), float(np.std(v))


def best_candidate(scored: list[tuple[Penalty, list[float | None]]]) -> tuple[Penalty, float] | None:
    """Highest mean CV R-squared; ties go to the smaller alpha, then the
    smaller L1 ratio."""
    ranked = [(mean_std(s)[0], pen) for pen, s in scored]
    ranked = [(m, pen) for m, pen in ranked if m is not None]
    if not ranked:
        return None
    ranked.sort(key=lambda t: (-t[0], t[1].alpha, t[1].l1_ratio))
    return ranked[0][1], ranked[0][0]


# --------------------------------------------------------------------------
# Scoring of fitted coefficients
# --------------------------------------------------------------------------

def score_rows(design: DataFrame, coefs: DataFrame, p: int, split: str = "test",
               segment: str = "segment") -> DataFrame:
    """``(segment, family, id, actual, predicted)`` for rows of ``split``
    under per-(segment, family) coefficients ``coefs(segment, family,
    beta)``."""
    rows = design.where(F.col("split") == split)
    j = rows.join(coefs, segment)
    pred = _predict(F.col("x"), F.col("beta"), p)
    return j.select(segment, "family", "id", F.col("y").alias("actual"), pred.alias("predicted"))


# --------------------------------------------------------------------------
# Per-segment model search, end to end
# --------------------------------------------------------------------------

class SegmentModels:
    """Huber fits, penalised searches and refits for every segment of a
    feature table, sharing one design table and one set of Gram passes.

    ``rows`` carries ``id``, ``segment``, ``split``, ``fold``, the feature
    columns and ``log_price``.  ``vif_threshold`` turns on per-segment
    pruning of constant features and VIF elimination (computed from each
    segment's training Gram, no extra pass)."""

    def __init__(self, rows: DataFrame, features: list[str], store,
                 vif_threshold: float | None = None, epsilon: float = EPSILON):
        from fairprice.operators.design import zscore_fit
        self.spark = rows.sparkSession
        self.features = list(features)
        self.p = len(features)
        self.epsilon = epsilon
        train = rows.where(F.col("split") == "train")
        self.scaler = store(zscore_fit(train, self.features, ["segment"]), "scaler")
        self.design = store(design_rows(rows, self.features, self.scaler), "design").cache()
        self.base = base_grams(self.design, self.p)
        self.segments = sorted({k[0] for k in self.base if k[1] == FULL_FIT})
        self.active = {seg: self._active(seg, vif_threshold) for seg in self.segments}
        self._fits: dict[str, dict] = {}
        self._refits: dict[str, dict[str, Fit]] = {}
        self._search: dict[str, dict[str, list]] = {}

    # active features -------------------------------------------------------
    def _active(self, seg: str, vif_threshold: float | None) -> list[int]:
        idx = list(range(1, self.p + 1))
        if vif_threshold is None:
            return idx
        from fairprice.operators.design import Moments, vif_elimination
        g = self.base[(seg, FULL_FIT)]
        n = g.n
        if n < 2:
            return idx
        mean = g.g[0, 1:] / n
        cov = g.g[1:, 1:] / n - np.outer(mean, mean)
        var_samp = np.diag(cov) * n / (n - 1)
        live = [i for i in range(self.p) if var_samp[i] > 1e-12]
        if not live:
            return []
        mom = Moments([self.features[i] for i in live], int(n), mean[live], cov[np.ix_(live, live)])
        kept = {r[0] for r in vif_elimination(mom, vif_threshold) if r[1] is None}
        return [i + 1 for i in live if self.features[i] in kept]

    def _run(self, family: str, penalties: dict[str, list[Penalty]], ids: list[int]) -> dict[tuple[str, int], Fits]:
        fits = {(seg, f): Fits(seg, f, family, self.active[seg], pens, self.base.get((seg, f)))
                for seg, pens in penalties.items() for f in ids}
        fit_huber(self.design, list(fits.values()), self.epsilon)
        return fits

    # unpenalised fits --------------------------------------------------------
    def fits(self, family: str, ids: list[int] = (*range(N_FOLDS), FULL_FIT)) -> dict[tuple[str, int], Fit]:
        """Unpenalised fits ``ids`` of every segment: ``0`` to ``4`` leave out
        that fold, ``FULL_FIT`` takes all training rows."""
        done = self._fits.setdefault(family, {})
        new = [f for f in ids if not any(key[1] == f for key in done)]
        if new:
            found = self._run(family, {seg: [Penalty()] for seg in self.segments}, new)
            done.update({key: Fit.of(f) for key, f in found.items()})
        return done

    def _scores(self, seg: str, betas: list[np.ndarray | None]) -> list[float | None]:
        """R-squared of each fold's fit on the fold that it leaves out."""
        held = [self.base.get((seg, HOLDOUT_BASE + f)) for f in range(N_FOLDS)]
        return [None if h is None or b is None else h.r2(b) for h, b in zip(held, betas)]

    def cv_r2(self, family: str = "huber") -> dict[str, list[float | None]]:
        fits = self.fits(family, range(N_FOLDS))
        return {seg: self._scores(seg, [fits[(seg, f)].beta for f in range(N_FOLDS)]) for seg in self.segments}

    # searches ----------------------------------------------------------------
    def search(self, kind: str) -> dict[str, list]:
        """``{segment: [(penalty, fold r2 list)]}`` for ``ridge`` (on the
        scaled Huber loss) or ``elasticnet`` (fixed threshold).  Every
        candidate is fitted in full on every fold."""
        if kind not in self._search:
            pens = candidates(kind)
            found = self._run(FAMILY[kind], {seg: pens for seg in self.segments}, range(N_FOLDS))
            self._search[kind] = {
                seg: [(pen, self._scores(seg, [Fit.of(found[(seg, f)], i).beta for f in range(N_FOLDS)]))
                      for i, pen in enumerate(pens)]
                for seg in self.segments}
        return self._search[kind]

    def best(self, kind: str) -> dict[str, tuple[Penalty, float]]:
        return {seg: b for seg, scored in self.search(kind).items()
                if (b := best_candidate(scored)) is not None}

    def refits(self, kind: str) -> dict[str, Fit]:
        """The selected candidate of each segment, fitted on all training rows."""
        if kind not in self._refits:
            found = self._run(FAMILY[kind], {seg: [pen] for seg, (pen, _) in self.best(kind).items()}, [FULL_FIT])
            self._refits[kind] = {seg: Fit.of(f) for (seg, _), f in found.items()}
        return self._refits[kind]

    # evaluation -------------------------------------------------------------
    def test_metrics(self, coefs: dict[str, np.ndarray]) -> dict[str, tuple]:
        """``{segment: (r2, rmse, mae, n)}`` on test rows, in one pass."""
        if not coefs:
            return {}
        rows = [(seg, "m", [float(v) for v in b]) for seg, b in coefs.items()]
        table = small(self.spark.createDataFrame(rows, "segment string, family string, beta array<double>"))
        scored = score_rows(self.design, table, self.p)
        err = F.col("actual") - F.col("predicted")
        agg = scored.groupBy("segment").agg(F.count("*").alias("n"), F.sum(err * err).alias("sse"),
                                            F.avg(F.abs(err)).alias("mae"),
                                            (F.var_pop("actual") * F.count("*")).alias("sst")).collect()
        out = {}
        for r in agg:
            r2 = 1.0 - r["sse"] / r["sst"] if r["sst"] and r["sst"] > 0 else None
            out[r["segment"]] = (r2, float(np.sqrt(r["sse"] / r["n"])), float(r["mae"]), int(r["n"]))
        return out

    def coefficient_rows(self, coefs: dict[str, np.ndarray]) -> list[tuple[str, str, float]]:
        out = []
        for seg, b in coefs.items():
            out.append((seg, "__intercept__", float(b[0])))
            for i in self.active[seg]:
                out.append((seg, self.features[i - 1], float(b[i])))
        return out
