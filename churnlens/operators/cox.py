"""Ridge-penalised Cox proportional-hazards regression with Efron ties.

Each Newton step is one Spark aggregate grouped by duration: for the risk set
it sums w, w·z and w·zzᵀ (upper triangle), and for the events at each
duration the same sums plus the event count.  Tasks' sums are added up on the executors,
a few at a time, until a few are left.  The driver turns these
per-duration rows into reverse running sums, evaluates Efron's correction in closed form
and solves a p×p system.  Customer rows never leave the executors; the driver
holds (distinct durations) × O(p²) numbers, however many tasks there are.

Features are standardised with the sample deviation.  The objective is
l(b) - N·penalizer·|b|²/2 in standardised units; coefficients and standard
errors are divided by each feature's deviation to return to its own units.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.special import chi2_sf, chi2_sf_1, normal_two_sided_p, stretch_sums
from churnlens.operators.curves import MAX_DURATIONS

Z95 = 1.959964
#: Tasks' sums that one task, or the driver, adds up.
SUMS_AT_ONCE = 16


class FeatureError(ValueError):
    """A model feature is constant or has missing values."""


@dataclass
class CoxModel:
    features: list[str]
    beta_z: np.ndarray
    means: np.ndarray
    sds: np.ndarray
    information: np.ndarray
    n: int
    events: int
    penalizer: float
    log_likelihood_unpenalised: float
    null_log_likelihood: float
    iterations: int

    @property
    def coef(self) -> np.ndarray:
        return self.beta_z / self.sds

    @property
    def penalised_information(self) -> np.ndarray:
        return self.information + self.n * self.penalizer * np.eye(len(self.features))

    @property
    def log_likelihood(self) -> float:
        return self.log_likelihood_unpenalised - 0.5 * self.n * self.penalizer * float(self.beta_z @ self.beta_z)

    @property
    def se_coef(self) -> np.ndarray:
        cov = np.linalg.inv(self.penalised_information)
        return np.sqrt(np.diag(cov)) / self.sds

    def linear_predictor(self):
        """Column expression z·b over the raw feature columns."""
        expr = F.lit(0.0)
        for c, b, m, s in zip(self.features, self.beta_z, self.means, self.sds):
            expr = expr + (F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s)) * F.lit(float(b))
        return expr


def feature_moments(df: DataFrame, features: Sequence[str]):
    """Row count, means and sample deviations; rejects null or constant features."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in features:
        aggs += [F.count(c), F.avg(c), F.stddev_samp(c)]
    row = df.agg(*aggs).first()
    n = int(row[0])
    means, sds = [], []
    for k, c in enumerate(features):
        cnt, mean, sd = row[1 + 3 * k], row[2 + 3 * k], row[3 + 3 * k]
        if cnt < n:
            raise FeatureError(f"feature {c} has missing values")
        if sd is None or not sd > 0:
            raise FeatureError(f"feature {c} is constant")
        means.append(float(mean))
        sds.append(float(sd))
    return n, np.array(means), np.array(sds)


def _tri(p):
    return [(i, j) for i in range(p) for j in range(i, p)]


def _sym(vals, p):
    m = np.zeros((len(vals), p, p))
    for k, (i, j) in enumerate(_tri(p)):
        m[:, i, j] = vals[:, k]
        m[:, j, i] = vals[:, k]
    return m


def _efron_sums(s0: np.ndarray, e0: np.ndarray, d: np.ndarray) -> list[np.ndarray]:
    """Sums over k = 0..d-1 of ln φ, 1/φ, f/φ, 1/φ², f/φ², f²/φ² with f = k/d and φ = s0 - f·e0."""
    unit = e0 / d
    most = s0 / unit
    # In units, φ takes the values most - d + 1, ..., most.
    log, one, two = stretch_sums(np.maximum(most - d + 1, 1.0), d)
    return [log + d * np.log(unit), one / unit, (most * one - d) / (d * unit), two / unit**2,
            (most * two - one) / (d * unit**2), (most**2 * two - 2 * most * one + d) / (d * unit) ** 2]


def _added(width: int):
    """Adds up packed sums; the fifth column takes the maximum."""
    def add(batches):
        total = None
        for batch in batches:
            for packed in batch["m"]:
                part = np.frombuffer(packed).reshape(-1, width)
                if total is None:
                    total = part.copy()
                    continue
                most = np.maximum(total[:, 4], part[:, 4])
                with np.errstate(invalid="ignore"):
                    total += part
                total[:, 4] = most
        if total is not None:
            yield pd.DataFrame({"m": [total.tobytes()]})
    return add


def _moment_kernel(t_index, means, sds, beta, shift):
    """Per-partition sums by duration, as packed arrays (numpy and pandas only)."""
    p = len(means)
    iu = np.triu_indices(p)

    def fn(batches):
        nt = len(t_index)
        width = 5 + 3 * p + 2 * len(iu[0])
        acc = np.zeros((nt, width))
        acc[:, 4] = -np.inf
        for pdf in batches:
            if len(pdf) == 0:
                continue
            z = (pdf.iloc[:, 2:].to_numpy(dtype=np.float64) - means) / sds
            t = np.searchsorted(t_index, pdf.iloc[:, 0].to_numpy())
            e = pdf.iloc[:, 1].to_numpy(dtype=np.float64)
            eta = z @ beta
            w = np.exp(eta - shift)
            zz = (z[:, :, None] * z[:, None, :])[:, iu[0], iu[1]]
            cols = np.concatenate([
                w[:, None], e[:, None], (e * w)[:, None], (e * eta)[:, None], np.zeros((len(w), 1)),
                w[:, None] * z, (e * w)[:, None] * z, e[:, None] * z,
                w[:, None] * zz, (e * w)[:, None] * zz], axis=1)
            part = np.zeros((nt, width))
            np.add.at(part, t, cols)
            acc[:, :4] += part[:, :4]
            acc[:, 5:] += part[:, 5:]
            np.maximum.at(acc[:, 4], t, eta)
        yield pd.DataFrame({"m": [acc.tobytes()]})
    return fn


class _CoxData:
    """Standardised rows kept on the executors, and the per-duration aggregate.

    Each evaluation is one pass over the cached rows: every task sums its
    rows' contributions by duration with numpy and returns one packed array.
    """

    def __init__(self, df, duration, event, features, means, sds, max_durations):
        self.p = len(features)
        self.means = np.asarray(means, dtype=float)
        self.sds = np.asarray(sds, dtype=float)
        self.frame = df.select(F.col(duration).alias("t"), F.col(event).cast("double").alias("e"),
                               *[F.col(c).cast("double").alias(f"x{k}") for k, c in enumerate(features)])
        ts = self.frame.select("t").distinct().limit(max_durations + 1).collect()
        if len(ts) > max_durations:
            raise ValueError(f"more than {max_durations} distinct durations")
        self.t_index = np.array(sorted(r[0] for r in ts))
        self.tasks = self.frame.select(F.spark_partition_id().alias("p")).distinct().count()

    def totals(self, beta: np.ndarray, shift: float):
        fn = _moment_kernel(self.t_index, self.means, self.sds, np.asarray(beta, dtype=float), float(shift))
        width = 5 + 3 * self.p + self.p * (self.p + 1)
        sums, left = self.frame.mapInPandas(fn, "m binary"), self.tasks
        while left > SUMS_AT_ONCE:
            left = -(-left // SUMS_AT_ONCE)
            sums = sums.repartition(left).mapInPandas(_added(width), "m binary")
        (total,) = _added(width)([sums.toPandas()])
        return np.frombuffer(total["m"][0]).reshape(-1, width)

    def evaluate(self, beta: np.ndarray, shift: float):
        """Log-likelihood, score and information at ``beta`` (unpenalised)."""
        p = self.p
        a = self.totals(beta, shift)
        ntri = p * (p + 1) // 2
        s0, dcount, e0, eeta, maxeta = a[:, 0], a[:, 1], a[:, 2], a[:, 3], a[:, 4]
        o = 5
        s1, e1, ez = a[:, o:o + p], a[:, o + p:o + 2 * p], a[:, o + 2 * p:o + 3 * p]
        o += 3 * p
        s2, e2 = _sym(a[:, o:o + ntri], p), _sym(a[:, o + ntri:o + 2 * ntri], p)
        # Risk sets: rows with duration >= t, so reverse running sums.
        r0 = np.cumsum(s0[::-1])[::-1]
        r1 = np.cumsum(s1[::-1], axis=0)[::-1]
        r2 = np.cumsum(s2[::-1], axis=0)[::-1]
        ll = float(eeta.sum())
        score = ez.sum(axis=0)
        at = np.flatnonzero(dcount > 0)
        d, r0, r1, r2, e0, e1, e2 = (x[at] for x in (dcount, r0, r1, r2, e0, e1, e2))
        lsum, a1, a2, b1, b2, b3 = _efron_sums(r0, e0, d)
        ll -= float((lsum + d * shift).sum())
        score = score - (a1 @ r1 - a2 @ e1)
        cross = np.einsum("k,ki,kj->ij", b2, r1, e1)
        info = (np.tensordot(a1, r2, 1) - np.tensordot(a2, e2, 1)
                - (np.einsum("k,ki,kj->ij", b1, r1, r1) - cross - cross.T + np.einsum("k,ki,kj->ij", b3, e1, e1)))
        finite = maxeta[np.isfinite(maxeta)]
        return ll, score, info, float(finite.max()) if finite.size else 0.0, int(round(dcount.sum()))


def cox_fit(df: DataFrame, duration: str, event: str, features: Sequence[str], penalizer: float = 0.1,
            max_iter: int = 50, tol: float = 1e-10, max_durations: int = MAX_DURATIONS) -> CoxModel:
    """Newton-Raphson with step halving on the penalised Efron partial likelihood."""
    features = list(features)
    n, means, sds = feature_moments(df, features)
    data = _CoxData(df, duration, event, features, means, sds, max_durations)
    data.frame = data.frame.persist()
    try:
        p = len(features)
        beta = np.zeros(p)
        shift = 0.0
        ll, score, info, maxeta, n_events = data.evaluate(beta, shift)
        ll0 = ll
        lam = n * penalizer

        def objective(l, b):
            return l - 0.5 * lam * float(b @ b)

        q = objective(ll, beta)
        it = 0
        for it in range(1, max_iter + 1):
            grad = score - lam * beta
            hess = info + lam * np.eye(p)
            step = np.linalg.solve(hess, grad)
            accepted = False
            for _ in range(30):
                cand = beta + step
                shift = maxeta
                c_ll, c_score, c_info, c_max, _ = data.evaluate(cand, shift)
                if not np.isfinite(c_ll) and c_max > shift + 1.0:
                    shift = c_max
                    c_ll, c_score, c_info, c_max, _ = data.evaluate(cand, shift)
                c_q = objective(c_ll, cand)
                if np.isfinite(c_q) and c_q >= q - 1e-12 * abs(q):
                    accepted = True
                    break
                step = step / 2.0
            if not accepted:
                break
            done = abs(c_q - q) <= tol * max(1.0, abs(q)) and np.max(np.abs(step)) < 1e-7
            beta, ll, score, info, maxeta, q = cand, c_ll, c_score, c_info, c_max, c_q
            if done:
                break
        return CoxModel(features, beta, means, sds, info, n, n_events, penalizer, ll, ll0, it)
    finally:
        data.frame.unpersist()


def proportional_hazards_test(df: DataFrame, duration: str, event: str, model: CoxModel,
                              max_durations: int = MAX_DURATIONS) -> DataFrame:
    """Whether each hazard ratio of ``model`` holds at every duration; a small p means it does not.

    Sums the scaled Schoenfeld residuals of the rows with an event, weighted by the centred rank of
    their duration (ties share a rank).  Residuals are needed only as sums by duration, so this
    is one more pass of the fit's own aggregate.  Without two distinct durations of events,
    statistic and p are null.
    """
    p = len(model.features)
    data = _CoxData(df, duration, event, model.features, model.means, model.sds, max_durations)
    shift = df.agg(F.max(model.linear_predictor())).first()[0]
    sums = data.totals(model.beta_z, shift)
    risk = np.cumsum(sums[::-1], axis=0)[::-1]
    at = np.flatnonzero(sums[:, 1] > 0)
    result = "feature string, statistic double, p double"
    if len(at) < 2:
        return df.sparkSession.createDataFrame([(f, None, None) for f in model.features], result)
    d, e0 = sums[at, 1], sums[at, 2]
    s1, e1, ez = risk[at, 5:5 + p], sums[at, 5 + p:5 + 2 * p], sums[at, 5 + 2 * p:5 + 3 * p]
    _, one, share, *_ = _efron_sums(risk[at, 0], e0, d)
    residuals = ez - (one[:, None] * s1 - share[:, None] * e1)
    rank = np.cumsum(d) - d / 2 - d.sum() / 2
    cov = np.linalg.inv(model.penalised_information)
    statistic = d.sum() * (cov @ (rank @ residuals)) ** 2 / (np.diag(cov) * (d @ rank**2))
    return df.sparkSession.createDataFrame(
        [(f, float(x), chi2_sf_1(float(x))) for f, x in zip(model.features, statistic)], result)


def cox_coefficients(model: CoxModel, spark) -> DataFrame:
    rows = [(f, float(c)) for f, c in zip(model.features, model.coef)]
    return spark.createDataFrame(rows, "feature string, coef double")


def cox_summary(model: CoxModel, spark, z: float = Z95) -> DataFrame:
    """Coefficient, hazard ratio, standard error, Wald intervals, z and p per feature."""
    rows = []
    for f, c, se in zip(model.features, model.coef, model.se_coef):
        lo, hi = c - z * se, c + z * se
        zz = c / se
        rows.append((f, float(c), math.exp(c), float(se), float(lo), float(hi), math.exp(lo), math.exp(hi),
                     float(zz), normal_two_sided_p(zz)))
    return spark.createDataFrame(
        rows,
        "feature string, coef double, exp_coef double, se_coef double, coef_lower_95 double, "
        "coef_upper_95 double, exp_coef_lower_95 double, exp_coef_upper_95 double, z double, p double")


def cox_fit_metrics(model: CoxModel, spark, concordance: float | None) -> DataFrame:
    """Penalised and unpenalised log-likelihoods, partial AIC, LR test and concordance."""
    p = len(model.features)
    ll = model.log_likelihood
    lr = 2.0 * (ll - model.null_log_likelihood)
    vals = [ll, model.log_likelihood_unpenalised, model.null_log_likelihood, -2.0 * ll + 2.0 * p, lr]
    return spark.createDataFrame(
        [tuple(float(v) for v in vals) + (p, float(chi2_sf(lr, p)),
                                          None if concordance is None else float(concordance))],
        "log_likelihood double, log_likelihood_unpenalised double, null_log_likelihood double, "
        "partial_aic double, lr_statistic double, lr_df int, lr_p_value double, concordance double")
