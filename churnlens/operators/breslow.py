"""The Breslow Cox loss used by boosting: risk-set sums, gradients, Hessians.

With margin F and w = exp(F), S0(t) sums w over rows with duration >= t,
A(t) = Σ_{u<=t} d(u)/S0(u) and B(t) = Σ_{u<=t} d(u)/S0(u)².  A row with
duration t and event flag e has gradient w·A(t) - e and Hessian
w·A(t) - w²·B(t).  The loss is -Σ e·(F - ln S0(t)) / Σ e.

Per-duration sums come from one grouped aggregate; the driver holds one row
per distinct duration and returns (t, A, B) as a small table that is joined
back by duration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.curves import MAX_DURATIONS


def _margin(margin: str | Column | None) -> Column:
    if margin is None:
        return F.lit(0.0)
    return F.col(margin) if isinstance(margin, str) else margin


def duration_sums(df: DataFrame, duration: str, event: str, margin=None, max_durations: int = MAX_DURATIONS):
    """Per distinct duration (ascending): t, Σw·e^-shift, events, Σ e·F, and the shift."""
    f = _margin(margin)
    d = df.select(F.col(duration).alias("t"), F.col(event).cast("double").alias("e"), f.alias("f"))
    shift = d.agg(F.max("f")).first()[0] or 0.0
    rows = (d.groupBy("t").agg(F.sum(F.exp(F.col("f") - F.lit(shift))).alias("s"),
                               F.sum("e").alias("d"), F.sum(F.col("e") * F.col("f")).alias("ef"))
            .limit(max_durations + 1).collect())
    if len(rows) > max_durations:
        raise ValueError(f"more than {max_durations} distinct durations")
    rows.sort(key=lambda r: r["t"])
    t = np.array([r["t"] for r in rows])
    s = np.array([r["s"] for r in rows], dtype=float)
    dd = np.array([r["d"] for r in rows], dtype=float)
    ef = np.array([r["ef"] for r in rows], dtype=float)
    return t, s, dd, ef, float(shift)


def accumulate(s: np.ndarray, d: np.ndarray):
    """Risk-set sums S0 and the running sums A and B, per ascending duration."""
    s0 = np.cumsum(s[::-1])[::-1]
    a = np.cumsum(np.where(d > 0, d / s0, 0.0))
    b = np.cumsum(np.where(d > 0, d / (s0 * s0), 0.0))
    return s0, a, b


def neg_log_partial_likelihood(df: DataFrame, duration: str, event: str, margin=None) -> float:
    """Breslow negative log partial likelihood per event."""
    t, s, d, ef, shift = duration_sums(df, duration, event, margin)
    s0, _, _ = accumulate(s, d)
    events = d.sum()
    if events == 0:
        return float("nan")
    log_s0 = np.log(s0) + shift
    return float(-(ef.sum() - (d * log_s0).sum()) / events)


def gradient_hessian(df: DataFrame, duration: str, event: str, margin=None) -> DataFrame:
    """``df`` plus ``grad`` and ``hess`` of the Breslow loss at the given margin."""
    t, s, d, _, shift = duration_sums(df, duration, event, margin)
    _, a, b = accumulate(s, d)
    spark = df.sparkSession
    table = spark.createDataFrame([(int(ti), float(ai), float(bi)) for ti, ai, bi in zip(t, a, b)],
                                  "__t int, __a double, __b double")
    # w, A and B all use w·e^-shift; the shift cancels in w·A and w²·B.
    w = F.exp(_margin(margin) - F.lit(shift))
    j = df.join(F.broadcast(table), F.col(duration) == F.col("__t"))
    wa = w * F.col("__a")
    return j.select(
        *df.columns,
        (wa - F.col(event).cast("double")).alias("grad"),
        (wa - w * w * F.col("__b")).alias("hess"),
    )
