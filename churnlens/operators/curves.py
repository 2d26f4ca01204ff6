"""Survival curves and tests built on per-duration risk tables.

A risk table has one row per (group, distinct duration): rows ending there,
events there and rows still at risk.  It is built by one partial aggregate
over customer rows; everything after that runs on the risk table, whose size
is bounded by the number of distinct durations (whole days), not by customers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.special import chi2_sf_1

Z95 = 1.959964
MAX_DURATIONS = 200_000
BURNOUT = "first_day_burnout_ratio"


def burnout_cohorts(mart: DataFrame, column: str = BURNOUT) -> DataFrame:
    """``is_burnout``: the stored burnout ratio equals 1.0 exactly."""
    return mart.select(
        "user_id",
        F.coalesce(F.col(column) == F.lit(1.0), F.lit(False)).alias("is_burnout"),
        "tenure_days", "is_churned",
    )


def risk_table(df: DataFrame, duration: str, event: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct duration t: at_risk (duration >= t), events, censored."""
    by = list(by)
    counts = df.groupBy(*by, F.col(duration).alias("t")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.col(event).cast("long")).alias("events"),
    )
    w = Window.partitionBy(*by).orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        *by, F.col("t").cast("int").alias("t"),
        F.sum("__n").over(w).cast("long").alias("at_risk"),
        F.col("events").cast("long").alias("events"),
        (F.col("__n") - F.col("events")).cast("long").alias("censored"),
    )


def _running(by: Sequence[str]):
    return Window.partitionBy(*by).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)


def kaplan_meier(df: DataFrame, duration: str, event: str, by: Sequence[str] = (), z: float = Z95) -> DataFrame:
    """Kaplan-Meier survival with Greenwood variance and a log-log band.

    Survival is a running product of (1 - events/at_risk); a running sum of
    logs would lose the step to zero, since ln(0) is null in Spark.
    """
    by = list(by)
    rt = risk_table(df, duration, event, by)
    w = _running(by)
    step = 1.0 - F.col("events") / F.col("at_risk")
    green = F.try_divide(F.col("events").cast("double"),
                         (F.col("at_risk") * (F.col("at_risk") - F.col("events"))).cast("double"))
    d = rt.select("*", F.product(step).over(w).alias("survival"),
                  F.sum(F.coalesce(green, F.lit(0.0))).over(w).alias("__v"))
    s = F.col("survival")
    inside = (s > 0) & (s < 1)
    spread = F.sqrt(F.col("__v")) / F.abs(F.log(s))
    lower = F.when(inside, F.pow(s, F.exp(F.lit(z) * spread))).otherwise(s)
    upper = F.when(inside, F.pow(s, F.exp(-F.lit(z) * spread))).otherwise(s)
    return d.select(*by, "t", "at_risk", "events", "censored", "survival",
                    lower.alias("lower"), upper.alias("upper"))


def cumulative_hazard(df: DataFrame, duration: str, event: str, by: Sequence[str] = ()) -> DataFrame:
    """Nelson-Aalen cumulative hazard: running sum of events / at_risk."""
    by = list(by)
    rt = risk_table(df, duration, event, by)
    return rt.select(*by, "t", "at_risk", "events",
                     F.sum(F.col("events") / F.col("at_risk")).over(_running(by)).alias("cumulative_hazard"))


def duration_totals(df: DataFrame, duration: str, event: str, group: Column | None = None,
                    max_durations: int = MAX_DURATIONS):
    """Per distinct duration: rows and events overall and in group 1, on the driver.

    The result has one row per distinct duration, which is checked against
    ``max_durations`` before it is collected.
    """
    g = F.lit(0) if group is None else group.cast("int")
    agg = df.groupBy(F.col(duration).alias("t")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(event).cast("long")).alias("d"),
        F.sum(g).alias("n1"),
        F.sum(g * F.col(event).cast("long")).alias("d1"),
    )
    rows = agg.limit(max_durations + 1).collect()
    if len(rows) > max_durations:
        raise ValueError(f"more than {max_durations} distinct values of {duration}")
    import numpy as np

    rows.sort(key=lambda r: r["t"])
    cols = {k: np.array([r[k] for r in rows], dtype=float) for k in ("t", "n", "d", "n1", "d1")}
    return cols


def logrank_test(df: DataFrame, duration: str, event: str, group: Column) -> DataFrame:
    """Two-group log-rank test: observed, expected, variance, chi2 and p-value."""
    import numpy as np

    c = duration_totals(df, duration, event, group)
    at_risk = np.cumsum(c["n"][::-1])[::-1]
    at_risk1 = np.cumsum(c["n1"][::-1])[::-1]
    d, d1 = c["d"], c["d1"]
    share = np.divide(at_risk1, at_risk, out=np.zeros_like(at_risk), where=at_risk > 0)
    observed = float(d1.sum())
    expected = float((d * share).sum())
    denom = at_risk - 1.0
    var_terms = np.where(denom > 0, d * share * (1 - share) * (at_risk - d) / np.where(denom > 0, denom, 1.0), 0.0)
    variance = float(var_terms.sum())
    chi2 = (observed - expected) ** 2 / variance if variance > 0 else float("nan")
    p = chi2_sf_1(chi2) if not math.isnan(chi2) else float("nan")
    spark = df.sparkSession
    return spark.createDataFrame(
        [(observed, expected, variance, chi2, p)],
        "observed double, expected double, variance double, chi2 double, p_value double")
