"""Risk scores, alert tiers and dashboard tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.ranking import ordered_positions
from churnlens.sources.schemas import ALERT_COLUMNS

# Alert labels, exactly as the dashboard and the exported CSV show them.
CRITICAL = "🚨 CRITICAL (High Churn Risk)"
WARNING = "⚠️ WARNING (Medium Risk)"
STABLE = "✅ STABLE (Low Risk)"
TIERS = (CRITICAL, WARNING, STABLE)
CRITICAL_AT = 0.75
WARNING_AT = 0.40
SCORE = "predicted_risk_score"
LEVEL = "alert_level"


def alert_level(score: Column, critical: float = CRITICAL_AT, warning: float = WARNING_AT) -> Column:
    """Critical at or above ``critical``, warning at or above ``warning``, else stable (null too)."""
    return (F.when(score >= F.lit(critical), F.lit(CRITICAL))
            .when(score >= F.lit(warning), F.lit(WARNING))
            .otherwise(F.lit(STABLE)))


def rescale(df: DataFrame, risk: str) -> Column:
    """Min-max rescaling of ``risk`` over all rows; null when the range is zero."""
    lo, hi = df.agg(F.min(risk), F.max(risk)).first()
    if lo is None or hi is None or hi == lo:
        return F.lit(None).cast("double")
    return (F.col(risk).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def risk_alerts(scored: DataFrame, risk: str, critical: float = CRITICAL_AT, warning: float = WARNING_AT) -> DataFrame:
    """The mart columns plus the rescaled score and its alert tier.

    ``scored`` holds the (imputed) mart columns and a ``risk`` column.  The
    range comes from one global aggregate; the rest is a projection.
    """
    score = rescale(scored, risk)
    d = scored.withColumn(SCORE, score)
    return d.withColumn(LEVEL, alert_level(F.col(SCORE), critical, warning)).select(*ALERT_COLUMNS)


def critical_alert_list(alerts: DataFrame) -> DataFrame:
    """Critical customers with ``priority``: highest score first, then lowest id."""
    crit = alerts.filter(F.col(LEVEL) == F.lit(CRITICAL))
    return ordered_positions(crit, [F.col(SCORE).desc_nulls_last(), F.col("user_id").asc()], "priority") \
        .select(*ALERT_COLUMNS, "priority")


def segment_critical_list(alerts: DataFrame, velocity=(0.0, 60.0), density=(1.0, 100.0)) -> DataFrame:
    """Critical customers inside a velocity × density box, renumbered in the same order."""
    v, d = F.col("cart_add_velocity_mean"), F.col("context_switch_density_mean")
    crit = alerts.filter((F.col(LEVEL) == F.lit(CRITICAL)) & v.between(*velocity) & d.between(*density))
    return ordered_positions(crit, [F.col(SCORE).desc_nulls_last(), F.col("user_id").asc()], "priority") \
        .select(*ALERT_COLUMNS, "priority")


def behaviour_segment_map(alerts: DataFrame, velocity=(0.0, 180.0)) -> DataFrame:
    """Velocity, density and tier of customers with velocity inside ``velocity``."""
    return alerts.filter(F.col("cart_add_velocity_mean").between(*velocity)).select(
        "user_id", "cart_add_velocity_mean", "context_switch_density_mean", LEVEL)


def alert_tier_counts(alerts: DataFrame) -> DataFrame:
    """Customers, share and mean score per tier; all three tiers always appear."""
    spark = alerts.sparkSession
    agg = alerts.groupBy(LEVEL).agg(F.count(F.lit(1)).alias("customers"), F.avg(SCORE).alias("mean_score"))
    total = alerts.agg(F.count(F.lit(1))).first()[0]
    tiers = spark.createDataFrame([(t, i) for i, t in enumerate(TIERS)], f"{LEVEL} string, __o int")
    out = tiers.join(agg, LEVEL, "left").orderBy("__o")
    return out.select(
        LEVEL,
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        (F.coalesce(F.col("customers"), F.lit(0)) / F.lit(float(total) if total else None)).alias("share"),
        "mean_score",
    )
