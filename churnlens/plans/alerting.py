"""Alert and dashboard queries over the mart, scored with the stand-in risk score.

The stand-in score is an exact integer built from three mart features, so
these tables can be checked exactly; the modelling jobs produce the same
tables from the boosted model's risk instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.functions.columns import standin_score
from churnlens.operators import alerts, mart, prepare
from churnlens.plans.preparation import load_mart
from churnlens.session import output_dir
from churnlens.sources.csv_handoff import hand_over
from churnlens.sources.schemas import ALERTS, MART, MART_COLUMNS


def standin_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    imputed = prepare.sentinel_median_impute(load_mart(spark, tables_dir))
    return alerts.risk_alerts(imputed.withColumn("__risk", standin_score()), "__risk")


def risk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed mart plus the rescaled stand-in score and its alert tier."""
    return standin_alerts(spark, tables_dir)


def alert_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert table written as UTF-8 CSV with a header, then read back."""
    return hand_over(standin_alerts(spark, tables_dir), output_dir(spark, "exports", "risk_alerts_csv"), ALERTS)


def critical_alert_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical customers, highest risk first, with their priority."""
    return alerts.critical_alert_list(standin_alerts(spark, tables_dir))


def segment_critical_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical customers with velocity 0-60 s and density 1-100 per minute."""
    return alerts.segment_critical_list(standin_alerts(spark, tables_dir), (0.0, 60.0), (1.0, 100.0))


def behaviour_segment_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocity-density points coloured by tier, for velocities of 0-180 s."""
    return alerts.behaviour_segment_map(standin_alerts(spark, tables_dir))


def alert_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, share and mean score per alert tier."""
    return alerts.alert_tier_counts(standin_alerts(spark, tables_dir))


def mart_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart handed over as CSV and loaded back with the mart schema."""
    return hand_over(load_mart(spark, tables_dir), output_dir(spark, "exports", "mart_csv"), MART).select(*MART_COLUMNS)


def mart_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows that break the mart's laws, one row per (user_id, rule)."""
    return mart.mart_validation(load_mart(spark, tables_dir))


_V = "cart_add_velocity_mean"
_STANDIN = ("(47 * CAST(round(first_day_burnout_ratio * 1000) AS BIGINT) + "
            "18 * CAST(round(context_switch_density_mean * 1000) AS BIGINT) + "
            "14 * CAST(round(cancel_return_rate_30d * 1000) AS BIGINT))")
_LABEL = ("CASE WHEN predicted_risk_score >= 0.75 THEN '🚨 CRITICAL (High Churn Risk)' "
          "WHEN predicted_risk_score >= 0.40 THEN '⚠️ WARNING (Medium Risk)' ELSE '✅ STABLE (Low Risk)' END")

ALERTS_CTE = f"""
med AS (SELECT median({_V}) AS m FROM mart_snapshot WHERE {_V} <> 999),
scored AS (
  SELECT user_id, age, gender, acquisition_channel, CASE WHEN {_V} = 999 THEN med.m ELSE {_V} END AS {_V},
         context_switch_density_mean, session_interval_volatility_30d, midnight_purchase_ratio,
         cancel_return_rate_30d, first_day_burnout_ratio, tenure_days, is_churned, {_STANDIN} AS s
  FROM mart_snapshot, med),
rng AS (SELECT min(s) AS lo, max(s) AS hi FROM scored),
scaled AS (
  SELECT scored.* EXCLUDE (s),
         CASE WHEN hi > lo THEN CAST(s - lo AS DOUBLE) / (hi - lo) END AS predicted_risk_score
  FROM scored, rng),
alerts AS (SELECT *, {_LABEL} AS alert_level FROM scaled)
"""

RISK_ALERTS_SQL = "WITH " + ALERTS_CTE + "SELECT * FROM alerts"
ALERT_CSV_EXPORT_SQL = RISK_ALERTS_SQL
CRITICAL_ALERT_LIST_SQL = "WITH " + ALERTS_CTE + """
SELECT *, CAST(row_number() OVER (ORDER BY predicted_risk_score DESC, user_id) AS INTEGER) AS priority
FROM alerts WHERE alert_level = '🚨 CRITICAL (High Churn Risk)'
"""
SEGMENT_CRITICAL_LIST_SQL = "WITH " + ALERTS_CTE + """
SELECT *, CAST(row_number() OVER (ORDER BY predicted_risk_score DESC, user_id) AS INTEGER) AS priority
FROM alerts WHERE alert_level = '🚨 CRITICAL (High Churn Risk)'
  AND cart_add_velocity_mean BETWEEN 0 AND 60 AND context_switch_density_mean BETWEEN 1.0 AND 100
"""
BEHAVIOUR_SEGMENT_MAP_SQL = "WITH " + ALERTS_CTE + """
SELECT user_id, cart_add_velocity_mean, context_switch_density_mean, alert_level
FROM alerts WHERE cart_add_velocity_mean BETWEEN 0 AND 180
"""
ALERT_TIER_COUNTS_SQL = "WITH " + ALERTS_CTE + """,
tiers AS (SELECT * FROM (VALUES ('🚨 CRITICAL (High Churn Risk)'), ('⚠️ WARNING (Medium Risk)'),
                                ('✅ STABLE (Low Risk)')) t(alert_level))
SELECT t.alert_level, CAST(count(a.user_id) AS BIGINT) AS customers,
       count(a.user_id) / (SELECT count(*) FROM alerts) AS share, avg(a.predicted_risk_score) AS mean_score
FROM tiers t LEFT JOIN alerts a ON a.alert_level = t.alert_level GROUP BY t.alert_level
"""
MART_CSV_ROUNDTRIP_SQL = "SELECT * FROM mart_snapshot"

MART_VALIDATION_SQL = """
SELECT DISTINCT user_id, rule FROM (
  SELECT user_id, 'churn_flag' AS rule FROM mart_snapshot WHERE is_churned IS NOT NULL AND is_churned NOT IN (0, 1)
  UNION ALL SELECT user_id, 'negative_tenure' FROM mart_snapshot WHERE tenure_days < 0
  UNION ALL SELECT user_id, 'short_censored' FROM mart_snapshot WHERE is_churned = 0 AND tenure_days < 90
  UNION ALL SELECT user_id, 'ratio_range' FROM mart_snapshot
    WHERE midnight_purchase_ratio NOT BETWEEN 0 AND 1 OR cancel_return_rate_30d NOT BETWEEN 0 AND 1
       OR first_day_burnout_ratio NOT BETWEEN 0 AND 1
  UNION ALL SELECT user_id, 'negative_feature' FROM mart_snapshot
    WHERE context_switch_density_mean < 0 OR session_interval_volatility_30d < 0
  UNION ALL SELECT user_id, 'null_feature' FROM mart_snapshot
    WHERE cart_add_velocity_mean IS NULL OR context_switch_density_mean IS NULL
       OR session_interval_volatility_30d IS NULL OR midnight_purchase_ratio IS NULL
       OR cancel_return_rate_30d IS NULL OR first_day_burnout_ratio IS NULL
       OR tenure_days IS NULL OR is_churned IS NULL
  UNION ALL SELECT user_id, 'repeated_user' FROM mart_snapshot GROUP BY user_id HAVING count(*) > 1)
"""
