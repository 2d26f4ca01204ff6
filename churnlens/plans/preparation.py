"""Model-preparation queries over a stored feature mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import prepare
from churnlens.sources.tables import read_mart, table_path

MART_TABLE = "mart_snapshot"


def load_mart(spark: SparkSession, tables_dir: str, name: str = MART_TABLE) -> DataFrame:
    return read_mart(spark, table_path(tables_dir, name))


def sentinel_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocity with the 999 sentinel replaced by the exact median of the rest."""
    return prepare.sentinel_median_impute(load_mart(spark, tables_dir)).select("user_id", prepare.VELOCITY)


def approx_velocity_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocity with the sentinel replaced by a sketched median (for very large marts)."""
    return prepare.sentinel_median_impute(load_mart(spark, tables_dir), exact=False).select(
        "user_id", prepare.VELOCITY)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dummies for gender and acquisition channel, first level dropped."""
    return prepare.one_hot_encode(load_mart(spark, tables_dir))


def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-numeric model rows: age, behaviour, dummies and the outcome."""
    return prepare.design_matrix(load_mart(spark, tables_dir)).frame


def signed_survival_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenure + 1, negated for censored customers."""
    return prepare.signed_survival_label(load_mart(spark, tables_dir)).select("user_id", "survival_target")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 80/20 split of the design rows, stratified by churn, seed 42."""
    return prepare.stratified_split(design_matrix(spark, tables_dir))


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three churn-stratified folds of the design rows, seed 42."""
    return prepare.stratified_folds(design_matrix(spark, tables_dir))


_V = "cart_add_velocity_mean"
SENTINEL_MEDIAN_IMPUTE_SQL = f"""
WITH m AS (SELECT median({_V}) AS m FROM mart_snapshot WHERE {_V} <> 999)
SELECT user_id, CASE WHEN {_V} = 999 THEN m.m ELSE {_V} END AS {_V} FROM mart_snapshot, m
"""

ONE_HOT_ENCODE_SQL = """
SELECT user_id,
       CAST(coalesce(gender = 'M', false) AS INTEGER) AS gender_M,
       CAST(coalesce(acquisition_channel = 'Email', false) AS INTEGER) AS acquisition_channel_Email,
       CAST(coalesce(acquisition_channel = 'Facebook', false) AS INTEGER) AS acquisition_channel_Facebook,
       CAST(coalesce(acquisition_channel = 'Organic', false) AS INTEGER) AS acquisition_channel_Organic,
       CAST(coalesce(acquisition_channel = 'Search', false) AS INTEGER) AS acquisition_channel_Search
FROM mart_snapshot
"""

DESIGN_ROWS_CTE = f"""
med AS (SELECT median({_V}) AS m FROM mart_snapshot WHERE {_V} <> 999),
design AS (
  SELECT user_id, age, CASE WHEN {_V} = 999 THEN med.m ELSE {_V} END AS {_V},
         context_switch_density_mean, session_interval_volatility_30d, midnight_purchase_ratio,
         cancel_return_rate_30d, first_day_burnout_ratio,
         CAST(coalesce(gender = 'M', false) AS INTEGER) AS gender_M,
         CAST(coalesce(acquisition_channel = 'Email', false) AS INTEGER) AS acquisition_channel_Email,
         CAST(coalesce(acquisition_channel = 'Facebook', false) AS INTEGER) AS acquisition_channel_Facebook,
         CAST(coalesce(acquisition_channel = 'Organic', false) AS INTEGER) AS acquisition_channel_Organic,
         CAST(coalesce(acquisition_channel = 'Search', false) AS INTEGER) AS acquisition_channel_Search,
         tenure_days, is_churned
  FROM mart_snapshot, med WHERE age IS NOT NULL)
"""

DESIGN_MATRIX_SQL = "WITH " + DESIGN_ROWS_CTE + "SELECT * FROM design"

SIGNED_SURVIVAL_LABEL_SQL = """
SELECT user_id, CAST(CASE WHEN is_churned = 1 THEN tenure_days + 1 ELSE -(tenure_days + 1) END AS INTEGER)
       AS survival_target
FROM mart_snapshot
"""

SPLIT_CTE = DESIGN_ROWS_CTE + """,
ranked AS (
  SELECT user_id, is_churned,
         row_number() OVER (PARTITION BY is_churned ORDER BY md5('42:' || CAST(user_id AS VARCHAR)), user_id) AS rnk
  FROM design),
sizes AS (SELECT is_churned, count(*) AS ns FROM design GROUP BY is_churned),
total AS (SELECT sum(ns) AS n, (sum(ns) + 4) // 5 AS t FROM sizes),
shares AS (
  SELECT s.is_churned, (t.t * s.ns) // t.n AS base, (t.t * s.ns) % t.n AS rem, t.t AS t
  FROM sizes s, total t),
seats AS (
  SELECT is_churned, base, row_number() OVER (ORDER BY rem DESC, is_churned) AS pos,
         t - sum(base) OVER () AS leftover
  FROM shares),
quotas AS (SELECT is_churned, base + CASE WHEN pos <= leftover THEN 1 ELSE 0 END AS quota FROM seats)
"""

STRATIFIED_SPLIT_SQL = "WITH " + SPLIT_CTE + """
SELECT r.user_id, r.is_churned, CASE WHEN r.rnk <= q.quota THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN quotas q ON r.is_churned = q.is_churned
"""

STRATIFIED_FOLDS_SQL = "WITH " + SPLIT_CTE + """
SELECT user_id, is_churned, CAST((rnk - 1) % 3 AS INTEGER) AS fold FROM ranked
"""
