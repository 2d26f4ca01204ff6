"""Survival-statistics queries: cohorts, curves, tests, collinearity and ridge Cox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import standin_score
from churnlens.operators import breslow, concordance, cox, curves, diagnostics, lifecycle, prepare
from churnlens.operators.feature_sql import FEATURE_CTES
from churnlens.plans.preparation import load_mart
from churnlens.sources.tables import read_order_items, read_shoppers

T, E = "tenure_days", "is_churned"


def burnout_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose whole window spend fell on the first day, and the rest."""
    return curves.burnout_cohorts(load_mart(spark, tables_dir))


def kaplan_meier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kaplan-Meier curves with 95% log-log bands for the burnout cohort and the rest."""
    return curves.kaplan_meier(burnout_cohorts(spark, tables_dir), T, E, by=["is_burnout"])


def logrank_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-rank test of the burnout cohort against the rest."""
    return curves.logrank_test(burnout_cohorts(spark, tables_dir), T, E, F.col("is_burnout"))


def cumulative_hazard_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nelson-Aalen cumulative hazard per acquisition channel."""
    return curves.cumulative_hazard(load_mart(spark, tables_dir), T, E, by=["acquisition_channel"])


def channel_retention_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each traffic source's eligible customers still active t days on."""
    items = read_order_items(spark, tables_dir)
    as_of = lifecycle.as_of_value(items)
    eligible = lifecycle.eligible_cohort(lifecycle.purchase_lifecycle(items), as_of)
    labels = lifecycle.survival_labels(eligible, as_of)
    shoppers = read_shoppers(spark, tables_dir).select(F.col("id").alias("user_id"), "traffic_source")
    customers = shoppers.join(labels, "user_id")
    km = curves.kaplan_meier(customers, T, E, by=["traffic_source"])
    return km.select("traffic_source", "t", "at_risk", "events", "censored", "survival")


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each sign-up month's eligible customers still active t days after
    their first purchase (Kaplan-Meier per month of shoppers.created_at)."""
    items = read_order_items(spark, tables_dir)
    as_of = lifecycle.as_of_value(items)
    eligible = lifecycle.eligible_cohort(lifecycle.purchase_lifecycle(items), as_of)
    labels = lifecycle.survival_labels(eligible, as_of)
    shoppers = read_shoppers(spark, tables_dir).select(
        F.col("id").alias("user_id"), F.date_format("created_at", "yyyy-MM").alias("signup_month"))
    km = curves.kaplan_meier(shoppers.join(labels, "user_id"), T, E, by=["signup_month"])
    return km.select("signup_month", "t", "at_risk", "events", "censored", "survival")


def _design(spark, tables_dir):
    return prepare.design_matrix(load_mart(spark, tables_dir))


def variance_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncentred VIF of each model feature (no intercept), highest first."""
    d = _design(spark, tables_dir)
    return diagnostics.variance_inflation(d.frame, d.features)


def centered_variance_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred VIF (regression with an intercept), highest first."""
    d = _design(spark, tables_dir)
    return diagnostics.variance_inflation(d.frame, d.features, centered=True)


def fit_ridge_cox(spark: SparkSession, tables_dir: str):
    d = _design(spark, tables_dir)
    return d, cox.cox_fit(d.frame, T, E, d.features, penalizer=0.1)


def cox_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge Cox coefficients in the features' own units."""
    _, model = fit_ridge_cox(spark, tables_dir)
    return cox.cox_coefficients(model, spark)


def cox_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: coefficient, hazard ratio, standard error, intervals, z and p."""
    _, model = fit_ridge_cox(spark, tables_dir)
    return cox.cox_summary(model, spark)


def cox_fit_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihoods, partial AIC, likelihood-ratio test and training concordance."""
    d, model = fit_ridge_cox(spark, tables_dir)
    scored = d.frame.withColumn("__lp", model.linear_predictor())
    c = concordance.c_index_value(scored, T, E, "__lp")
    return cox.cox_fit_metrics(model, spark, c)


def proportional_hazards_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features' effects on churn change with tenure, against what the ridge Cox model assumes."""
    d, model = fit_ridge_cox(spark, tables_dir)
    return cox.proportional_hazards_test(d.frame, T, E, model)


def cox_gradient_hessian(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer Breslow gradient and Hessian at margin zero."""
    mart = load_mart(spark, tables_dir)
    return breslow.gradient_hessian(mart.select("user_id", T, E), T, E).select("user_id", "grad", "hess")


STANDIN_MARGIN_SCALE = 100_000.0


def cox_nloglik_at_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breslow loss at margin zero and at the stand-in score / 100,000."""
    mart = load_mart(spark, tables_dir).select(T, E, (standin_score() / STANDIN_MARGIN_SCALE).alias("m"))
    zero = breslow.neg_log_partial_likelihood(mart, T, E)
    at_score = breslow.neg_log_partial_likelihood(mart, T, E, "m")
    return spark.createDataFrame([(zero, at_score)], "loss_at_zero double, loss_at_score double")


def _scored_mart(spark, tables_dir):
    return load_mart(spark, tables_dir).select("user_id", T, E, standin_score().cast("double").alias("risk"))


def concordance_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Harrell's C of the stand-in score."""
    return concordance.concordance_index(_scored_mart(spark, tables_dir), T, E, "risk")


def approx_concordance_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucketed concordance of the stand-in score for very large tables."""
    return concordance.approx_concordance_index(_scored_mart(spark, tables_dir), T, E, "risk")


def survival_statistics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics leg in long form: (section, item, statistic, value).

    Sections: VIF per feature, the burnout cohorts' median survival and
    log-rank test, and the ridge Cox summary with its fit metrics.
    """
    rows = []
    for r in variance_inflation(spark, tables_dir).collect():
        rows.append(("collinearity", r["feature"], "vif", r["vif"]))
    km = kaplan_meier(spark, tables_dir)
    for r in km.filter(F.col("survival") <= 0.5).groupBy("is_burnout").agg(F.min("t").alias("t")).collect():
        rows.append(("kaplan_meier", "burnout" if r["is_burnout"] else "rest", "median_survival_days", float(r["t"])))
    for r in km.groupBy("is_burnout").agg(F.max("at_risk").alias("n")).collect():
        rows.append(("kaplan_meier", "burnout" if r["is_burnout"] else "rest", "customers", float(r["n"])))
    lr = logrank_test(spark, tables_dir).first()
    for k in ("observed", "expected", "variance", "chi2", "p_value"):
        rows.append(("logrank", "burnout_vs_rest", k, lr[k]))
    d, model = fit_ridge_cox(spark, tables_dir)
    for r in cox.cox_summary(model, spark).collect():
        for k in ("coef", "exp_coef", "se_coef", "z", "p"):
            rows.append(("cox", r["feature"], k, r[k]))
    scored = d.frame.withColumn("__lp", model.linear_predictor())
    m = cox.cox_fit_metrics(model, spark, concordance.c_index_value(scored, T, E, "__lp")).first()
    for k in ("log_likelihood", "log_likelihood_unpenalised", "null_log_likelihood", "partial_aic",
              "lr_statistic", "lr_p_value", "concordance"):
        rows.append(("cox_fit", "model", k, None if m[k] is None else float(m[k])))
    return spark.createDataFrame(rows, "section string, item string, statistic string, value double")


BURNOUT_COHORTS_SQL = """
SELECT user_id, coalesce(first_day_burnout_ratio = 1.0, false) AS is_burnout, tenure_days, is_churned
FROM mart_snapshot
"""

_RISK_TABLE = """
counts AS (SELECT {g} AS grp, tenure_days AS t, count(*) AS n, sum(is_churned) AS d FROM {src} GROUP BY 1, 2),
rt AS (
  SELECT grp, t, CAST(sum(n) OVER (PARTITION BY grp ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS at_risk,
         CAST(d AS BIGINT) AS events, CAST(n - d AS BIGINT) AS censored
  FROM counts)
"""

KAPLAN_MEIER_SQL = "WITH " + _RISK_TABLE.format(
    g="coalesce(first_day_burnout_ratio = 1.0, false)", src="mart_snapshot") + """,
km AS (
  SELECT grp, t, at_risk, events, censored,
         product(1 - events / at_risk) OVER w AS survival,
         sum(CASE WHEN at_risk > events THEN events / (at_risk * (at_risk - events)) ELSE 0 END) OVER w AS v
  FROM rt WINDOW w AS (PARTITION BY grp ORDER BY t ROWS UNBOUNDED PRECEDING))
SELECT grp AS is_burnout, CAST(t AS INTEGER) AS t, at_risk, events, censored, survival,
       CASE WHEN survival > 0 AND survival < 1
            THEN pow(survival, exp(1.959964 * sqrt(v) / abs(ln(survival)))) ELSE survival END AS lower,
       CASE WHEN survival > 0 AND survival < 1
            THEN pow(survival, exp(-1.959964 * sqrt(v) / abs(ln(survival)))) ELSE survival END AS upper
FROM km
"""

CUMULATIVE_HAZARD_BY_CHANNEL_SQL = "WITH " + _RISK_TABLE.format(g="acquisition_channel", src="mart_snapshot") + """
SELECT grp AS acquisition_channel, CAST(t AS INTEGER) AS t, at_risk, events,
       sum(events / at_risk) OVER (PARTITION BY grp ORDER BY t ROWS UNBOUNDED PRECEDING) AS cumulative_hazard
FROM rt
"""

CHANNEL_RETENTION_CURVES_SQL = "WITH " + FEATURE_CTES.strip() + """,
customers AS (
  SELECT s.traffic_source, b.tenure_days, b.is_churned FROM shoppers s JOIN labels b ON s.id = b.user_id
  WHERE b.followed_days >= 90),
""" + _RISK_TABLE.format(g="traffic_source", src="customers").strip() + """
SELECT grp AS traffic_source, CAST(t AS INTEGER) AS t, at_risk, events, censored,
       product(1 - events / at_risk) OVER (PARTITION BY grp ORDER BY t ROWS UNBOUNDED PRECEDING) AS survival
FROM rt
"""

SIGNUP_COHORT_RETENTION_SQL = "WITH " + FEATURE_CTES.strip() + """,
customers AS (
  SELECT strftime(s.created_at, '%Y-%m') AS signup_month, b.tenure_days, b.is_churned
  FROM shoppers s JOIN labels b ON s.id = b.user_id WHERE b.followed_days >= 90),
""" + _RISK_TABLE.format(g="signup_month", src="customers").strip() + """
SELECT grp AS signup_month, CAST(t AS INTEGER) AS t, at_risk, events, censored,
       product(1 - events / at_risk) OVER (PARTITION BY grp ORDER BY t ROWS UNBOUNDED PRECEDING) AS survival
FROM rt
"""

COX_GRADIENT_HESSIAN_SQL = """
WITH counts AS (SELECT tenure_days AS t, count(*) AS n, sum(is_churned) AS d FROM mart_snapshot GROUP BY 1),
rs AS (SELECT t, d, sum(n) OVER (ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS s0 FROM counts),
ab AS (SELECT t, sum(d / s0) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS a,
              sum(d / (s0 * s0)) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS b FROM rs)
SELECT m.user_id, ab.a - m.is_churned AS grad, ab.a - ab.b AS hess
FROM mart_snapshot m JOIN ab ON m.tenure_days = ab.t
"""

_STANDIN = ("(47 * CAST(round(first_day_burnout_ratio * 1000) AS BIGINT) + "
            "18 * CAST(round(context_switch_density_mean * 1000) AS BIGINT) + "
            "14 * CAST(round(cancel_return_rate_30d * 1000) AS BIGINT))")

COX_NLOGLIK_AT_MARGIN_SQL = f"""
WITH rows AS (SELECT tenure_days AS t, is_churned AS e, {_STANDIN} / 100000.0 AS f FROM mart_snapshot),
counts AS (SELECT t, count(*) AS n, sum(exp(f)) AS w, sum(e) AS d FROM rows GROUP BY t),
rs AS (SELECT t, d, sum(n) OVER (ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS s0,
              sum(w) OVER (ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS s1 FROM counts)
SELECT sum(d * ln(s0)) / sum(d) AS loss_at_zero,
       ((SELECT -sum(e * f) FROM rows) + sum(d * ln(s1))) / sum(d) AS loss_at_score
FROM rs
"""

CONCORDANCE_INDEX_SQL = f"""
WITH r AS (SELECT tenure_days AS t, is_churned AS e, {_STANDIN} AS s FROM mart_snapshot),
pairs AS (
  SELECT count(*) FILTER (WHERE a.s > b.s) AS concordant, count(*) FILTER (WHERE a.s = b.s) AS tied,
         count(*) AS comparable
  FROM r a JOIN r b ON a.e = 1 AND (a.t < b.t OR (a.t = b.t AND b.e = 0)))
SELECT CAST(concordant AS BIGINT) AS concordant, CAST(tied AS BIGINT) AS tied,
       CAST(comparable AS BIGINT) AS comparable,
       CASE WHEN comparable > 0 THEN (concordant + tied / 2.0) / comparable END AS c_index
FROM pairs
"""
