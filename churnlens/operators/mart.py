"""The feature mart: one survival-labelled feature row per eligible customer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import round_half_up
from churnlens.operators import clickstream, lifecycle, purchases
from churnlens.session import ensure_checkpoint_dir
from churnlens.sources.schemas import BEHAVIOUR_COLUMNS, MART_COLUMNS


@dataclass(frozen=True)
class FeatureFrames:
    """Intermediate relations of the feature job (all lazy)."""

    as_of: Column
    lifecycle: DataFrame
    eligible: DataFrame
    labels: DataFrame
    observed_events: DataFrame
    transitions: DataFrame
    sessions: DataFrame
    gaps: DataFrame
    user_features: DataFrame
    observed_items: DataFrame
    purchase_features: DataFrame


def feature_frames(items: DataFrame, events: DataFrame, as_of: Column | None = None,
                   observation_days: int = lifecycle.OBSERVATION_DAYS,
                   follow_up_days: int = lifecycle.FOLLOW_UP_DAYS,
                   idle_days: int = lifecycle.CHURN_IDLE_DAYS,
                   eligible_only: bool = True, materialize: bool = False) -> FeatureFrames:
    """Build every intermediate relation of the feature job.

    The eligibility filter only depends on the lifecycle, so for the mart it
    is applied to the lifecycle before the clickstream and item joins:
    ineligible buyers' rows are dropped at the join instead of being carried
    to the end.  With ``eligible_only=False`` the relations cover every buyer.

    With ``materialize=True`` the per-buyer lifecycle and the per-session table
    are checkpointed to the shared folder: each is read by several branches
    (labels and both window joins; the gap lookup's rows and bucket summary),
    and without the checkpoint every read would recompute its upstream plan.
    """
    as_of = lifecycle.as_of_value(items) if as_of is None else as_of
    lc = lifecycle.purchase_lifecycle(items)
    eligible = lifecycle.eligible_cohort(lc, as_of, follow_up_days)
    buyers = eligible if eligible_only else lc
    if materialize:
        ensure_checkpoint_dir(buyers.sparkSession)
        buyers = buyers.checkpoint(eager=True)
    labels = lifecycle.survival_labels(buyers, as_of, idle_days)
    ev = lifecycle.observed_events(events, buyers, observation_days)
    tr = clickstream.event_transitions(ev)
    ses = clickstream.session_metrics(tr)
    if materialize:
        ensure_checkpoint_dir(ses.sparkSession)
        ses = ses.checkpoint(eager=True)
    gaps = clickstream.session_gaps(ses)
    uf = clickstream.user_session_features(gaps)
    oi = lifecycle.observed_items(items, buyers, observation_days)
    pf = purchases.purchase_window_features(oi)
    return FeatureFrames(as_of, lc, eligible, labels, ev, tr, ses, gaps, uf, oi, pf)


def assemble_mart(shoppers: DataFrame, labels: DataFrame, user_features: DataFrame,
                  purchase_features: DataFrame) -> DataFrame:
    """Join shoppers (inner) to labels and both feature sets (left), fill defaults.

    Every side is at most one row per customer, so the joins never multiply
    rows.  Missing clickstream features become 999, 0 and 0; missing or null
    purchase ratios become 0; the ratios are rounded to three decimals.
    """
    u = shoppers.select(
        F.col("id").alias("user_id"), "age", "gender",
        F.col("traffic_source").alias("acquisition_channel"),
    )
    d = u.join(labels, "user_id").join(user_features, "user_id", "left").join(
        purchase_features, "user_id", "left")
    return d.select(
        "user_id", "age", "gender", "acquisition_channel",
        F.coalesce(F.col("cart_add_velocity_mean"), F.lit(clickstream.NO_VELOCITY)).alias("cart_add_velocity_mean"),
        F.coalesce(F.col("context_switch_density_mean"), F.lit(0.0)).alias("context_switch_density_mean"),
        F.coalesce(F.col("session_interval_volatility_30d"), F.lit(0.0)).alias("session_interval_volatility_30d"),
        *[round_half_up(F.coalesce(F.col(c), F.lit(0.0)), 3).alias(c)
          for c in ("midnight_purchase_ratio", "cancel_return_rate_30d", "first_day_burnout_ratio")],
        "tenure_days", "is_churned",
    )


def feature_mart(shoppers: DataFrame, items: DataFrame, events: DataFrame, **params) -> DataFrame:
    """Source tables in, one feature row per eligible customer out."""
    fr = feature_frames(items, events, **params)
    return assemble_mart(shoppers, fr.labels, fr.user_features, fr.purchase_features).select(*MART_COLUMNS)


# Rules a mart row must satisfy before modelling.
MART_RULES = (
    "churn_flag", "negative_tenure", "short_censored", "ratio_range",
    "negative_feature", "null_feature", "repeated_user",
)


def mart_validation(mart: DataFrame, follow_up_days: int = lifecycle.FOLLOW_UP_DAYS) -> DataFrame:
    """One row per (user_id, rule) broken; empty when the mart passes.

    Row-level rules are evaluated in one projection; repeated ids come from
    one aggregate on user_id.  A rule broken by several copies of one id is
    reported once.
    """
    ratios = ["midnight_purchase_ratio", "cancel_return_rate_30d", "first_day_burnout_ratio"]
    nullable = BEHAVIOUR_COLUMNS + ["tenure_days", "is_churned"]
    checks = {
        "churn_flag": ~F.coalesce(F.col("is_churned").isin(0, 1), F.lit(True)),
        "negative_tenure": F.coalesce(F.col("tenure_days") < 0, F.lit(False)),
        "short_censored": F.coalesce((F.col("is_churned") == 0) & (F.col("tenure_days") < follow_up_days), F.lit(False)),
        "ratio_range": F.coalesce(
            F.greatest(*[(F.col(c) < 0) | (F.col(c) > 1) for c in ratios]), F.lit(False)),
        "negative_feature": F.coalesce(
            (F.col("context_switch_density_mean") < 0) | (F.col("session_interval_volatility_30d") < 0), F.lit(False)),
        "null_feature": F.greatest(*[F.col(c).isNull() for c in nullable]),
    }
    rules = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    row_level = (
        mart.select("user_id", F.explode(rules).alias("rule"))
        .filter(F.col("rule").isNotNull())
    )
    repeated = (
        mart.groupBy("user_id").count().filter(F.col("count") > 1)
        .select("user_id", F.lit("repeated_user").alias("rule"))
    )
    return row_level.unionByName(repeated).distinct()
