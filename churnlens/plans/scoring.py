"""What trained models are for: scoring new customers, checking past alerts, feeding the dashboard."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import ntz_literal
from churnlens.operators import alerts, cox, curves, forecast, lifecycle, mart, prepare
from churnlens.operators.alerts import CRITICAL, LEVEL, SCORE, STABLE, WARNING
from churnlens.operators.drift import drift
from churnlens.operators.stored_model import StoredModel, load_model
from churnlens.plans import features, modelling, statistics
from churnlens.plans.incremental import mart_at, refresh_mart
from churnlens.plans.preparation import load_mart
from churnlens.session import ensure_checkpoint_dir, output_dir, run_dir
from churnlens.sources.schemas import MART_COLUMNS
from churnlens.sources.tables import read_order_items, read_shoppers, read_site_events

log = logging.getLogger(__name__)


def fit_model(feature_mart: DataFrame) -> StoredModel:
    """The standard boosted model of a mart, with what scoring other customers takes."""
    inputs = modelling.model_inputs(feature_mart)
    model, margins = modelling.fit_on_train(inputs, modelling.STANDARD)
    lowest, highest = margins.agg(F.exp(F.min("F")), F.exp(F.max("F"))).first()
    return StoredModel(model.trees, inputs.velocity_median, inputs.encoder, lowest, highest)


def new_customer_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers fresh from the source tables, scored by a model fitted and stored earlier."""
    path = run_dir(spark, "model")
    fit_model(load_mart(spark, tables_dir)).save(spark, path)
    return load_model(spark, path).score(features.compute_feature_mart(spark, tables_dir))


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model input has moved between the training mart and one fresh from the source tables."""
    inputs = [c for c in MART_COLUMNS if c not in ("user_id", "tenure_days", "is_churned")]
    return drift(load_mart(spark, tables_dir), features.compute_feature_mart(spark, tables_dir), inputs)


def churn_timing_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active customer's chance to stay 90 more days, and median days left."""
    design, model = statistics.fit_ridge_cox(spark, tables_dir)
    return forecast.churn_timing(design.frame, model, "tenure_days", "is_churned")


def customer_value_forecast(spark: SparkSession, tables_dir: str, days: int = 180) -> DataFrame:
    """What each active customer is likely to spend in the next ``days``, given that they may leave first.

    The model is fitted to a mart fresh from the source tables.
    """
    ensure_checkpoint_dir(spark)
    return value_forecast(features.compute_feature_mart(spark, tables_dir).checkpoint(), read_order_items(spark, tables_dir), days)


def value_forecast(feature_mart: DataFrame, items: DataFrame, days: int) -> DataFrame:
    """``customer_value_forecast`` from a mart and the order items it was built from."""
    design = prepare.design_matrix(feature_mart).numbered()
    model = cox.cox_fit(design.frame, "tenure_days", "is_churned", design.features)
    active = forecast.expected_active_days(design.frame, model, "tenure_days", "is_churned", ahead=days)
    bought = lifecycle.valid_purchases(lifecycle.distinct_items(items))
    return forecast.expected_spend(active, bought, "tenure_days")


def known_at(items: DataFrame, events: DataFrame, time: datetime) -> tuple[DataFrame, DataFrame]:
    """Order items and clicks as the warehouse knew them at ``time``; later returns had not happened."""
    now = ntz_literal(time)
    returned_later = (F.col("status") == "Returned") & (F.col("returned_at") > now)
    items = items.where(F.col("loaded_at") <= now).withColumn("status", F.when(returned_later, "Complete").otherwise(F.col("status")))
    return items, events.where(F.col("loaded_at") <= now)


def replay_alerts(shoppers: DataFrame, items: DataFrame, events: DataFrame, days: int) -> DataFrame:
    """Alerts of ``days`` before the latest order for the customers active then, and whether they left since.

    The model too is fitted to what was known then.
    """
    then = lifecycle.dataset_as_of(items).first()[0] - timedelta(days=days)
    past = mart.feature_mart(shoppers, *known_at(items, events, then), materialize=True).checkpoint()
    active = past.where("is_churned = 0").select("user_id", "tenure_days").join(fit_model(past).score(past), "user_id")
    today = lifecycle.survival_labels(lifecycle.purchase_lifecycle(items), lifecycle.as_of_value(items))
    # A buyer without a valid purchase today had all of them returned or cancelled since.
    left = F.coalesce("is_churned", F.lit(1)).alias("has_left")
    return active.join(today.select("user_id", "is_churned"), "user_id", "left").select("user_id", "tenure_days", SCORE, LEVEL, left)


def alert_backtest(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Alerts of ``days`` ago beside who has left since.

    The share of leavers per alert tier is written to the table ``alert_backtest_tiers``.
    """
    sources = read_shoppers(spark, tables_dir), read_order_items(spark, tables_dir), read_site_events(spark, tables_dir)
    found = replay_alerts(*sources, days).checkpoint()
    tiers = tier_outcomes(found)
    tiers.write.mode("overwrite").parquet(output_dir(spark, "tables", "alert_backtest_tiers"))
    for tier in tiers.collect():
        log.info("%s: %d customers, %.1f %% left", tier[LEVEL], tier["customers"], 100 * tier["left_share"])
    return found


def tier_outcomes(backtest: DataFrame) -> DataFrame:
    """Customers and share of leavers per alert tier."""
    return backtest.groupBy(LEVEL).agg(F.count("*").alias("customers"), F.avg("has_left").alias("left_share"))


def tier_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Alert tiers of ``new`` (``user_id``, ``alert_level``) beside those of ``old``, where it has them."""
    ranks = {STABLE: 0, WARNING: 1, CRITICAL: 2}
    rank = F.create_map(*[F.lit(x) for pair in ranks.items() for x in pair])
    both = new.select("user_id", F.col(LEVEL).alias("new_level")).join(
        old.select("user_id", F.col(LEVEL).alias("old_level")), "user_id", "left")
    return both.select("user_id", "old_level", "new_level", (rank[F.col("new_level")] - rank[F.col("old_level")]).alias("tier_change"))


def risk_tier_transitions(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """How alert tiers changed between the mart versions of today and of ``days`` ago.

    Both versions are written by the incremental refresh, and each has a model of its own.
    A fit takes long but few cores, so it runs beside the next refresh and the other fit.
    """
    state = run_dir(spark, "mart-versions")
    shoppers, items, events = read_shoppers(spark, tables_dir), read_order_items(spark, tables_dir), read_site_events(spark, tables_dir)
    latest = items.select("loaded_at").union(events.select("loaded_at")).agg(F.max("loaded_at")).first()[0]
    cutoffs = [latest - timedelta(days=days), latest]
    marts, models = [], []
    with ThreadPoolExecutor(len(cutoffs)) as pool:
        for cutoff in cutoffs:
            refresh_mart(spark, state, shoppers, items, events, cutoff)
            marts.append(mart_at(spark, state, cutoff))
            models.append(pool.submit(fit_model, marts[-1]))
    old, new = (model.result().score(mart) for model, mart in zip(models, marts))
    return tier_changes(old, new)


def churn_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dashboard tables from one run of the tuned model, replacing those of the last refresh.

    Written are ``customers`` (returned), ``contact_list``, ``behaviour_map`` and
    ``channel_risk``.  ``priority`` numbers the critical customers, highest score first.
    """
    def written(table: DataFrame, name: str) -> DataFrame:
        path = output_dir(spark, "dashboard", name)
        table.write.mode("overwrite").parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    feature_mart = load_mart(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    # Checkpointed, so that every output shows the same scores.
    scored = modelling.alert_table(modelling.training_run(spark, feature_mart)).checkpoint()
    contacts = written(alerts.critical_alert_list(scored), "contact_list")
    on_map = F.coalesce(F.col("cart_add_velocity_mean").between(0.0, 180.0), F.lit(False)).alias("on_map")
    written(alerts.behaviour_segment_map(scored), "behaviour_map")
    written(curves.cumulative_hazard(feature_mart, "tenure_days", "is_churned", by=["acquisition_channel"]), "channel_risk")
    customers = scored.join(contacts.select("user_id", F.col("priority").cast("int").alias("priority")), "user_id", "left")
    return written(customers.select("user_id", "acquisition_channel", "cart_add_velocity_mean", "context_switch_density_mean",
                                    SCORE, LEVEL, on_map, "priority"), "customers")
