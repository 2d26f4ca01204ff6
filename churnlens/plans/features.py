"""Feature-job queries over the raw shopper, order-item and click tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import clickstream, lifecycle, mart, purchases
from churnlens.session import output_dir
from churnlens.sources.schemas import MART, MART_COLUMNS
from churnlens.sources.tables import read_order_items, read_parquet, read_shoppers, read_site_events


def _frames(spark: SparkSession, tables_dir: str, eligible_only: bool = False,
            materialize: bool = False) -> mart.FeatureFrames:
    return mart.feature_frames(
        read_order_items(spark, tables_dir), read_site_events(spark, tables_dir),
        eligible_only=eligible_only, materialize=materialize,
    )


def dataset_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The censoring time: latest order-item time of any status."""
    return lifecycle.dataset_as_of(read_order_items(spark, tables_dir))


def valid_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order items that count as purchases."""
    items = read_order_items(spark, tables_dir)
    return lifecycle.distinct_items(lifecycle.valid_purchases(items)).select(
        "id", "user_id", "status", "created_at", "sale_price")


def purchase_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last valid purchase time per buyer."""
    return lifecycle.purchase_lifecycle(read_order_items(spark, tables_dir))


def observed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers' clicks up to 30 days after the first valid purchase."""
    return _frames(spark, tables_dir).observed_events


def observed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers' items of any status up to 30 days after the first valid purchase."""
    return _frames(spark, tables_dir).observed_items


def event_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next click type and whole seconds until it, per observed click."""
    return _frames(spark, tables_dir).transitions


def session_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer session: start time and clicks per (minutes + 1)."""
    return _frames(spark, tables_dir).sessions.select(
        "user_id", "session_id", "session_start_time", "context_switch_density")


def session_cart_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer session: mean product-to-cart seconds."""
    return _frames(spark, tables_dir).sessions.select("user_id", "session_id", "avg_cart_add_velocity")


def session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole hours between consecutive session starts of each buyer."""
    return _frames(spark, tables_dir, materialize=True).gaps


def user_session_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: mean velocity, mean density and gap volatility, two decimals."""
    return _frames(spark, tables_dir, materialize=True).user_features


def purchase_window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three purchase ratios per buyer."""
    return _frames(spark, tables_dir).purchase_features


def midnight_purchase_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: share of observed item rows placed between 00:00:00 and 04:59:59."""
    return purchases.midnight_purchase_ratio(_frames(spark, tables_dir).observed_items)


def cancel_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: share of observed item rows that were cancelled or returned."""
    return purchases.cancel_return_rate(_frames(spark, tables_dir).observed_items)


def first_day_burnout_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: share of the window's spend within 25 hours of the first valid purchase."""
    return purchases.first_day_burnout_ratio(_frames(spark, tables_dir).observed_items)


def survival_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenure and churn flag for every buyer, eligible or not."""
    return _frames(spark, tables_dir).labels


def eligible_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers followed for at least 90 days."""
    return _frames(spark, tables_dir, eligible_only=True).eligible


def compute_feature_mart(spark: SparkSession, tables_dir: str, materialize: bool = True) -> DataFrame:
    """The mart as a DataFrame (not written); sessions are checkpointed when ``materialize``."""
    return mart.feature_mart(
        read_shoppers(spark, tables_dir), read_order_items(spark, tables_dir),
        read_site_events(spark, tables_dir), materialize=materialize)


def write_feature_mart(spark: SparkSession, tables_dir: str, mart_path: str) -> DataFrame:
    """Run the feature job and write the mart as parquet, replacing the previous one."""
    compute_feature_mart(spark, tables_dir).write.mode("overwrite").parquet(mart_path)
    return read_parquet(spark, mart_path, MART).select(*MART_COLUMNS)


def behavioral_feature_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feature job, written to the shared folder's mart table and read back."""
    return write_feature_mart(spark, tables_dir, output_dir(spark, "tables", "feature_mart"))
