"""Declared schemas of the source tables, the feature mart and the alert table."""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()

SHOPPERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street_address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("created_at", _TS),
])

ORDER_ITEMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", _TS),
    T.StructField("shipped_at", _TS),
    T.StructField("delivered_at", _TS),
    T.StructField("returned_at", _TS),
    T.StructField("sale_price", T.DoubleType()),
    T.StructField("loaded_at", _TS),
])

SITE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("sequence_number", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("created_at", _TS),
    T.StructField("uri", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("loaded_at", _TS),
])

MART = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("cart_add_velocity_mean", T.DoubleType()),
    T.StructField("context_switch_density_mean", T.DoubleType()),
    T.StructField("session_interval_volatility_30d", T.DoubleType()),
    T.StructField("midnight_purchase_ratio", T.DoubleType()),
    T.StructField("cancel_return_rate_30d", T.DoubleType()),
    T.StructField("first_day_burnout_ratio", T.DoubleType()),
    T.StructField("tenure_days", T.IntegerType()),
    T.StructField("is_churned", T.IntegerType()),
])

ALERTS = T.StructType(MART.fields + [
    T.StructField("predicted_risk_score", T.DoubleType()),
    T.StructField("alert_level", T.StringType()),
])

# Copy keys: rows equal in this column are exact copies of each other, so
# de-duplicating on it equals de-duplicating on every column.
COPY_KEYS = {"order_items": "id", "site_events": "event_id", "shoppers": "id"}

SOURCE_SCHEMAS = {"shoppers": SHOPPERS, "order_items": ORDER_ITEMS, "site_events": SITE_EVENTS}

MART_COLUMNS = [f.name for f in MART.fields]
ALERT_COLUMNS = [f.name for f in ALERTS.fields]
BEHAVIOUR_COLUMNS = [
    "cart_add_velocity_mean",
    "context_switch_density_mean",
    "session_interval_volatility_30d",
    "midnight_purchase_ratio",
    "cancel_return_rate_30d",
    "first_day_burnout_ratio",
]
