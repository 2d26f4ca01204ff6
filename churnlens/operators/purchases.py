"""Purchase-window ratios: midnight share, cancel/return share, first-day spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import exact_money_sum, ratio, whole_hours

# Hours of the day that count as "midnight" purchases (00:00:00-04:59:59).
MIDNIGHT_HOURS = (0, 1, 2, 3, 4)
# Statuses counted as cancelled or returned, compared exactly as stored.
CANCEL_RETURN_STATUSES = ("Cancelled", "Returned")
# An item is on the first day when whole elapsed hours since the first valid
# purchase are at most this many (so anything under 25 hours, and earlier).
FIRST_DAY_HOURS = 24


def purchase_window_features(observed: DataFrame) -> DataFrame:
    """The three purchase ratios per buyer in one aggregate (rows are items).

    All three are conditional forms of count and sum, computed in one hash
    aggregate with map-side partial aggregation.
    """
    first_day = whole_hours("first_purchase_time", "created_at") <= FIRST_DAY_HOURS
    agg = observed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.hour("created_at").isin(*MIDNIGHT_HOURS)).alias("__midnight"),
        F.count_if(F.col("status").isin(*CANCEL_RETURN_STATUSES)).alias("__cancel"),
        exact_money_sum(F.when(first_day, F.col("sale_price")).otherwise(F.lit(0.0))).alias("__first"),
        exact_money_sum("sale_price").alias("__spend"),
    )
    return agg.select(
        "user_id",
        ratio(F.col("__midnight"), F.col("__n")).alias("midnight_purchase_ratio"),
        ratio(F.col("__cancel"), F.col("__n")).alias("cancel_return_rate_30d"),
        ratio(F.col("__first"), F.col("__spend")).alias("first_day_burnout_ratio"),
    )


def midnight_purchase_ratio(observed: DataFrame) -> DataFrame:
    return purchase_window_features(observed).select("user_id", "midnight_purchase_ratio")


def cancel_return_rate(observed: DataFrame) -> DataFrame:
    return purchase_window_features(observed).select("user_id", "cancel_return_rate_30d")


def first_day_burnout_ratio(observed: DataFrame) -> DataFrame:
    return purchase_window_features(observed).select("user_id", "first_day_burnout_ratio")
