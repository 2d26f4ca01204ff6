"""Customer lifecycle: as-of time, valid purchases, first/last purchase, labels.

The censoring time is the latest order-item time in the data (any status), not
the clock.  A valid purchase is an item whose status is neither 'Cancelled' nor
'Returned', compared exactly as stored; a null status is not valid.  Windows
are anchored at the first valid purchase and have no lower bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import calendar_days, plus_days

# Statuses that do not count as a purchase, compared exactly as stored.
EXCLUDED_STATUSES = ("Cancelled", "Returned")
OBSERVATION_DAYS = 30
CHURN_IDLE_DAYS = 90
FOLLOW_UP_DAYS = 90


def distinct_items(items: DataFrame) -> DataFrame:
    """Order items with exact repeats merged (copies share the item id)."""
    return items.dropDuplicates(["id"])


def distinct_clicks(events: DataFrame) -> DataFrame:
    """Clicks with exact repeats merged (copies share the event id)."""
    return events.dropDuplicates(["event_id"])


def dataset_as_of(items: DataFrame) -> DataFrame:
    """One row: ``max_dataset_time``, the latest ``created_at`` of any item."""
    return items.agg(F.max("created_at").alias("max_dataset_time"))


def as_of_value(items: DataFrame) -> Column:
    """The as-of time as a literal, computed once by a one-column aggregate."""
    from churnlens.functions.columns import ntz_literal

    value = dataset_as_of(items).first()[0]
    return ntz_literal(value) if value is not None else F.lit(None).cast("timestamp_ntz")


def valid_purchases(items: DataFrame, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Items that count as purchases (null and excluded statuses dropped)."""
    return items.filter(F.col("status").isNotNull() & ~F.col("status").isin(*excluded))


def purchase_lifecycle(items: DataFrame, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """First and last valid purchase time per buyer.

    Repeats cannot change a minimum or maximum, so no de-duplication (and no
    extra shuffle) is needed; the aggregate is partial on the map side, which
    also absorbs buyers with very many items.
    """
    return (
        valid_purchases(items.select("user_id", "status", "created_at"), excluded)
        .groupBy("user_id")
        .agg(
            F.min("created_at").alias("first_purchase_time"),
            F.max("created_at").alias("last_purchase_time"),
        )
    )


def observed_items(items: DataFrame, lifecycle: DataFrame, days: int = OBSERVATION_DAYS) -> DataFrame:
    """Each buyer's items of any status up to ``days`` after the first valid purchase."""
    it = distinct_items(items.select("id", "user_id", "status", "created_at", "sale_price"))
    lc = lifecycle.select("user_id", "first_purchase_time")
    return (
        it.join(lc, "user_id")
        .filter(F.col("created_at") <= plus_days("first_purchase_time", days))
        .select("id", "user_id", "status", "created_at", "sale_price", "first_purchase_time")
    )


def observed_events(events: DataFrame, lifecycle: DataFrame, days: int = OBSERVATION_DAYS) -> DataFrame:
    """Each buyer's clicks up to ``days`` after the first valid purchase.

    Clicks without a user or a time cannot be placed and are left out before
    the de-duplication, so the shuffle carries only usable rows.
    """
    ev = distinct_clicks(
        events.select("event_id", "user_id", "session_id", "sequence_number", "event_type", "created_at")
        .filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    )
    lc = lifecycle.select("user_id", "first_purchase_time")
    return (
        ev.join(lc, "user_id")
        .filter(F.col("created_at") <= plus_days("first_purchase_time", days))
        .select("event_id", "user_id", "session_id", "sequence_number", "event_type", "created_at",
                "first_purchase_time")
    )


def survival_labels(lifecycle: DataFrame, as_of: Column, idle_days: int = CHURN_IDLE_DAYS) -> DataFrame:
    """Right-censored outcome per buyer.

    Churned when the last purchase is at least ``idle_days`` calendar days
    before the as-of date; tenure runs to the last purchase when churned and
    to the as-of date otherwise.
    """
    idle = calendar_days("last_purchase_time", as_of)
    churned = idle >= idle_days
    return lifecycle.select(
        "user_id",
        F.when(churned, calendar_days("first_purchase_time", "last_purchase_time"))
        .otherwise(calendar_days("first_purchase_time", as_of))
        .cast("int")
        .alias("tenure_days"),
        churned.cast("int").alias("is_churned"),
    )


def eligible_cohort(lifecycle: DataFrame, as_of: Column, follow_up_days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Buyers whose first valid purchase is at least ``follow_up_days`` before the as-of date."""
    return lifecycle.filter(calendar_days("first_purchase_time", as_of) >= follow_up_days)
