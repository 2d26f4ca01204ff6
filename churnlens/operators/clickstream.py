"""Clickstream features: transitions, session metrics, gaps and per-buyer means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import ratio, round_half_up, whole_hours, whole_seconds
from churnlens.operators.neighbours import with_neighbour

# Velocity counts a click of exactly this type directly followed by the other.
PRODUCT_EVENT = "product"
CART_EVENT = "cart"
NO_VELOCITY = 999.0
# Sequence numbers per window bucket, and the bucket of session start times.
SEQUENCE_BLOCK = 256


def event_transitions(observed: DataFrame) -> DataFrame:
    """Next click type and whole seconds until it, within each session.

    Clicks are ordered by sequence number, then time, type and id.  The
    lookup is bucketed by blocks of sequence numbers, so a session with very
    many clicks is spread over several tasks.
    """
    order = ["sequence_number", "created_at", "event_type", "event_id"]
    bucket = F.floor(F.col("sequence_number") / SEQUENCE_BLOCK)
    d = with_neighbour(
        observed, ["session_id"], order, bucket,
        values=["event_type", "created_at"], names=["next_event_type", "__next_time"],
    )
    return d.select(
        "event_id", "user_id", "session_id", "sequence_number", "event_type", "created_at",
        "next_event_type",
        whole_seconds("created_at", "__next_time").alias("seconds_to_next"),
    )


def session_metrics(transitions: DataFrame) -> DataFrame:
    """Per (buyer, session): start, density and mean product-to-cart seconds.

    Density is clicks / (whole seconds from first to last click / 60 + 1).
    One hash aggregate with map-side partial aggregation.
    """
    step = (F.col("event_type") == PRODUCT_EVENT) & (F.col("next_event_type") == CART_EVENT)
    agg = transitions.groupBy("user_id", "session_id").agg(
        F.min("created_at").alias("session_start_time"),
        F.max("created_at").alias("__end"),
        F.count(F.lit(1)).alias("__clicks"),
        F.avg(F.when(step, F.col("seconds_to_next"))).alias("avg_cart_add_velocity"),
    )
    minutes = whole_seconds("session_start_time", "__end").cast("double") / 60.0
    return agg.select(
        "user_id", "session_id", "session_start_time",
        ratio(F.col("__clicks"), minutes + 1.0).alias("context_switch_density"),
        "avg_cart_add_velocity",
    )


def session_density(transitions_or_observed: DataFrame) -> DataFrame:
    """Per (buyer, session): start time and clicks per minute plus one."""
    d = transitions_or_observed
    agg = d.groupBy("user_id", "session_id").agg(
        F.min("created_at").alias("session_start_time"),
        F.max("created_at").alias("__end"),
        F.count(F.lit(1)).alias("__clicks"),
    )
    minutes = whole_seconds("session_start_time", "__end").cast("double") / 60.0
    return agg.select(
        "user_id", "session_id", "session_start_time",
        ratio(F.col("__clicks"), minutes + 1.0).alias("context_switch_density"),
    )


def session_cart_velocity(transitions: DataFrame) -> DataFrame:
    """Per (buyer, session): mean seconds of product-to-cart steps, null if none."""
    return session_metrics(transitions).select("user_id", "session_id", "avg_cart_add_velocity")


def session_gaps(sessions: DataFrame) -> DataFrame:
    """Whole hours since the buyer's previous session start (null for the first).

    Sessions are ordered by start time, then session id.  The lookup is
    bucketed by the hour of the start time, so a buyer with very many
    sessions is spread over several tasks.
    """
    bucket = F.date_trunc("HOUR", F.col("session_start_time"))
    d = with_neighbour(
        sessions, ["user_id"], ["session_start_time", "session_id"], bucket,
        values=["session_start_time"], names=["__prev_start"], direction="previous",
    )
    return d.select(
        "user_id", "session_id", "session_start_time",
        whole_hours("__prev_start", "session_start_time").alias("hours_since_last_session"),
        "context_switch_density", "avg_cart_add_velocity",
    )


def user_session_features(gaps: DataFrame) -> DataFrame:
    """Per buyer: mean velocity (else 999), mean density, sample sd of gaps (else 0).

    Each value is rounded half away from zero to two decimals.  Means and the
    sample deviation are algebraic aggregates, so a buyer with very many
    sessions is reduced on the map side before the shuffle.
    """
    agg = gaps.groupBy("user_id").agg(
        F.avg("avg_cart_add_velocity").alias("v"),
        F.avg("context_switch_density").alias("d"),
        F.stddev_samp("hours_since_last_session").alias("s"),
    )
    return agg.select(
        "user_id",
        round_half_up(F.coalesce(F.col("v"), F.lit(NO_VELOCITY)), 2).alias("cart_add_velocity_mean"),
        round_half_up("d", 2).alias("context_switch_density_mean"),
        round_half_up(F.coalesce(F.col("s"), F.lit(0.0)), 2).alias("session_interval_volatility_30d"),
    )
