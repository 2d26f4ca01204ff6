"""Per-session click metrics of the live clickstream, kept current by micro-batch.

Late clicks can land in the middle of a session and change which click
follows which, so a touched session is recomputed from all of its stored
clicks (repeats merged by click id) and merged into the metrics table by
(user_id, session_id).  Each micro-batch is one committed state version; a
replayed batch id rewrites its own version, so restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.columns import ratio, whole_seconds
from churnlens.operators import clickstream, lifecycle
from churnlens.sources.schemas import SITE_EVENTS
from churnlens.streaming.state import VersionedState

CLICKS = T.StructType([f for f in SITE_EVENTS.fields
                       if f.name in ("event_id", "user_id", "session_id", "sequence_number", "event_type",
                                     "created_at")])
METRICS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("context_switch_density", T.DoubleType()),
    T.StructField("cart_add_velocity", T.DoubleType()),
])


def signed_in_clicks(events: DataFrame) -> DataFrame:
    """Distinct clicks that have both a user and a time."""
    return lifecycle.distinct_clicks(
        events.select(*[f.name for f in CLICKS.fields])
        .filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()))


def session_table(clicks: DataFrame) -> DataFrame:
    """Start, end, clicks, density and product-to-cart seconds per (user, session)."""
    tr = clickstream.event_transitions(clicks)
    step = (F.col("event_type") == clickstream.PRODUCT_EVENT) & (F.col("next_event_type") == clickstream.CART_EVENT)
    agg = tr.groupBy("user_id", "session_id").agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.avg(F.when(step, F.col("seconds_to_next"))).alias("cart_add_velocity"))
    minutes = whole_seconds("session_start", "session_end").cast("double") / 60.0
    return agg.select("user_id", "session_id", "session_start", "session_end", "clicks",
                      ratio(F.col("clicks"), minutes + 1.0).alias("context_switch_density"), "cart_add_velocity")


def merge_click_batch(spark: SparkSession, state_dir: str, batch: DataFrame, version: int) -> None:
    st = VersionedState(spark, state_dir)
    commits = [c for c in st.commits() if c.version < version]
    prev = commits[-1] if commits else None
    st.write("clicks", version, batch.select(*[f.name for f in CLICKS.fields])
             .filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).distinct())
    versions = [c.version for c in commits] + [version]
    touched = st.read("clicks", version, CLICKS).select("session_id").distinct()
    clicks = st.read_slices("clicks", versions, CLICKS).join(touched, "session_id", "left_semi")
    fresh = session_table(signed_in_clicks(clicks))
    if prev is not None:
        fresh = st.read("sessions", prev.version, METRICS).join(touched, "session_id", "left_anti").unionByName(fresh)
    st.write("sessions", version, fresh)
    st.commit(version, {"slices": versions})


def start_session_metrics(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream parquet click files under ``source`` into the session metrics state."""
    reader = spark.readStream.schema(SITE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        st = VersionedState(spark, state_dir)
        last = st.latest()
        if last is not None and last.version >= batch_id + 1:
            return
        merge_click_batch(spark, state_dir, df, batch_id + 1)

    return (reader.parquet(source).writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    st = VersionedState(spark, state_dir)
    last = st.latest()
    return spark.createDataFrame([], METRICS) if last is None else st.read("sessions", last.version, METRICS)


STREAMING_SESSION_METRICS_SQL = """
WITH clicks AS (
  SELECT DISTINCT event_id, user_id, session_id, sequence_number, event_type, created_at FROM site_events
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
tr AS (
  SELECT *, lead(event_type) OVER w AS next_event_type,
         date_sub('second', created_at, lead(created_at) OVER w) AS seconds_to_next
  FROM clicks WINDOW w AS (PARTITION BY session_id ORDER BY sequence_number, created_at, event_type, event_id))
SELECT user_id, session_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS clicks,
       CAST(count(*) AS DOUBLE) / (CAST(date_sub('second', min(created_at), max(created_at)) AS DOUBLE) / 60.0 + 1.0)
         AS context_switch_density,
       avg(CASE WHEN event_type = 'product' AND next_event_type = 'cart' THEN seconds_to_next END) AS cart_add_velocity
FROM tr GROUP BY user_id, session_id
"""
STREAMING_EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM site_events"
