"""The click at which to offer a hurried visitor help, found in the live clickstream.

A session's clicks are gathered in the stream's state store, and each micro-batch looks
again at the sessions it touched: a late click may fall anywhere in a session, so it can
move a prompt or take it back.  Each look is appended to a table with the number of its
micro-batch, and the last look at a session counts.  A micro-batch that runs again after a
restart adds the same rows once more, which changes nothing.

A session's clicks are taken to fit into the memory of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.columns import whole_seconds
from churnlens.operators.clickstream import CART_EVENT, PRODUCT_EVENT
from churnlens.sources.schemas import SITE_EVENTS
from churnlens.streaming.state import large_state

LEAST_DENSITY = 2.0
MOST_SECONDS = 60.0
PROMPT = "struct<event_id: bigint, created_at: timestamp_ntz, context_switch_density: double, cart_add_velocity: double>"
LOOKS = f"user_id bigint, session_id string, prompt {PROMPT}, batch bigint"


def session_clicks(events: DataFrame) -> DataFrame:
    """The distinct clicks of each signed-in session, in an array that sorts in their order."""
    click = F.struct("sequence_number", "created_at", "event_type", "event_id")
    known = events.where("user_id IS NOT NULL AND created_at IS NOT NULL")
    return known.groupBy("user_id", "session_id").agg(F.collect_set(click).alias("clicks"))


def first_prompt(clicks: Column, density: float = LEAST_DENSITY, seconds: float = MOST_SECONDS) -> Column:
    """The first click at which a session is dense and its product-to-cart steps are quick.

    After each click, density is the clicks so far per minute plus one, and velocity the
    mean whole seconds of the product clicks directly followed by a cart click so far.
    Null where no click has a density of ``density`` or more and a velocity from 0 to
    ``seconds``.
    """
    start = F.struct(
        F.lit(0).cast("bigint").alias("n"), *[F.lit(None).cast("timestamp_ntz").alias(c) for c in ("first", "last", "at")],
        F.lit(None).cast("string").alias("kind"), F.lit(0).cast("bigint").alias("steps"), F.lit(0).cast("bigint").alias("spent"),
    )

    def follow(seen: Column, click: Column) -> Column:
        step = F.coalesce((seen["kind"] == PRODUCT_EVENT) & (click["event_type"] == CART_EVENT), F.lit(False))
        return F.struct(
            (seen["n"] + 1).alias("n"),
            F.least(F.coalesce(seen["first"], click["created_at"]), click["created_at"]).alias("first"),
            F.greatest(F.coalesce(seen["last"], click["created_at"]), click["created_at"]).alias("last"),
            click["created_at"].alias("at"), click["event_type"].alias("kind"),
            (seen["steps"] + step.cast("bigint")).alias("steps"),
            (seen["spent"] + F.when(step, whole_seconds(seen["at"], click["created_at"])).otherwise(0)).alias("spent"),
        )

    def look(state: Column, click: Column) -> Column:
        seen = follow(state["seen"], click)
        return F.struct(seen.alias("seen"), F.coalesce(state["prompt"], measured(state["seen"], click)).alias("prompt"))

    def measured(before: Column, click: Column) -> Column:
        seen = follow(before, click)
        minutes = whole_seconds(seen["first"], seen["last"]).cast("double") / 60.0
        rate, velocity = seen["n"] / (minutes + 1.0), F.try_divide(seen["spent"], seen["steps"])
        found = F.struct(click["event_id"].alias("event_id"), click["created_at"].alias("created_at"),
                         rate.alias("context_switch_density"), velocity.alias("cart_add_velocity"))
        return F.when((rate >= density) & velocity.between(0.0, seconds), found)

    state = F.struct(start.alias("seen"), F.lit(None).cast(PROMPT).alias("prompt"))
    return F.reduce(F.sort_array(clicks), state, look, lambda s: s["prompt"])


def start_help_prompts(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None,
                       density: float = LEAST_DENSITY, seconds: float = MOST_SECONDS) -> StreamingQuery:
    """Stream parquet click files under ``source`` into looks at sessions under ``table``."""
    reader = spark.readStream.schema(SITE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def on_batch(touched: DataFrame, batch: int) -> None:
        looks = touched.select("user_id", "session_id", first_prompt(F.col("clicks"), density, seconds).alias("prompt"),
                               F.lit(batch).cast("bigint").alias("batch"))
        looks.write.mode("append").parquet(table)

    with large_state(spark):
        return (session_clicks(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(on_batch)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_prompts(spark: SparkSession, table: str) -> DataFrame:
    """One row for each session with a prompt, by the last look at it."""
    last = spark.read.schema(LOOKS).parquet(table).groupBy("user_id", "session_id").agg(F.max_by("prompt", "batch").alias("prompt"))
    return last.where("prompt IS NOT NULL").select("user_id", "session_id", "prompt.*")


HELP_PROMPTS_SQL = """
WITH clicks AS (
  SELECT DISTINCT event_id, user_id, session_id, sequence_number, event_type, created_at FROM site_events
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
steps AS (
  SELECT *, row_number() OVER w AS n,
         CASE WHEN event_type = 'cart' AND lag(event_type) OVER w = 'product'
              THEN date_sub('second', lag(created_at) OVER w, created_at) END AS seconds
  FROM clicks
  WINDOW w AS (PARTITION BY user_id, session_id ORDER BY sequence_number, created_at, event_type, event_id)),
measured AS (
  SELECT *, n / (date_sub('second', min(created_at) OVER s, max(created_at) OVER s) / 60.0::DOUBLE + 1) AS context_switch_density,
         avg(seconds) OVER s AS cart_add_velocity
  FROM steps WINDOW s AS (PARTITION BY user_id, session_id ORDER BY n ROWS UNBOUNDED PRECEDING))
SELECT user_id, session_id, event_id, created_at, context_switch_density, cart_add_velocity FROM measured
WHERE context_switch_density >= 2 AND cart_add_velocity BETWEEN 0 AND 60
QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY n) = 1
"""
