"""The feature mart maintained from the order-item and click feeds read as streams.

Both feeds are read as file streams with declared schemas and unioned into
one stream (each row tagged with its feed), so one ``foreachBatch`` sink sees
every micro-batch of both.  Each micro-batch is merged by the incremental
refresh as state version ``batch_id + 1``; a batch replayed after a restart
finds its version either committed (skipped) or partial (rewritten).  Nothing
is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.plans.incremental import apply_new_rows, current_mart
from churnlens.sources.schemas import ORDER_ITEMS, SITE_EVENTS
from churnlens.streaming.state import VersionedState

_ITEM = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in ORDER_ITEMS.fields) + ">"
_EVENT = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in SITE_EVENTS.fields) + ">"


def _tagged(df: DataFrame, feed: str) -> DataFrame:
    row = F.struct(*df.columns)
    return df.select(
        F.lit(feed).alias("feed"),
        (row if feed == "items" else F.lit(None)).cast(_ITEM).alias("item"),
        (row if feed == "events" else F.lit(None)).cast(_EVENT).alias("event"))


def start_mart_stream(spark: SparkSession, shoppers: DataFrame, items_source: str, events_source: str,
                      state_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that keeps the mart under ``state_dir`` current."""
    def read(schema, path):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(path)

    feed = _tagged(read(ORDER_ITEMS, items_source), "items").unionByName(
        _tagged(read(SITE_EVENTS, events_source), "events"))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        last = VersionedState(spark, state_dir).latest()
        if last is not None and last.version >= version:
            return
        items = df.filter(F.col("feed") == "items").select("item.*")
        events = df.filter(F.col("feed") == "events").select("event.*")
        apply_new_rows(spark, state_dir, shoppers, items, events, version, {"batch_id": batch_id})

    return (feed.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def streamed_mart(spark: SparkSession, state_dir: str) -> DataFrame:
    return current_mart(spark, state_dir)
