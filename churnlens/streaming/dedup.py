"""Streaming de-duplication of the clickstream into a clean table.

Each click id is written once, whenever its repeat arrives: the stream keeps
the ids it has seen in its state store (no watermark, since repeats may be
arbitrarily late), and the file sink with a checkpoint writes every
micro-batch exactly once, also across restarts.  The ids are kept in RocksDB, on disk,
since their number only grows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnlens.sources.schemas import SITE_EVENTS
from churnlens.streaming.state import large_state


def start_event_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the de-duplicating stream from parquet files under ``source`` to ``sink``."""
    reader = spark.readStream.schema(SITE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    clicks = reader.parquet(source)
    writer = (clicks.dropDuplicates(["event_id"]).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with large_state(spark):
        return writer.start()
