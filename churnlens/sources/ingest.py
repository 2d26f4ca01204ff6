"""Ingest of raw feeds into clean tables, with quarantine tables for bad rows.

Exact repeats are merged with a full-row ``distinct`` (a partial aggregate on
the map side, so a hot group of copies is reduced before the shuffle).  A
quarantine of rows that the clean table has too is read from there; one of other
rows is filtered from the raw feed first.  So each row is de-duplicated once, and
nothing is stored on the way.  Both targets are replaced on every run, so running
twice on the same input gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order-item statuses the warehouse knows, compared exactly as stored.
KNOWN_STATUSES = ("Complete", "Shipped", "Processing", "Cancelled", "Returned")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def ingest(raw: DataFrame, keep: Column, quarantine: Column, clean_path: str, quarantine_path: str,
           quarantine_from_clean: bool) -> DataFrame:
    spark = raw.sparkSession
    _write(raw.filter(keep).distinct(), clean_path)
    clean = spark.read.schema(raw.schema).parquet(clean_path)
    _write(clean.filter(quarantine) if quarantine_from_clean else raw.filter(quarantine).distinct(), quarantine_path)
    return clean


def order_item_ingest(items: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Every distinct item is kept; items with a null or unknown status are also copied aside."""
    unknown = F.col("status").isNull() | ~F.col("status").isin(*KNOWN_STATUSES)
    return ingest(items, F.lit(True), unknown, clean_path, quarantine_path, quarantine_from_clean=True)


def event_ingest(events: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Distinct clicks with a time go to the clean table; clicks without one to quarantine."""
    timed = F.col("created_at").isNotNull()
    return ingest(events, timed, ~timed, clean_path, quarantine_path, quarantine_from_clean=False)
