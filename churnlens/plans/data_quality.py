"""Source scan and ingest jobs for the raw order-item and click feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.session import output_dir
from churnlens.sources import ingest, scan
from churnlens.sources.tables import read_order_items, read_site_events


def source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and null-user rows of each source table."""
    return scan.source_scan(spark, tables_dir)


def order_item_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean order items (distinct rows) and a quarantine of null or unknown statuses."""
    return ingest.order_item_ingest(
        read_order_items(spark, tables_dir),
        output_dir(spark, "tables", "order_items_clean"),
        output_dir(spark, "tables", "order_items_quarantine"),
    )


def event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean clicks (distinct rows with a time) and a quarantine of clicks without one."""
    return ingest.event_ingest(
        read_site_events(spark, tables_dir),
        output_dir(spark, "tables", "site_events_clean"),
        output_dir(spark, "tables", "site_events_quarantine"),
    )


SOURCE_SCAN_SQL = """
SELECT 'shoppers' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) AS distinct_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_user_rows FROM shoppers
UNION ALL
SELECT 'order_items', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
       count(*) FILTER (WHERE user_id IS NULL) FROM order_items
UNION ALL
SELECT 'site_events', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM site_events)),
       count(*) FILTER (WHERE user_id IS NULL) FROM site_events
"""
ORDER_ITEM_INGEST_SQL = "SELECT DISTINCT * FROM order_items"
EVENT_INGEST_SQL = "SELECT DISTINCT * FROM site_events WHERE created_at IS NOT NULL"
