"""Row counts of the source tables, before and after merging exact repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.schemas import COPY_KEYS, SOURCE_SCHEMAS
from churnlens.sources.tables import read_parquet, table_path

USER_COLUMN = {"shoppers": "id", "order_items": "user_id", "site_events": "user_id"}


def table_counts(df: DataFrame, name: str, copy_key: str | None, user_col: str, exact_rows: bool) -> tuple:
    """(name, rows, distinct rows, rows with a null user id) in one or two aggregates.

    When the table has a copy key (rows equal in it are exact copies, and it
    is never null) the distinct row count is the distinct key count, which
    shuffles one column instead of every column.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col(user_col).isNull()).alias("nulls")]
    if copy_key and not exact_rows:
        aggs.append(F.count_distinct(copy_key).alias("distinct"))
        r = df.agg(*aggs).first()
        return name, r["rows"], r["distinct"], r["nulls"]
    r = df.agg(*aggs).first()
    return name, r["rows"], df.distinct().count(), r["nulls"]


def source_scan(spark: SparkSession, tables_dir: str, exact_rows: bool = False) -> DataFrame:
    """One row per source table: rows, distinct_rows and null_user_rows."""
    out = []
    for name, schema in SOURCE_SCHEMAS.items():
        df = read_parquet(spark, table_path(tables_dir, name), schema)
        out.append(table_counts(df, name, COPY_KEYS.get(name), USER_COLUMN[name], exact_rows))
    return spark.createDataFrame(out, "table_name string, rows bigint, distinct_rows bigint, null_user_rows bigint")
