"""Checked reads of parquet tables against declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlens.sources.schemas import MART, ORDER_ITEMS, SHOPPERS, SITE_EVENTS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


class InputMissing(FileNotFoundError):
    """An input table or file does not exist."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, label: str) -> None:
    """Fail unless every declared column is stored under its name with its type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{label}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table with a declared schema.

    The stored schema is taken from the file footers first, so a missing
    column or a different type is an error rather than a silent null or cast.
    Only the declared columns are read; later projections prune further.
    """
    try:
        found = spark.read.parquet(path).schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise InputMissing(f"input table not found: {path}") from exc
        raise
    check_schema(found, schema, path)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The three raw inputs of the feature job."""

    shoppers: DataFrame
    order_items: DataFrame
    site_events: DataFrame


def read_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "shoppers"), SHOPPERS)


def read_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "order_items"), ORDER_ITEMS)


def read_site_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "site_events"), SITE_EVENTS)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature mart stored as parquet (for example ``mart_snapshot``)."""
    return read_parquet(spark, path, MART)


def read_sources(spark: SparkSession, tables_dir: str) -> Sources:
    return Sources(
        read_shoppers(spark, tables_dir),
        read_order_items(spark, tables_dir),
        read_site_events(spark, tables_dir),
    )
