"""Versioned state folders for jobs that merge new rows into existing tables.

A job run (or a micro-batch) with version n writes its new source rows as an
append-only slice ``<name>/v=n`` and its merged tables as ``<name>/v=n``, and
only then a one-row commit record ``commits/v=n``.  Readers use committed
versions only, so a run stopped part way leaves nothing visible; rerunning the
same version overwrites its own partial output.  Without a table format that
offers MERGE, this is the smallest layout that makes reruns and restarts safe.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state in RocksDB, on disk, unless the session names a store.

    A stream takes over the session's settings when it starts, so they are put back at once.
    """
    chosen = spark.conf.get(_PROVIDER, None)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if chosen not in (None, default):
        yield
        return
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(_PROVIDER)


@dataclass(frozen=True)
class Commit:
    version: int
    meta: dict


class VersionedState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version:08d}"

    def commits(self) -> list[Commit]:
        try:
            rows = self.spark.read.schema("version long, meta string").json(f"{self.root}/commits").collect()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        out = {int(r["version"]): json.loads(r["meta"]) for r in rows if r["version"] is not None}
        return [Commit(v, out[v]) for v in sorted(out)]

    def latest(self) -> Commit | None:
        c = self.commits()
        return c[-1] if c else None

    def write(self, name: str, version: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name, version))

    def read(self, name: str, version: int, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name, version))

    def read_slices(self, name: str, versions: list[int], schema: T.StructType) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path(name, v) for v in versions])

    def commit(self, version: int, meta: dict) -> None:
        row = [(version, json.dumps(meta, sort_keys=True, default=str))]
        self.spark.createDataFrame(row, "version long, meta string").coalesce(1).write.mode("overwrite").json(
            self.path("commits", version))
