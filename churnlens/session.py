"""Where jobs keep the files they write.

Jobs that write tables, CSV hand-overs or checkpoints put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  It must be visible to the
driver and every executor (HDFS, S3, a shared mount), which is also what Spark's
reliable checkpoints need.  A machine-local temporary folder is never chosen
here: when the setting is missing the job stops with a clear message.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedFolderMissing(RuntimeError):
    """Raised when the session names no shared folder for job output."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise SharedFolderMissing(
            "set spark.checkpoint.dir to a folder shared by the driver and executors"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A stable location for a named output (replaced on each run)."""
    return "/".join([shared_dir(spark), "churnlens", *parts])


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh location for one run's scratch output."""
    return output_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
