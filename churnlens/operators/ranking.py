"""Global ordering positions computed without a single-task window.

``Window.orderBy(...)`` with no partition moves every row to one task.  Here
the frame is range-partitioned and sorted by Spark (``orderBy``), each row
keeps its partition index and position inside the partition, and the sizes of
the earlier partitions — one number per partition — shift those positions to
global ones.  The sorted frame is checkpointed to the shared folder first so
the counts and the positions come from the same partitioning, also after an
executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir


def ordered_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus a 1-based ``name`` giving each row's place in ``order``.

    ``order`` should end in a unique key so positions are reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid"))
    tagged = tagged.checkpoint(eager=True)
    counts = sorted((r["__pid"], r["n"]) for r in tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, run = [], 0
    for pid, n in counts:
        offsets.append((pid, run))
        run += n
    off = spark.createDataFrame(offsets or [(0, 0)], "__pid int, __off long")
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (tagged.join(F.broadcast(off), "__pid")
            .withColumn(name, (F.col("__off") + local + 1).cast("int"))
            .drop("__pid", "__mid", "__off"))
