"""Exact order statistics without sending a column to the driver.

Values are counted, the distinct ones sorted over many partitions, and the partitions'
sums (one number each) say where a wanted rank lies.  Only that partition's running
total is worked out.  Ties of any size are one row, and every table size goes the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir

SKETCH_ACCURACY = 10_000


def kth_smallest(df: DataFrame, column: str, ranks: Sequence[int]) -> dict[int, float]:
    """Values at 1-based ``ranks`` among the non-null values of ``column``."""
    ensure_checkpoint_dir(df.sparkSession)
    counted = df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL").groupBy("v").count()
    # Checkpointed, so that sums and running totals see the same partitions.
    counted = counted.orderBy("v").withColumn("part", F.spark_partition_id()).checkpoint()
    before, parts = 0, []
    for part, n in sorted(tuple(r) for r in counted.groupBy("part").agg(F.sum("count")).collect()):
        parts.append((part, before, before + n))
        before += n
    running = F.sum("count").over(Window.partitionBy("part").orderBy("v"))
    out = {}
    for rank in sorted({int(r) for r in ranks}):
        if not 1 <= rank <= before:
            raise ValueError(f"rank {rank} outside 1..{before}")
        part, start = next((p, a) for p, a, b in parts if rank <= b)
        reached = counted.where(F.col("part") == part).withColumn("seen", running + start).where(F.col("seen") >= rank)
        out[rank] = reached.agg(F.min("v")).first()[0]
    return out


def exact_median(df: DataFrame, column: str) -> float | None:
    """Median of the non-null values: the middle one, or the mean of the two middle ones."""
    n = df.filter(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    lo_rank, hi_rank = (n + 1) // 2, n // 2 + 1
    vals = kth_smallest(df, column, [lo_rank, hi_rank])
    return (vals[lo_rank] + vals[hi_rank]) / 2.0


def approx_median(df: DataFrame, column: str, accuracy: int = SKETCH_ACCURACY) -> float | None:
    """Median from a quantile sketch, within 1/accuracy of rank."""
    return df.agg(F.percentile_approx(F.col(column).cast("double"), 0.5, accuracy)).first()[0]
