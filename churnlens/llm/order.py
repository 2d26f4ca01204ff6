"""Places of rows in an order over the whole table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir


def numbered(rows: DataFrame, *order: Column | str, name: str = "number") -> DataFrame:
    """``rows`` with ``name``, their place from 0 on when sorted by ``order``.

    Spark sorts the table over many partitions; a row's number is its place in its
    partition plus the sizes of the partitions before, one number each.  The sorted rows
    are checkpointed, so that both come from the same partitions.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.orderBy(*order).withColumns({"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()})
    placed = placed.checkpoint()
    sizes = sorted(tuple(r) for r in placed.groupBy("__part").count().collect())
    before = [(part, start) for (part, _), start in zip(sizes, accumulate((n for _, n in sizes), initial=0))]
    parts = rows.sparkSession.createDataFrame(before, "__part int, __before long")
    here = F.col("__at") - F.shiftleft(F.col("__part").cast("long"), 33)
    return placed.join(F.broadcast(parts), "__part").withColumn(name, F.col("__before") + here).drop("__part", "__at", "__before")
