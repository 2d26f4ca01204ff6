"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links``; ``root`` is its component's least node.

    ``links`` has two long columns, ``node`` and ``other``.  Each turn hangs every node
    below the least node it can see: first the larger neighbours of each node, then the
    smaller ones.  The number of turns grows with the logarithm of the longest path, and
    each node's neighbours are summed up before they are shuffled, so a node with very
    many of them is no burden.  Each turn is checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    links = links.where("node <> other").select(*ends).distinct().checkpoint()
    mark = _mark(links)
    while mark[0]:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("other").alias("low"))
        moved = larger.join(least, "node").where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        links = moved.unionByName(least.withColumnRenamed("low", "other")).distinct().checkpoint()
        before, mark = mark, _mark(links)
        if mark == before:
            break
    rooted = links.select("node", F.col("other").alias("root"))
    return rooted.unionByName(links.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
