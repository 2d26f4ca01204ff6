"""Shards of nearly equal bytes, cut out of one sorted order.

Documents are ordered by a key in which copies of a text stand together.  The keys at
which to cut are found by a histogram sort: count exactly how many bytes lie below some
candidate keys, keep for each cut the two candidates around it, and put new candidates
between them, until a cut is close enough.  Only then do documents move, once.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.order import numbered
from churnlens.session import ensure_checkpoint_dir

LOW, HIGH = -(1 << 63), (1 << 63) - 1
#: Low bits of a key tell copies of a text apart.
COPY_BITS = 24
PROBES = 8


def _interval(key: Column, bounds: list[int], first: int = 0) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``, by halving."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(key < F.lit(bounds[middle]), _interval(key, bounds[:middle], first)).otherwise(
        _interval(key, bounds[middle + 1 :], first + middle + 1)
    )


def splitters(sized: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """Keys that cut the rows of ``sized`` (``key``, ``size``) into ``shards`` of equal size.

    Each cut is off by ``tolerance`` of a shard at most, or else by part of one row.
    """
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    targets = [total * i // shards for i in range(1, shards)]
    known = {LOW: (0, 0), HIGH: (total, rows)}
    while True:
        keys = sorted(known)
        sums = [known[k][0] for k in keys]
        probes: set[int] = set()
        cuts = []
        for target in targets:
            at = min(bisect_right(sums, target), len(keys) - 1)
            low, high = keys[at - 1], keys[at]
            near = min(low, high, key=lambda k: abs(known[k][0] - target))
            cuts.append(near)
            close = abs(known[near][0] - target) <= tolerance * total / shards
            if not close and known[high][1] - known[low][1] > 1:
                probes.update(low + (high - low) * i // (PROBES + 1) for i in range(1, PROBES + 1))
        probes -= known.keys()
        if not probes:
            return sorted(cuts)
        bounds = sorted(probes)
        counted = {r["at"]: (r["size"], r["n"]) for r in sized.groupBy(_interval(F.col("key"), bounds).alias("at")).agg(
            F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
        below = (0, 0)
        for at, bound in enumerate(bounds):
            more = counted.get(at, (0, 0))
            below = (below[0] + more[0], below[1] + more[1])
            known[bound] = below


def sort_key() -> Column:
    """A key by which copies of a text stand together, in an order of their own."""
    return F.xxhash64("text").bitwiseAND(F.lit(-1 << COPY_BITS)).bitwiseOR(
        F.xxhash64("doc_id").bitwiseAND(F.lit((1 << COPY_BITS) - 1)))


def text_size() -> Column:
    """UTF-8 bytes of a text and one for its end; null has none."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with ``size`` and ``shard`` (from 0), one exchange away from where they were.

    Shards have nearly the same number of bytes.  Copies of a text come into one shard, or
    into neighbours if a cut falls among them.  Rows alike in id and text share a key and
    are not parted.  Columns of ``docs`` with these two names are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(sort_key().alias("key"), text_size().alias("size")).checkpoint()
    cuts = splitters(sized, shards)
    keyed = docs.withColumns({"size": text_size(), "__key": sort_key()})
    return keyed.withColumn("shard", _interval(F.col("__key"), cuts)).repartition("shard", "__key").drop("__key")


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 16) -> DataFrame:
    """The shard of each document of ``documents`` and its place there."""
    ensure_checkpoint_dir(spark)
    sized = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        sort_key().alias("key"),
    ).checkpoint()
    placed = numbered(sized.withColumn("shard", _interval(F.col("key"), splitters(sized, shards))), "key", "doc_id")
    first = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("number").alias("first")).collect()}
    begin = F.element_at(F.lit([first.get(i, 0) for i in range(shards)]), F.col("shard") + 1)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("number") - begin).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
