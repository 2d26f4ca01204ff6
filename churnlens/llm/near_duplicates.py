"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into blocks.  Two that differ in ``max_bits`` bits at most agree on
all but ``max_bits`` blocks, so they share one of the keys made of the other blocks:
joining on these keys and counting the differing bits finds every close pair.  Equal
fingerprints count once, which keeps a group of copies of any size down to one row.

A key that very many fingerprints share would give a pair for each two of them.  There,
each fingerprint also names all fingerprints half of ``max_bits`` away from it: any two
that name the same one are close, and close ones always do, so linking each to the least
of those that named it loses no link.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.components import components
from churnlens.llm.simhash import simhash
from churnlens.llm.words import text_key
from churnlens.session import ensure_checkpoint_dir

BLOCKS = 5
#: A key shared by more fingerprints than this is resolved by neighbours, not pairs.
CROWD = 256


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_links(prints: DataFrame, max_bits: int = 2, blocks: int = BLOCKS, crowd: int = CROWD) -> DataFrame:
    """Links ``(node, other)`` that connect all of the distinct ``print`` values
    within ``max_bits`` (an even number) of each other, directly or step by step."""
    if max_bits % 2 or max_bits >= blocks:
        raise ValueError("max_bits must be even and less than the number of blocks")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [
        _signed(sum((1 << edges[i + 1]) - (1 << edges[i]) for i in pick))
        for pick in combinations(range(blocks), blocks - max_bits)
    ]
    keys = F.array(*[F.struct(F.lit(i).alias("pick"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    keyed = prints.select("print", F.explode(keys).alias("key")).select("print", "key.pick", "key.bits")
    sizes = keyed.groupBy("pick", "bits").agg(F.count("*").alias("n")).where("n > 1")
    keyed = keyed.join(sizes, ["pick", "bits"])
    few = keyed.where(F.col("n") <= crowd)
    pairs = (
        few.select("pick", "bits", F.col("print").alias("node"))
        .join(few.select("pick", "bits", F.col("print").alias("other")), ["pick", "bits"])
        .where("node > other")
        .where(F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_bits)
        .select("node", "other")
    )
    near = [_signed(sum(1 << i for i in pick)) for r in range(max_bits // 2 + 1) for pick in combinations(range(64), r)]
    named = keyed.where(F.col("n") > crowd).select("print").distinct().select(
        "print", F.explode(F.transform(F.array(*map(F.lit, near)), lambda m: m.bitwiseXOR(F.col("print")))).alias("near")
    )
    least = named.groupBy("near").agg(F.min("print").alias("other"), F.count("*").alias("n")).where("n > 1")
    hung = named.join(least, "near").where("print <> other").select(F.col("print").alias("node"), "other")
    return pairs.unionByName(hung).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, tie, print, root, component_id)``, one row for each document.

    ``print`` is the text's SimHash.  ``root`` is the least fingerprint reachable over
    fingerprints that differ in ``max_bits`` bits or fewer, and tells groups apart;
    ``component_id`` is the group's smallest ``doc_id``, which other groups may have too.
    Null and empty texts have the fingerprint zero and link like any other; a null
    ``doc_id`` is never the smallest unless the group has no other.  ``tie`` is a hash of
    the text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", F.xxhash64("text").alias("tie"), simhash("text", shingle).alias("print")).checkpoint()
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("low")).checkpoint()
    found = components(close_links(prints, max_bits)).join(prints.withColumnRenamed("print", "node"), "node")
    groups = found.groupBy("root").agg(F.min("low").alias("group_low"))
    linked = found.join(groups, "root").select(F.col("node").alias("print"), "root", "group_low")
    named = prints.join(linked, "print", "left").select(
        "print", F.coalesce("root", "print").alias("root"), F.coalesce("group_low", "low").alias("component_id")
    )
    # Read anew on both sides, so that Spark can split a fingerprint with very many copies.
    return marked.join(named.checkpoint(), "print")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: the one with the
    smallest ``doc_id``, and of several such rows the one whose text hashes lowest."""
    first = near_duplicate_groups(docs, shingle, max_bits)
    first = first.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("lost"), "doc_id", "tie")).alias("first"))
    first = first.select(F.coalesce(F.col("first.doc_id").cast("string"), F.lit("")).alias("__id"), F.col("first.tie").alias("__tie"))
    # Repeated rows meet in one task here, so all but one can go without moving texts again.
    kept = docs.withColumns(text_key()).join(first, ["__id", "__tie"]).dropDuplicates(["__id", "__tie"])
    return kept.select(*[f"`{c}`" for c in docs.columns])


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document of its near-duplicate group."""
    found = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
