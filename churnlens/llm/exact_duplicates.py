"""Documents with equal texts, however many copies a text has.

Texts are equal when they are the same after each stretch of white space became one
space, and are compared by the SHA-256 of that.  A text that a third of all documents
share would send all its copies to one task, so groups are found in two ways that give the
same result:

1. A Misra-Gries summary of all digests, made of a bounded number of counters per task,
   names every digest that more than ``share`` of the rows have, and maybe some others.
   Their copies are counted exactly, with sums per task, and the few winners are broadcast:
   each row of these groups learns its group without moving.
2. All other groups are small, and meet in an ordinary shuffle by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir

#: Part of all rows beyond which a text is sure to count as frequent.  Its inverse bounds
#: the number of counters and of winners.
SHARE = 0.001


def text_digest() -> Column:
    """SHA-256 (lower-case hex) of ``text`` with single spaces; null counts as empty."""
    spaced = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(spaced.cast("binary"), 256)


def _groups(rows: DataFrame) -> DataFrame:
    """The first row and the size of each group; sums up in each task before rows move."""
    return rows.groupBy("text_sha256").agg(F.min("place").alias("first"), F.count("*").alias("group_size"))


def duplicate_groups(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """One row for each document: all columns but ``text``, and the group of equal texts it is in.

    ``keep_id`` is the ``doc_id`` of the group's row that stays, the smallest; a null
    ``doc_id`` stays only where the group has no other.  Of rows that also share this
    ``doc_id``, such as a repeated row, one stays.  ``kept`` tells that row, ``group_size``
    counts the group's rows, and ``text_sha256`` is the same for equal texts.  Columns of
    ``docs`` with these names are replaced.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", *added)]
    place = F.struct(F.col("doc_id").isNull().alias("lost"), "doc_id", F.monotonically_increasing_id().alias("row"))
    # Checkpointed, so that a row keeps its number.
    marked = docs.select(F.struct(*rest).alias("own"), text_digest().alias("text_sha256"), place.alias("place")).checkpoint()
    frequent = marked.stat.freqItems(["text_sha256"], share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = F.broadcast(_groups(marked.join(F.broadcast(frequent), "text_sha256")).checkpoint())
    rare = marked.join(winners, "text_sha256", "left_anti")
    found = marked.join(winners, "text_sha256").unionByName(rare.join(_groups(rare), "text_sha256"))
    return found.select(
        "own.*", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("place") == F.col("first")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """``docs`` with the row of the smallest ``doc_id`` left of each group of equal texts.

    Copies of frequent texts go where they are; of the others, each task already leaves
    one row per text before texts move.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = F.struct(F.col("doc_id").isNull().alias("lost"), "doc_id")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"), text_digest().alias("text_sha256"), order.alias("place"))
    frequent = keyed.stat.freqItems(["text_sha256"], share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = F.broadcast(_groups(keyed.join(F.broadcast(frequent), "text_sha256")).checkpoint())
    left = keyed.join(winners, "text_sha256", "left").where("first IS NULL OR place = first")
    return left.groupBy("text_sha256").agg(F.min_by("own", "place").alias("own")).select("own.*")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts that each document of ``documents`` is in, and which of them stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return duplicate_groups(docs)
