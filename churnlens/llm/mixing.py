"""Mixing sources to target weights.

Each source's documents, one after another, form a stream of words that is cut into blocks
of one length.  The mix is a row of slots, dealt to output shards: each shard draws how many
slots each source gets, and a source's slots go through its blocks in a pseudorandom order,
all of them once before any comes again.  Joining slots and blocks by source and block
number gives what the mix takes.  The order is a function of the source and the block
number, so no list of blocks is ever shuffled or held.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.words import Words, mixed, slices, text_key
from churnlens.session import ensure_checkpoint_dir

BLOCK_WORDS = 512
SHARDS = 64
WEIGHTS = (5, 2, 1)
#: Documents of a source are laid out in groups of about this many.
GROUP_ROWS = 4_000


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where each ``index`` goes in a pseudorandom order of ``count`` places named by ``key``.

    A four-round Feistel network permutes the next power of four; what lands beyond
    ``count`` goes through it again until it lands inside.
    """
    half = np.ceil(np.log2(np.maximum(count, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, going = index.astype(np.uint64), np.arange(len(index))
    while len(going):
        h, m, k = half[going], mask[going], key[going].astype(np.uint64)
        left, right = out[going] >> h, out[going] & m
        for turn in range(4):
            with np.errstate(over="ignore"):
                left, right = right, left ^ (mixed(right + k * np.uint64(8) + np.uint64(turn)) & m)
        out[going] = (left << h) | right
        going = going[out[going] >= count[going].astype(np.uint64)]
    return out.astype(np.int64)


def targets(sizes: list[int], share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> list[float]:
    """Words that each source should give: ``share`` of all, by repeating ``weights``.

    No source gives over ``most`` times what it has; the rest is shared by weight among
    the others.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    out, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        each = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if weight[i] * each >= most * sizes[i]}
        for i in full or open_:
            out[i] = most * sizes[i] if full else weight[i] * each
            left -= out[i]
        open_ -= full or open_
    return out


def _draws(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Slots of each source in each shard: multinomial draws that use up ``slots`` exactly."""
    rng = np.random.default_rng(seed)
    left = np.array(slots, np.int64)
    out = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        room = int(left.sum()) // (shards - shard)
        while room:
            drawn = np.minimum(rng.multinomial(room, left / left.sum()), left)
            out[shard] += drawn
            left -= drawn
            room -= int(drawn.sum())
    return out


def word_count(text: Column | str) -> Column:
    """The number of words, separated by white space, of a text; null has none."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int64), *[Words(part).counts() for part in slices(texts)]]))

    return count(text)


def mix(rows: DataFrame, share: float = 1.5, most: float = 2.0, block: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 42) -> DataFrame:
    """What the mix takes from each row.

    ``rows`` has ``source``, ``size`` (its words), ``row``, a number that is unique and stays
    the same when read again, and ``spot``, a hash by which documents follow each other.  Returns ``row``, ``source_size``, ``target`` and
    ``parts``, an array of ``(shard, turn, start, end)``: the words from ``start`` to before
    ``end``, in the ``turn``-th pass over the source.  A mix names its sources one by one, so
    there is one number for each of them on the driver.  Sources are weighed in the order of
    their names, null last.
    """
    rows = rows.select("row", "spot", "source", "size")
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = targets([sizes[s] for s in names], share, most)
    known = rows.sparkSession.createDataFrame(pa.table({
        "source": pa.array(names, pa.string()),
        "number": pa.array(range(len(names)), pa.int32()),
        "source_size": pa.array([sizes[s] for s in names], pa.int64()),
        "target": pa.array(wanted, pa.float64()),
    }))
    rows = rows.join(F.broadcast(known), rows["source"].eqNullSafe(known["source"])).drop("source")

    groups = rows.count() // GROUP_ROWS + 1
    rows = rows.withColumn("group", F.pmod("spot", F.lit(groups)))
    sums = rows.groupBy("number", "group").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("number", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("number", "group").orderBy("spot", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = rows.withColumn("begin", F.sum("size").over(inside) - F.col("size")).join(sums, ["number", "group"])
    laid = laid.withColumn("begin", F.col("begin") + F.col("before"))
    last = F.floor((F.col("begin") + F.col("size") - 1) / block)
    pieces = laid.where("size > 0").select("number", "row", "begin", "size", F.explode(F.sequence(F.floor(F.col("begin") / block), last)).alias("block"))

    picks = _picks(rows.sparkSession, [sizes[s] for s in names], [round(t) for t in wanted], block, shards, seed)
    start = F.greatest(F.col("block") * block, F.col("begin"))
    end = F.least(F.col("block") * block + F.col("words"), F.col("begin") + F.col("size"))
    part = F.struct("shard", "turn", (start - F.col("begin")).alias("start"), (end - F.col("begin")).alias("end"))
    taken = pieces.join(picks, ["number", "block"]).where(start < end).groupBy("row").agg(F.collect_list(part).alias("parts"))
    kind = taken.schema["parts"].dataType.simpleString()
    return laid.join(taken, "row", "left").select(
        "row", "source_size", "target", F.coalesce("parts", F.array().cast(kind)).alias("parts"))


def _picks(spark: SparkSession, sizes: list[int], wanted: list[int], block: int, shards: int, seed: int) -> DataFrame:
    """One row for each slot of the mix: a source's block, how many of its words, and where they go."""
    blocks = np.array([-(-size // block) for size in sizes], np.int64)
    # Whole passes over a source, and slots of the last, partial one.
    passes = [w // s if s else 0 for w, s in zip(wanted, sizes)]
    slots = [int(p * b) + -(-(w - p * s) // block) for p, b, w, s in zip(passes, blocks, wanted, sizes)]
    drawn = _draws(slots, shards, seed)
    before = np.cumsum(drawn, axis=0) - drawn
    ends = np.cumsum(drawn.ravel())
    cuts = np.array(wanted) - np.array(passes) * np.array(sizes)
    passes_, sizes_ = np.array(passes), np.array(sizes)

    @F.arrow_udf("number int, block long, words long, shard int, turn int")
    def pick(slot: pa.Array) -> pa.Array:
        slot = slot.to_numpy()
        at = np.searchsorted(ends, slot, side="right")
        shard, number = np.divmod(at, len(sizes))
        order = slot - (ends - drawn.ravel())[at] + before[shard, number]
        turn, place = np.divmod(order, np.maximum(blocks[number], 1))
        # A source's last block may be short; it closes each pass.
        full = blocks[number] - 1
        inner = place < full
        chosen = full.copy()
        chosen[inner] = permuted(place[inner], full[inner], (number * 1000 + turn + seed)[inner])
        words = np.where(turn < passes_[number], block, np.minimum(cuts[number] - place * block, block))
        words = np.minimum(words, sizes_[number] - chosen * block)
        return pa.StructArray.from_arrays(
            [pa.array(number, pa.int32()), pa.array(chosen), pa.array(words), pa.array(shard, pa.int32()), pa.array(turn, pa.int32())],
            names=["number", "block", "words", "shard", "turn"])

    # Filters on the result would otherwise run the function again, in workers of its own.
    once = pick.asNondeterministic()
    return spark.range(int(sum(slots))).select(once("id").alias("p")).select("p.*")


def _sized(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of each document with its source, size and a lasting row number."""
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(*columns, F.xxhash64("text", "doc_id").alias("spot"), F.col("source").cast("string"), word_count("text").alias("size"))
    return sized.withColumn("row", F.monotonically_increasing_id()).checkpoint()


def mixed_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document comes once for each pass over its source that takes any of it, with the
    words taken, joined as they were.  Rows that repeat both ``doc_id`` and text count once.
    """
    keyed = docs.withColumns(text_key())
    sized = _sized(keyed, "__id", "__tie").dropDuplicates(["__id", "__tie"]).checkpoint()
    taken = mix(sized, share, most).select("row", F.explode("parts").alias("p"))
    taken = taken.groupBy("row", "p.turn").agg(F.sort_array(F.collect_list(F.struct("p.start", "p.end"))).alias("__parts"))
    taken = taken.join(sized, "row").select("__id", "__tie", F.col("turn").alias("__turn"), "__parts")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
        out = []
        for text, ranges in zip(texts, parts):
            words = Words(pa.array([text.as_py()], pa.string()))
            data, stretches = words.data.tobytes(), []
            for r in ranges.as_py():
                if stretches and stretches[-1][1] == r["start"]:
                    stretches[-1][1] = r["end"]
                else:
                    stretches.append([r["start"], r["end"]])
            whole = stretches == [[0, len(words)]]
            out.append(text.as_py() if whole else "\n".join(data[words.starts[a] : words.ends[b - 1]].decode() for a, b in stretches))
        return pa.array(out, pa.string())

    joined = keyed.join(taken, ["__id", "__tie"])
    # Repeated rows meet in one task here, so all but one can go without moving texts again.
    joined = joined.dropDuplicates(["__id", "__tie", "__turn"])
    return joined.withColumn("text", cut("text", "__parts")).select(*[f"`{c}`" for c in docs.columns])


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of half as many words again takes from each document of ``documents``."""
    sized = _sized(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return sized.join(mix(sized).select("row", "source_size", "target", taken.alias("taken")), "row").select(
        "doc_id", "size", "source_size", "target", "taken")
