"""Best-fit packing of tokenized documents into sequences of one length.

Packing looks at lengths only, and there are no more of those than a sequence has tokens.
So the plan is made from a histogram of lengths: a step says which lengths fill a sequence
and how many sequences are filled that way.  Tasks then give each piece its place.

The plan comes from bin completion.  Around the longest piece left, fillings are listed
that no other filling dominates, the fullest first; the search goes down the first one and
comes back to the others as long as the space already wasted leaves a chance to beat the
best plan so far.  A best-fit plan is there from the start, and the search ends at a plan
that no packing can beat, or after a set number of steps; then the plan may take more
sequences than the best one would.  No piece is ever left out.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
#: Rows of one length are numbered in groups of about this many.
GROUP_ROWS = 4_000
#: How texts split into words before byte pairs are merged; belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A text may hold this mark; it is one token, with the id after the last rank.
END_OF_TEXT = "<|endoftext|>"
#: White space that is too long for the pattern, which would go back over it character by character.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

Step = tuple[tuple[int, ...], int]


@lru_cache(maxsize=1)
def _encodings(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """For texts, and for a text that is one word however long it is."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return words, tiktoken.Encoding("word", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, vocabulary: str) -> list[int]:
    """The ids of a text's tokens.

    White space of any length is one word, but for its last character where a word follows.
    """
    words, word = _encodings(vocabulary)
    ids, done = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end()
        if end < len(text) and not text.startswith(END_OF_TEXT, end):
            end -= 1
        ids += words.encode(text[done : space.start()], allowed_special="all")
        ids += word.encode_ordinary(text[space.start() : end])
        done = end
    return ids + words.encode(text[done:], allowed_special="all")


def token_pieces(text: Column | str, vocabulary: str, most: int = SEQUENCE_TOKENS) -> Column:
    """An array of ``(piece, start, length, ids_crc32)`` for each text.

    A text's tokens are followed by id 0.  More than ``most`` are cut into pieces of that
    many, of which the first may be shorter.  Null counts as empty.
    """
    kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            ids = np.array([*token_ids(text.as_py() or "", vocabulary), 0], "<u4")
            edges = [0, *range((len(ids) - 1) % most + 1, len(ids) + 1, most)]
            out.append([
                {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])}
                for i, (a, b) in enumerate(zip(edges, edges[1:]))
            ])
        return pa.array(out, pa.list_(kind))

    return cut(text)


def fillings(lengths: list[int], counts: dict[int, int], gap: int, most: int, steps: int = 400) -> list[tuple[int, ...]]:
    """Up to ``most`` ways to fill ``gap`` from ``lengths`` (ascending), the fullest first.

    A filling to which another piece could be added is dominated by the one that has it,
    and is left out; so are all others once one fills the gap.
    """
    found: dict[tuple[int, ...], int] = {}
    left = steps

    def look(gap: int, below: int, fits: bool, chosen: tuple[int, ...]) -> bool:
        """Go on with the first ``below`` lengths; ``fits`` if one more of the last would."""
        nonlocal left
        for at in range(min(below, bisect_right(lengths, gap)) - 1, -1, -1):
            length = lengths[at]
            most = min(counts[length], gap // length)
            for times in range(most, 0, -1):
                fits = True
                left -= 1
                if look(gap - times * length, at, times < most, chosen + (length,) * times):
                    return True
                if left <= 0:
                    return True
                if not at:
                    break  # fewer of the shortest leave room for nothing else
        if not fits:
            found[chosen] = gap
            return gap == 0
        return False

    look(gap, len(lengths), False, ())
    return sorted(found, key=lambda x: (found[x], len(x)))[:most] or [()]


def _apply(counts: dict[int, int], filled: tuple[int, ...]) -> tuple[dict[int, int], int]:
    """Fill as many sequences this way as there are pieces for."""
    need = Counter(filled)
    times = min(counts[x] // n for x, n in need.items())
    left = {x: n - times * need[x] for x, n in counts.items()}
    return {x: n for x, n in left.items() if n}, times


def _best_fit(counts: dict[int, int], size: int) -> list[Step]:
    plan = []
    while counts:
        lengths = sorted(counts)
        filled, gap = (lengths[-1],), size - lengths[-1]
        while (at := bisect_right(lengths, gap) - 1) >= 0:
            while at >= 0 and filled.count(lengths[at]) >= counts[lengths[at]]:
                at -= 1
            if at < 0:
                break
            filled, gap = (*filled, lengths[at]), gap - lengths[at]
        counts, times = _apply(counts, filled)
        plan.append((filled, times))
    return plan


def packing_plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS, width: int = 3, steps: int = 6000) -> list[Step]:
    """``(lengths, times)`` steps that pack ``counts[length]`` pieces of each length into
    few sequences of ``size``."""
    best = _best_fit(counts, size)
    fewest = sum(times for _, times in best)
    bound = -(-sum(x * n for x, n in counts.items()) // size)

    def branches(counts: dict[int, int]) -> Iterator[tuple[int, ...]]:
        lengths = sorted(counts)
        top = lengths[-1]
        rest = counts | {top: counts[top] - 1}
        return iter([(top, *more) for more in fillings(lengths, rest, size - top, width)])

    path: list[tuple[dict[int, int], Iterator, int, Step | None]] = [(counts, branches(counts), 0, None)] if fewest > bound else []
    while path and fewest > bound and steps:
        steps -= 1
        left, options, used, _ = path[-1]
        filled = next(options, None)
        if filled is None:
            path.pop()
            continue
        after, times = _apply(left, filled)
        tokens = sum(x * n for x, n in after.items())
        if used + times - (-tokens // size) >= fewest:
            continue
        if after:
            path.append((after, branches(after), used + times, (filled, times)))
        else:
            best = [step for *_, step in path[1:]] + [(filled, times)]
            fewest = used + times
    return best


def _places(plan: list[Step]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each length, from which number on its pieces go to which sequence and offset."""
    number: Counter = Counter()
    sequence, out = 0, []
    for filled, times in plan:
        offset = 0
        for length in filled:
            out.append(((length << 48) + number[length], sequence - number[length], offset))
            number[length] += times
            offset += length
        sequence += times
    keys, shifts, offsets = np.array(sorted(out), np.int64).reshape(-1, 3).T
    return keys, shifts, offsets


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each sequence is filled from 0 without gaps.

    ``pieces`` has a ``length`` from 1 to ``size`` and columns ``doc_id``, ``piece`` and
    ``ids_crc32``, by which pieces of one length are told apart.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = pieces.count() // GROUP_ROWS + 1
    grouped = pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sums = grouped.groupBy("length", "__group").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sums.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    keys, shifts, offsets = _places(packing_plan(counts, size))
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("length", "__group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("length", "__group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = grouped.withColumn("__number", F.row_number().over(inside) - 1).join(sums, ["length", "__group"])

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        number = number.to_numpy()
        at = np.searchsorted(keys, (length.to_numpy() << 48) + number, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(shifts[at] + number), pa.array(offsets[at])], names=["sequence_id", "offset"])

    placed = numbered.withColumn("__place", place(F.col("length"), F.col("__before") + F.col("__number")))
    return placed.select(*pieces.columns, "__place.sequence_id", "__place.offset")


def packed_documents(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each piece of each document with its place in a training sequence.

    ``vocabulary`` is a file of byte-pair ranks that all executors can read; without it, the
    one for English text in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = docs.select("doc_id", F.explode(token_pieces("text", vocabulary)).alias("p")).select("doc_id", "p.*")
    return pack(pieces)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` packed into training sequences of 2048 tokens."""
    return packed_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
