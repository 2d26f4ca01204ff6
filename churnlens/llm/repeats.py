"""Repeated passages: words that lie in a long sequence found elsewhere too.

A passage of ``size`` words or more repeats exactly if each window of ``size`` words in
it does, so equal windows show every repeat, however long:

1. A window is found through the least-hashed ``SEED`` words in it, which every copy of
   it agrees on.  Slices exchange these seeds first; a window whose seed no other slice
   has can only repeat in its own slice.
2. Windows whose seed another slice has are exchanged as well, and equal ones are repeats.
3. Repeats that overlap join into maximal spans, and their words are removed.

Seeds and windows are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import slices
from churnlens.llm.words import Words, followed_by, window_hashes

#: Words in a seed.
SEED = 12


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values, np.roll(values, -span))
        span *= 2
    return np.minimum(values, np.roll(values, span - size))


def _suffixes(words: Words, size: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where passages of ``size`` words start, their hashes, and the seed in each."""
    number = words.hashes()
    start = np.flatnonzero(followed_by(words, size))
    if not len(start):
        return start, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return start, window_hashes(number, size)[start], _least(window_hashes(number, seed), size - seed + 1)[start]


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Documents without the passages of ``size`` or more words that occur twice or more.

    A word goes if a run of ``size`` consecutive words around it also starts at any other
    place, be it in the same document; this is judged on the texts as they came, so all
    copies of a passage go.  Words are what white space separates.

    Returns the columns of ``docs`` in a struct ``row`` (all but ``text``) with ``kept``
    (the words left, joined by one space), ``n_words``, ``n_removed`` and ``spans``: first
    and last-plus-one word of each removed stretch.  Null and empty texts have no words.
    A text shorter than ``size`` words stays whole.  A repeated row is a copy like any
    other.
    """
    seed = min(SEED, size)
    rows, count = slices.in_slices(docs)
    buckets = slices.buckets_for(count)

    def seeds(own: pa.Table) -> pa.Table:
        _, _, least = _suffixes(Words(slices.column(own, "text")), size, seed)
        least = np.unique(least)
        return slices.pack(least, least, buckets, own.column("slice")[0].as_py())

    def passages(own: pa.Table, told: pa.Table) -> pa.Table:
        if not len(own) or not len(told):
            return slices.pack(np.zeros(0, np.uint64), np.zeros(0, np.uint64), buckets, 0)
        _, whole, least = _suffixes(Words(slices.column(own, "text")), size, seed)
        whole = np.unique(whole[np.isin(least, slices.unpack(told)[0])])
        return slices.pack(whole, whole, buckets, own.column("slice")[0].as_py())

    schema = slices.with_row(rows, "kept string, n_words long, n_removed long, spans array<struct<start: long, end: long>>")

    def cut(own: pa.Table, told: pa.Table) -> pa.Table:
        words = Words(slices.column(own, "text"))
        start, whole, _ = _suffixes(words, size, seed)
        _, place, times = np.unique(whole, return_inverse=True, return_counts=True)
        repeated = start[(times[place] > 1) | np.isin(whole, slices.unpack(told)[0])]
        edge = np.zeros(len(words) + 1, np.int64)
        edge[repeated] += 1
        np.subtract.at(edge, repeated + size, 1)
        gone = np.cumsum(edge[:-1]) > 0
        return _without(own, words, gone)

    told = slices.shared(slices.ask(rows, seeds, slices.PACKED))
    told = slices.shared(slices.ask_with(rows, told, passages, slices.PACKED))
    return slices.ask_with(rows, told, cut, schema)


def _without(own: pa.Table, words: Words, gone: np.ndarray) -> pa.Table:
    joined, starts, ends = words.spaced()
    kept, removed, spans = [], [], []
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        here = np.concatenate([[False], gone[first:end], [False]])
        turns = np.flatnonzero(here[1:] != here[:-1])
        pairs = turns.reshape(-1, 2)
        removed.append(int((pairs[:, 1] - pairs[:, 0]).sum()))
        spans.append([{"start": int(a), "end": int(b)} for a, b in pairs])
        left = np.concatenate([[0], turns, [end - first]]).reshape(-1, 2)
        kept.append(b" ".join(joined[starts[first + a] : ends[first + b - 1]] for a, b in left if b > a).decode())
    return pa.table({
        "row": slices.column(own, "row"),
        "kept": pa.array(kept, pa.string()),
        "n_words": pa.array(words.counts(), pa.int64()),
        "n_removed": pa.array(removed, pa.int64()),
        "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    })


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document of ``documents`` repeats in runs of 35 words or more."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=35)
    return found.select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"), "spans"
    )
