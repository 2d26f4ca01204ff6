"""Runs: stretches of a text in which the same few words come again and again.

A run has period q if words q apart are equal throughout, and it holds its period twice at
least.  Trying every period on every text would be quadratic, so periods are proposed by
string synchronising sets:

* At scale t (2, 4, 8, ...) some positions are selected by comparing hashes of the t words
  there with those of the next positions.  The choice depends on 2t words only, so a run
  repeats its selected positions a period apart, and pairs of selected positions with the
  same 2t words, 3t to 6t apart, propose all periods of that size.
* Where words already repeat with a period of t/3 or less, nothing is selected.  These
  regions are known from smaller scales, and periods up to five by comparing directly.
* Two such regions of the same period that touch out of step make a run around the seam for
  each way of stepping over it; these periods are proposed from the seam itself.

Each proposal is stretched to both sides as far as it holds, by comparing hashes of 1, 2, 4,
... words, which gives its run exactly.  Words are compared by 64-bit hashes.  Many texts
go through numpy together; only texts long enough for a scale take part in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import Words, mixed, slices

#: Periods that are found by comparing words directly.
DIRECT = 5
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Powers:
    """Hashes of 1, 2, 4, ... consecutive words from each position on."""

    def __init__(self, words: np.ndarray, longest: int):
        self.levels = [mixed(words)]
        for k in range(max(longest, 1).bit_length()):
            last = self.levels[-1]
            with np.errstate(over="ignore"):
                self.levels.append(mixed(last * np.uint64(0xD1342543DE82EF95) + np.roll(last, -(1 << k))))

    def agree(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many words are equal from ``a`` and ``b`` on, or right before them."""
        a, b, n = a.copy(), b.copy(), len(self.levels[0])
        start = a.copy()
        for k in reversed(range(len(self.levels))):
            size = 1 << k
            if forward:
                fits = b + size <= n
                same = fits & (self.levels[k][np.where(fits, a, 0)] == self.levels[k][np.where(fits, b, 0)])
                step = np.where(same, size, 0)
            else:
                fits = a >= size
                same = fits & (self.levels[k][np.where(fits, a - size, 0)] == self.levels[k][np.where(fits, b - size, 0)])
                step = np.where(same, -size, 0)
            a += step
            b += step
        return np.abs(a - start)


def _stretched(powers: _Powers, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of the runs that proposals belong to."""
    before = powers.agree(at, at + period, False)
    after = powers.agree(at, at + period, True)
    runs = np.stack([at - before, at + period + after, period], axis=1)
    return np.unique(runs[runs[:, 1] - runs[:, 0] >= 2 * period], axis=0)


def _direct(words: np.ndarray, period: int) -> np.ndarray:
    same = np.concatenate([[False], words[:-period] == words[period:], [False]]) if len(words) > period else np.zeros(2, bool)
    start, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
    long = end - start >= period
    return np.stack([start[long], end[long] + period, np.full(long.sum(), period)], axis=1)


def _least(values: np.ndarray, scale: int) -> np.ndarray:
    """The least of each ``scale + 1`` consecutive values; ``scale`` is a power of two."""
    span = 1
    while span < scale:
        values = np.minimum(values, np.roll(values, -span))
        span *= 2
    return np.minimum(values, np.roll(values, -1))


def _proposed(powers: _Powers, runs: np.ndarray, scale: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods from 3 to 6 times ``scale`` that pairs of selected positions propose."""
    k = scale.bit_length() - 1
    n = len(powers.levels[0])
    periodic = runs[(runs[:, 2] * 3 <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, periodic[:, 0], 1)
    np.subtract.at(edge, periodic[:, 1] - scale + 1, 1)
    name = np.where(np.cumsum(edge[:-1]) > 0, _LAST, powers.levels[k])[among]
    least = _least(name, scale)
    chosen = np.flatnonzero((least != _LAST) & ((least == name) | (least == np.roll(name, -scale))))
    at = among[chosen]
    context = powers.levels[k + 1][at]
    order = np.lexsort((at, context))
    at, context = at[order], context[order]
    found, left = [], np.arange(len(at))
    for ahead in range(1, len(at)):
        left = left[left + ahead < len(at)]
        apart = at[left + ahead] - at[left]
        near = (context[left + ahead] == context[left]) & (apart < 6 * scale)
        left, apart = left[near], apart[near]
        if not len(left):
            break
        far = apart >= 3 * scale
        found.append((at[left[far]], apart[far]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _seams(powers: _Powers, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods around places where two runs of one period touch out of step."""
    long = runs[runs[:, 1] - runs[:, 0] >= 9 * runs[:, 2]]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    found = []
    for (start, end, period), (begin, stop, other) in zip(long[:-1].tolist(), long[1:].tolist()):
        if period != other or not 0 <= end - begin < period:
            continue
        # Steps over the seam: one below twice the period, then one more for each period.
        steps = np.arange(period, 2 * period)
        steps = steps[powers.agree(begin - steps, np.full(period, begin), True) >= period]
        for step in steps.tolist():
            over = np.arange(step, min(end - start, stop - begin) + period, period)
            found.append((begin - over, over))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, period = (np.concatenate(x) for x in zip(*found))
    return at[at >= 0], period[at >= 0]


def runs_of(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in texts that follow one another in ``words``.

    ``words`` has one 64-bit number for each word, and text i those from ``first[i]`` up to
    ``first[i + 1]``.  ``period`` is a run's smallest; rows come by start, then period.
    """
    counts = np.diff(first)
    # One word that nothing else equals after each text, so that no run crosses its end.
    text = np.repeat(np.arange(len(counts)), counts)
    apart = np.zeros(len(words) + len(counts), np.uint64)
    own = np.arange(len(words)) + text
    ends = first[1:] + np.arange(len(counts))
    apart[own] = words
    apart[ends] = mixed(np.arange(1, len(counts) + 1) + (1 << 62)) ^ np.uint64(0x5851F42D4C957F2D)
    longest = int(counts.max(initial=0))
    powers = _Powers(apart, longest)
    runs = np.concatenate([_direct(apart, q) for q in range(1, DIRECT + 1)])
    size = np.repeat(counts, counts + 1)
    scale = 2
    while 6 * scale <= longest:
        at, period = _proposed(powers, runs, scale, np.flatnonzero(size >= 6 * scale))
        runs = np.concatenate([runs, _stretched(powers, at, period)])
        scale *= 2
    runs = np.concatenate([runs, _stretched(powers, *_seams(powers, runs))])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's smallest period gives the same stretch once more.
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[: len(runs)]]
    runs[:, :2] -= np.searchsorted(ends, runs[:, :1])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, n_words: bigint, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _collapse(texts: pa.Array, least: int) -> pa.StructArray:
    words = Words(texts)
    first = words.first
    runs = runs_of(words.hashes(), first)
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(edge, runs[:, 1], 1)
    gone = np.cumsum(edge[:-1]) > 0
    joined, starts, ends = words.spaced()
    collapsed = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        here = np.concatenate([[True], gone[begin:end], [True]])
        kept = np.flatnonzero(here[1:] != here[:-1]).reshape(-1, 2) + begin
        collapsed.append(b" ".join(joined[starts[a] : ends[b - 1]] for a, b in kept).decode())
    text = np.searchsorted(first, runs[:, 0], side="right") - 1
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    found = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - first[text]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], fields=list(_RUN))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(offsets), found), pa.array(words.counts(), pa.int64()), pa.array(collapsed, pa.string())],
        ["runs", "n_words", "collapsed"])


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``docs`` with ``periodic``: the runs of each text, and the text with each run cut to one period.

    ``periodic.runs`` has start (in words, from 0), length and smallest period of every run
    of ``least`` words or more, by start, then period.  ``periodic.collapsed`` has the words
    that no run repeats, joined by one space, and ``periodic.n_words`` counts all words;
    words are what white space separates.  Null and empty texts have no words and no runs.
    Rows are looked at one by one, so repeated rows get equal results.  A column
    ``periodic`` of ``docs`` is replaced.
    """
    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        parts = [_collapse(part, least) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else _collapse(texts, least)

    return docs.withColumn("periodic", found(F.col("text").cast("string")))


def run_summary(docs: DataFrame, least: int = 12) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the text left.

    Of equally long runs the first counts, then the one of smaller period.
    """
    runs = F.col("periodic.runs")
    longest = F.reduce(runs, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
                       lambda best, run: F.when(best.isNull() | (run.length > best.length), run).otherwise(best))
    listed = F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return collapse_runs(docs, least).select("doc_id", "periodic", longest.alias("longest")).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size(runs) > 0, F.concat(listed, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("periodic.collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
