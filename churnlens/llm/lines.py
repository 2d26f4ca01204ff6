"""Repeated lines: a line goes if an earlier one differs from it in one word at most.

Two lines are within one edit (a word changed, added or left out) exactly if they are
equal, if leaving out the word at the same place in both makes them equal, or if leaving
out one word of the longer makes it the shorter.  So each line puts itself and all its
one-word deletions, as hashes, into buckets; equal variants meet there, the place of the
missing word shows whether the distance holds, and the earliest line wins.  A bucket never
lists pairs: each line is held against the earliest one of its kind.

Long lines have many deletions, and most lines have no near copy.  Lines one edit apart
are equal before their middle or after it, so a first exchange of half-line hashes leaves
only lines that share a half with another line, and only deletions from the other half.

In a short line one word may be all that it says ("Question 5 has answer 42"), so short
lines put in nothing but themselves and go only if an earlier line has the same words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import slices
from churnlens.llm.words import Words, mixed

#: Lines are alike if they share nine words in ten; shorter ones go only if all words are equal.
LEAST_WORDS = 10
#: A variant: its hash, the place of the word left out (-1: none), and its line.
_VARIANT = np.dtype([("hash", "<u8"), ("place", "<i4"), ("line", "<u4"), ("id", "<i8")])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Lines:
    """The lines of a slice that have words, with hashes of any stretch of them."""

    def __init__(self, texts: pa.Array, least_words: int):
        self.words = words = Words(texts)
        breaks = np.flatnonzero(words.data == 0x0A) + 1
        # A break that ends a text also starts an (empty) last line there.
        begins = np.concatenate([words.offsets[:-1], breaks])
        text = np.concatenate([np.arange(len(texts)), np.searchsorted(words.offsets, breaks - 1, side="right") - 1])
        order = np.lexsort((begins, text))
        self.text = text[order]
        begins = begins[order]
        first = np.searchsorted(words.starts, np.append(begins, len(words.data)))
        count = first[1:] - first[:-1]
        self.total = len(begins)
        self.number = np.flatnonzero(count)
        self.first, self.count = first[:-1][self.number], count[self.number]
        with np.errstate(over="ignore"):
            self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes() * _powers(_BASE, len(words)), dtype=np.uint64)])
            self.back = _powers(_INVERSE, len(words) + 1)
            self.whole = self.stretch(self.first, self.count)
        self.short = self.count < least_words
        # Never equal to a longer line that lacks a word.
        self.whole[self.short] = mixed(~self.whole[self.short])

    def stretch(self, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Hash of ``count`` words from ``first`` on, wherever they stand."""
        return mixed((self.sums[first + count] - self.sums[first]) * self.back[first] + count.astype(np.uint64))

    def halves(self, lines: np.ndarray) -> np.ndarray:
        """Four hashes for each line: head and tail, as the shorter and as the longer of two."""
        out, first, count = [], self.first[lines], self.count[lines]
        with np.errstate(over="ignore"):
            for shorter in (count, count - 1):
                head, salt = shorter // 2, shorter.astype(np.uint64) * np.uint64(4)
                tail = shorter - head
                out.append(mixed(self.stretch(first, head) + salt))
                out.append(mixed(self.stretch(first + count - tail, tail) + salt + np.uint64(1)))
        return np.array(out)

    def earliest(self) -> np.ndarray:
        """The first of each distinct line."""
        return np.sort(np.unique(self.whole, return_index=True)[1])

    def by_length(self) -> tuple[np.ndarray, np.ndarray]:
        """The first of each distinct line: those with enough words for edits, and the short ones."""
        each = self.earliest()
        return each[~self.short[each]], each[self.short[each]]

    def deletions(self, lines: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, place and line of each deletion at places ``low`` to ``high - 1``."""
        many = np.maximum(high - low, 0)
        line = np.repeat(lines, many)
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        first, count = self.first[line], self.count[line]
        with np.errstate(over="ignore"):
            before = (self.sums[first + place] - self.sums[first]) * self.back[first]
            after = (self.sums[first + count] - self.sums[first + place + 1]) * self.back[first + 1]
            return mixed(before + after + (count - 1).astype(np.uint64)), place, line


def _number(own: pa.Table) -> int:
    return own.column("slice")[0].as_py()


def _earlier(table: pa.Table) -> pa.Table:
    """Lines that have an earlier line within one edit, told to their slices."""
    found, numbers = slices.unpack(table, _VARIANT)
    if not len(found):
        return slices.answers(np.zeros(0, np.uint32), numbers)
    order = np.lexsort((found["line"], numbers, found["id"]))
    found, numbers = found[order], numbers[order]  # from here on, earlier rows are earlier lines
    here = np.arange(len(found))

    def first(among: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        """For each row the first row of ``among`` with the same keys."""
        order = np.lexsort((here, *keys[::-1]))
        new = np.ones(len(order), bool)
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
        begin = np.flatnonzero(new)
        least = np.minimum.reduceat(np.where(among, here, len(here))[order], begin)
        out = np.empty(len(order), np.int64)
        out[order] = np.repeat(least, np.diff(np.append(begin, len(order))))
        return out

    whole = found["place"] < 0
    same_place = first(np.ones(len(found), bool), found["hash"], found["place"])
    late = (same_place < here) | (first(whole, found["hash"]) < here)
    late |= whole & (first(~whole, found["hash"]) < here)
    return slices.answers(found["line"][late], numbers[late])


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Documents without lines that an earlier line repeats, word for word or but for one word.

    Lines are split at line feeds and earlier means a smaller ``doc_id`` (null comes
    first), or further up in the same text.  The first of equal or nearly equal lines
    stays; of rows with the same ``doc_id``, one fixed by their texts counts as the
    earlier.  Lines with fewer than ``least_words`` words go only if an earlier one has the
    same words; lines without words stay.  Null texts stay null.

    Returns the columns of ``docs`` in a struct ``row`` (all but ``text``) with ``kept``
    (the lines left), ``n_lines`` and ``removed`` (numbers of the removed lines, from 0).
    """
    rows, count = slices.in_slices(docs)
    buckets = slices.buckets_for(count)

    def halves(own: pa.Table) -> pa.Table:
        lines = _Lines(slices.column(slices.ordered(own), "text"), least_words)
        each, short = lines.by_length()
        keys = np.unique(np.concatenate([lines.halves(each).ravel(), lines.whole[short]]))
        return slices.pack(keys, keys, buckets, _number(own))

    def variants(own: pa.Table, told: pa.Table) -> pa.Table:
        if not len(own):
            return slices.pack(np.zeros(0, _VARIANT), np.zeros(0, np.uint64), buckets, 0)
        own_rows = slices.ordered(own)
        lines = _Lines(slices.column(own_rows, "text"), least_words)
        each, short = lines.by_length()
        elsewhere = slices.unpack(told)[0]
        halves = lines.halves(each)
        _, place, times = np.unique(halves, return_inverse=True, return_counts=True)
        known = (times[place.reshape(halves.shape)] > 1) | np.isin(halves, elsewhere)
        number = lines.count[each]
        parts = [(lines.whole[each], np.full(len(each), -1), each)]
        # Equal heads leave the tail to differ, and the other way round; each place once.
        head, tail = known[0] | known[2], known[1] | known[3]
        parts.append(lines.deletions(each[head], (number[head] - 1) // 2, number[head]))
        until = np.where(head, (number - 1) // 2, (number + 1) // 2 + 1)[tail]
        parts.append(lines.deletions(each[tail], np.zeros(len(until), np.int64), np.minimum(until, number[tail])))
        near = known.any(axis=0)
        parts[0] = tuple(x[near] for x in parts[0])
        short = short[np.isin(lines.whole[short], elsewhere)]
        parts.append((lines.whole[short], np.full(len(short), -1), short))
        hashes, places, line = (np.concatenate(x) for x in zip(*parts))
        out = np.empty(len(hashes), _VARIANT)
        ids = slices.column(own_rows, "id").fill_null(np.iinfo(np.int64).min).to_numpy()
        out["hash"], out["place"], out["line"] = hashes, places, line
        out["id"] = ids[lines.text[lines.number[line]]]
        return slices.pack(out, hashes, buckets, _number(own))

    def cut(own: pa.Table, told: pa.Table) -> pa.Table:
        own = slices.ordered(own)
        lines = _Lines(slices.column(own, "text"), least_words)
        late = np.ones(len(lines.whole), bool)
        late[lines.earliest()] = False
        late[slices.unpack(told, np.uint32)[0]] = True
        gone = np.zeros(lines.total, bool)
        gone[lines.number[late]] = True
        begin = np.searchsorted(lines.text, np.arange(len(own) + 1))
        kept, removed = [], []
        for text, a, b in zip(slices.column(own, "text").to_pylist(), begin[:-1].tolist(), begin[1:].tolist()):
            out = np.flatnonzero(gone[a:b]).tolist()
            if out:
                drop = set(out)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)
            kept.append(text)
            removed.append(out)
        return pa.table({
            "row": slices.column(own, "row"),
            "kept": pa.array(kept, pa.string()),
            "n_lines": pa.array(np.diff(begin), pa.int64()),
            "removed": pa.array(removed, pa.list_(pa.int64())),
        })

    told = slices.shared(slices.ask(rows, halves, slices.PACKED))
    asked = slices.ask_with(rows, told, variants, slices.PACKED)
    told = asked.groupBy("bucket").applyInArrow(_earlier, "slice int, data binary")
    return slices.ask_with(rows, told, cut, slices.with_row(rows, "kept string, n_lines long, removed array<long>"))


def first_seen_text(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated lines gone from their texts; a document of which nothing but
    white space is left goes as well."""
    found = drop_repeated_lines(docs, least_words).where((F.size("removed") == 0) | F.col("kept").rlike(r"[^\x20\x09-\x0D]"))
    return found.select("row.*", F.col("kept").alias("text")).select(*[f"`{c}`" for c in docs.columns])


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document of ``documents`` with its text's first-seen lines and what was removed."""
    found = drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("row.doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed", F.col("kept").alias("text"))
