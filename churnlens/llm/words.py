"""Words of whole batches of texts as numpy arrays.

Text operators look at every word of every document.  Doing that one Python string
at a time is slow, so these helpers work on the bytes of a whole Arrow array at once:
they find where each word starts and ends, number equal words alike, and say which
document a word belongs to.  Nothing here keeps more than one slice of a batch
(``SLICE_BYTES``, or a single longer document) in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts are handled in slices of about this many bytes.
SLICE_BYTES = 1 << 20


def text_key() -> dict[str, Column]:
    """Columns ``__id`` and ``__tie``, never null, that tell ``doc_id`` and ``text`` of a row."""
    return {"__id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "__tie": F.xxhash64("text")}


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes inside words that are separated by spaces and line breaks.
SPACED = ~_table((0x20, 0x20), (0x09, 0x0D))
#: Bytes inside words of letters and digits; every byte beyond ASCII counts as a letter.
ALPHANUMERIC = _table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each text in them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``most`` bytes; a longer text is a slice of its own."""
    _, offsets = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + most, side="right")) - 1
        end = max(end, begin + 1)
        yield texts.slice(begin, end - begin)
        begin = end


class Words:
    """The words of some texts, in order.

    ``starts`` and ``ends`` are byte positions in ``data`` (all texts one after the
    other); the words of text ``i`` are those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray = SPACED, lower: bool = False):
        data, offsets = text_bytes(texts)
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        self.inside = inside[self.data]
        begins, finishes = self.inside.copy(), self.inside.copy()
        if len(data):
            begins[1:] &= ~self.inside[:-1]
            finishes[:-1] &= ~self.inside[1:]
            full = offsets[1:] > offsets[:-1]
            cut, last = offsets[:-1][full], offsets[1:][full] - 1
            begins[cut] = self.inside[cut]
            finishes[last] = self.inside[last]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(self.data) + 1,), "<u8", padded.tobytes(), strides=(1,))
        left = self.ends - self.starts
        out, at, open_ = mixed(left), self.starts, np.arange(len(left))
        while len(open_):
            part = eight[at]
            short = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
            part = np.where(left >= 8, part, part & ((np.uint64(1) << (short % np.uint64(64))) - np.uint64(1)))
            out[open_] = mixed(out[open_] ^ part)
            more = left > 8
            open_, at, left = open_[more], at[more] + 8, left[more] - 8
        return out

    def encoded(self) -> pa.DictionaryArray:
        """Each word as a number, the same for equal words, with the distinct words."""
        lengths = self.ends - self.starts
        ends = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=ends[1:])
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(self.data[self.inside])]
        )
        return packed.dictionary_encode()

    def spaced(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """All words joined by single spaces, with each word's start and end there."""
        lengths = self.ends - self.starts
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        joined = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
        here = np.ones(len(joined), bool)
        here[ends[:-1]] = False
        joined[here] = self.data[self.inside]
        return joined.tobytes(), starts, ends


def followed_by(words: Words, size: int) -> np.ndarray:
    """True for each word that has ``size - 1`` more words after it in its text."""
    left = np.repeat(words.first[1:], words.counts()) - np.arange(len(words))
    return left >= size


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (a bijection), so that sums and products of them rarely meet."""
    x = values.astype(np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def window_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive numbers, by doubling.

    Entry ``i`` covers numbers ``i`` to ``i + size - 1``; the last ``size - 1`` entries
    reach past the end and mean nothing.
    """
    span, power, out, done = 1, mixed(numbers), None, 0
    with np.errstate(over="ignore"):
        while span <= size:
            if size & span:
                part = np.roll(power, -done)
                out = part if out is None else mixed(out * np.uint64(0x9E3779B97F4A7C15) + part)
                done += span
            power = mixed(power * np.uint64(0xD1342543DE82EF95) + np.roll(power, -span))
            span *= 2
    return out
