"""SimHash fingerprints of texts: similar texts differ in few of 64 bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.llm.words import Words, slices

SEED = 42


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = Words(texts, lower=True)
    joined, starts, ends = words.spaced()
    counts = words.counts()
    # A text of fewer words than a shingle is one shingle.
    shingles = np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1))
    last = np.minimum(np.arange(len(words)) + shingle, np.repeat(words.first[1:], counts)) - 1
    within = np.arange(len(words)) - np.repeat(words.first[:-1], counts) < np.repeat(shingles, counts)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[within].tolist(), ends[last[within]].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", int(shingles.sum()))
    out = np.zeros(len(texts), "<u8")
    full = shingles > 0
    if full.any():
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        begin = (np.cumsum(shingles) - shingles)[full]
        ones = np.add.reduceat(bits, begin, axis=0, dtype=np.int64)
        most = ones * 2 > shingles[full, None]
        out[full] = np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()
    return out


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text as a long.

    Letters A-Z are lower-cased and words are what white space separates.  Each run of
    ``shingle`` words, joined by spaces and counted as often as it occurs, votes with its
    XXH64 (seed 42); a bit is set if it is in more than half of the votes.  Fewer words
    make one run; no words (also null) give zero.
    """
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(part, shingle) for part in slices(texts)]
        return pa.array(np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64))

    return fingerprint(text)
