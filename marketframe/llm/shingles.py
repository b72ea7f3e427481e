"""Word shingles as hashes, for the operators that compare texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of a shingle.
SHINGLE = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words between white space; empty for null or blank."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each run of ``SHINGLE`` words, in order.

    A shorter text is one shingle; a text without words has none.
    """
    words = np.asarray(words, dtype=np.int64).view(np.uint64)
    width = min(SHINGLE, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    out = np.full(count, np.uint64(width))
    for i in range(width):
        out = (out ^ words[i : i + count]) * _STEP
        out ^= out >> _SHIFT
    return out


def fingerprint(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a sorted set of shingles."""
    mixed = (shingles ^ (shingles >> np.uint64(31))) * _STEP
    both = np.array([np.bitwise_xor.reduce(mixed), mixed.sum(dtype=np.uint64)])
    return int((both * _STEP ^ both >> _SHIFT).sum(dtype=np.uint64).view(np.int64))
