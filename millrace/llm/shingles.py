"""Words and word shingles of byte texts.

Words are runs of bytes other than space and the ASCII controls tab to carriage return, with A-Z
lower-cased, which is what ``bytes.lower().split()`` yields. A shingle is a run of consecutive
words, held as a 64-bit hash.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd 64-bit multipliers, one for each word position of a shingle (used in turn).
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)
_SHIFT = np.uint64(31)


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in order."""
    words = text.lower().split() if text else []
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; a shorter text is one shingle, an empty one none."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    count = len(words) - size + 1
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = (out ^ words[i:i + count]) * _MULTIPLIERS[i % len(_MULTIPLIERS)]
        out ^= out >> _SHIFT
    return out


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order (a plain sort is several times faster than ``np.unique``)."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The set of shingles of a text as sorted hashes."""
    return distinct_sorted(shingle_hashes(word_hashes(text), size))
