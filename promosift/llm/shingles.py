"""Word shingles of whole documents as numpy arrays of 64-bit hashes.

Words are runs of letters, digits and non-ASCII characters; ASCII letters
count in lower case.  A shingle is ``SHINGLE_WORDS`` consecutive words; a
shorter text is one shingle of all its words, a text without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from promosift.llm.columns import row_slices, text_buffer

SHINGLE_WORDS = 5

_WORD_BYTE = np.zeros(256, np.uint64)  # a random value for each byte of a word, 0 between words
_letters = [c for c in range(256) if chr(c).isalnum() and c < 128 or c >= 128]
_WORD_BYTE[_letters] = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)[
    [c + 32 if 65 <= c <= 90 else c for c in _letters]]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the documents, and each document's range in them."""
    codes = _WORD_BYTE[data]
    inside = np.concatenate([[False], codes != 0, [False]])
    starts_doc = np.zeros(len(data) + 1, bool)
    starts_doc[offsets] = True
    begins = np.flatnonzero(inside[1:] & (~inside[:-1] | starts_doc))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | starts_doc))
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[:-1])])
    return mix((sums[ends] - sums[begins]) * down[begins]), np.searchsorted(begins, offsets)


def shingle_sets(column: pa.Array):
    """Yield each document's sorted distinct shingle hashes, in row order."""
    for a, b in row_slices(column):
        words, at = word_hashes(*text_buffer(column[a:b]))
        n = len(words) - SHINGLE_WORDS + 1
        whole = np.zeros(max(n, 0), np.uint64)
        for k in range(SHINGLE_WORDS if n > 0 else 0):
            whole = mix(whole + words[k:k + n])
        for i, j in zip(at[:-1], at[1:]):
            if j - i >= SHINGLE_WORDS:
                yield np.unique(whole[i:j - SHINGLE_WORDS + 1])
            else:
                one = np.zeros(min(1, j - i), np.uint64)
                for w in words[i:j]:
                    one = mix(one + w)
                yield one
