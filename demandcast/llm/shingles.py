"""Word shingles as 64-bit hashes, and MinHash signatures over them."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that spreads the bits of a hash
ROWS_AT_ONCE = 256  # hashes mixed with all seeds at once, so that they stay in the processor's cache


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``words``-word shingles.

    Words are runs between ASCII white space, with A-Z lower-cased.  A text
    with fewer words gives its whole sequence as one shingle; one without any
    word gives an empty set.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = min(words, len(h))
    count = len(h) - n + 1
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out = (out ^ h[i : i + count]) * _MIX
        out ^= out >> np.uint64(29)
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]


class MinHash:
    """``size`` seeded minimum hashes of a set, 32 bits each."""

    def __init__(self, size: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(0, 2**31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.masks = rng.integers(0, 2**32, size, dtype=np.uint32)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        out = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(low), ROWS_AT_ONCE):
            mixed = low[start : start + ROWS_AT_ONCE, None] ^ self.masks
            mixed *= self.factors
            np.minimum(out, mixed.min(0), out=out)
        # The smallest values share their leading zeros, so they are mixed before use as labels.
        out = (out ^ (out >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        return out ^ (out >> np.uint32(13))
