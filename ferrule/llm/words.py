"""Hashes of words, many at a time."""

from __future__ import annotations

import numpy as np
import xxhash


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The 64-bit XXH64 hash of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), dtype=">u8").astype(np.uint64)
