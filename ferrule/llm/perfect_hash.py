"""Minimal perfect hashing of 64-bit keys (after Limasset et al., 2017).

Each level hashes the keys that are left into a bit array; a key alone in its
place keeps it, the others go on to the next level.  A key's number is how many
places are taken before its own, so ``n`` keys get the numbers 0 to n - 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPREAD = 1.5  # places for each key of a level


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key (splitmix64)."""
    h = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass(frozen=True)
class PerfectHash:
    """Bits of all levels in 64-bit words; ``before`` counts the bits set before each word."""

    words: np.ndarray
    before: np.ndarray
    level_words: np.ndarray  # first word of each level, and the end

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each known key's number; of an unknown key, -1 or any number."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (start, stop) in enumerate(zip(self.level_words[:-1], self.level_words[1:])):
            place = mix(keys[left], level) % np.uint64((stop - start) * 64)
            word, bit = start + (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            found = (self.words[word] >> bit) & np.uint64(1) == 1
            lower = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[found]] = (self.before[word] + np.bitwise_count(lower))[found]
            left = left[~found]
        return out


def build_perfect_hash(keys: np.ndarray) -> PerfectHash:
    """For distinct unsigned 64-bit keys."""
    levels, starts = [], [0]
    left = keys
    while len(left):
        words = int(len(left) * SPREAD) // 64 + 1
        place = (mix(left, len(levels)) % np.uint64(words * 64)).astype(np.int64)
        alone = np.bincount(place, minlength=words * 64) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        starts.append(starts[-1] + words)
        left = left[~alone[place]]
    words = np.concatenate([np.zeros(0, dtype=np.uint64), *levels])
    counts = np.bitwise_count(words).astype(np.int64)
    return PerfectHash(words, np.cumsum(counts) - counts, np.array(starts))
