"""Log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a level, ``1 + floor(log2(count))``, and its key is inserted once for
each level up to that one. A lookup probes successive levels until the first miss. Keys are not
stored. Levels are never underestimated, and each level of overestimation requires one more false
positive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ownergraph.llm.arrays import mix64, random_uint64s, concat_ranges

LEVELS = 64
# The midpoint of each level's count range.
EXPECTED_COUNT = np.concatenate([[0], 1.5 * 2.0 ** np.arange(LEVELS) - 0.5])
_LEVEL_SALTS = random_uint64s(LEVELS)
# Precomputed masks with three random bits set. Each entry's mask is the OR of two of them.
_PATTERNS = np.bitwise_or.reduce(
    np.uint64(1) << (random_uint64s(3 << 16) & 63).reshape(3, -1)
)


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A blocked Bloom filter: an entry's bits share one 64-bit word, so a probe is one read."""

    words: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
    ) -> LogFrequencyFilter:
        """Build a filter from distinct keys, sized to keep the false positive rate constant."""
        levels = np.frexp(counts)[1]
        bloom_filter = cls(
            np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
        )
        entries = np.repeat(keys, levels) + _LEVEL_SALTS[concat_ranges(0, levels)]
        np.bitwise_or.at(bloom_filter.words, *bloom_filter._bits(entries))
        return bloom_filter

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the level of each key. Absent keys return 0, except for false positives."""
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level, salt in enumerate(_LEVEL_SALTS, 1):
            word_indices, masks = self._bits(keys.take(active_indices) + salt)
            active_indices = active_indices[
                self.words.take(word_indices) & masks == masks
            ]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels

    def _bits(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(entries)
        hash_chunks = hashes.view("<u2")
        word_indices = ((hashes >> 32) * len(self.words) >> 32).view(np.int64)
        return word_indices, _PATTERNS.take(hash_chunks[::4]) | _PATTERNS.take(
            hash_chunks[1::4]
        )
