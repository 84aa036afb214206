"""N-grams hashed to 64-bit keys, and the shards that store their counts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ownergraph.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_bounds,
)
from ownergraph.llm.bloom import LogFrequencyFilter
from ownergraph.llm.words import Words

# Result of a key lookup: the Bloom filter level and, for unigrams, the exact count.
LOOKUP_RESULT_DTYPE = np.dtype([("level", "u1"), ("count", "<i8")])
SHARD_COLUMNS = ("filter", "tokens", "counts")
_END_OF_TEXT = GOLDEN_GAMMA


@dataclass(frozen=True)
class Ngrams:
    """Hashed n-grams of texts, tokenized as ASCII-lowercased words plus an end-of-text token.

    ``keys[n]`` holds the key of the ``n + 1`` tokens ending at each position. A text's first word
    is preceded by an end-of-text token. Unigram keys are odd, and higher-order keys are even.
    """

    keys: list[np.ndarray]
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Ngrams:
        """Extract all n-grams up to ``order``. Null texts are treated as empty."""
        words = Words.of(pc.ascii_lower(texts))
        tokens = np.insert(words.hashes() | 1, words.bounds[1:], _END_OF_TEXT)
        keys = [tokens]
        while len(keys) < order:
            keys.append(mix64(np.roll(keys[-1], 1) * GOLDEN_GAMMA + tokens) << 1)
        return cls(keys, sizes_to_bounds(np.diff(words.bounds) + 1))

    def valid(self) -> list[np.ndarray]:
        """Return a mask per order of the n-grams that do not extend into the previous text."""
        positions = concat_ranges(0, np.diff(self.bounds))
        return [positions >= n - 1 for n in range(len(self.keys))]

    def distinct(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the sorted unique keys and the inverse indices for each order."""
        unique_keys, inverse_indices = np.unique(
            np.concatenate(self.keys), return_inverse=True
        )
        return unique_keys, np.split(inverse_indices, len(self.keys))


@dataclass(frozen=True)
class Shard:
    """The Bloom filter for one key range, plus its sorted unigram keys and their exact counts."""

    filter: LogFrequencyFilter
    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int) -> Shard:
        """Build a shard from sorted unique keys and their counts."""
        unigram_indices = np.flatnonzero(keys & 1)
        bloom = LogFrequencyFilter.of(keys, counts, bits_per_entry)
        return cls(bloom, keys[unigram_indices], counts[unigram_indices])

    @classmethod
    def from_row(cls, row: Mapping[str, bytes]) -> Shard:
        """Deserialize a shard from the ``SHARD_COLUMNS`` of a row."""
        filter_words, tokens, counts = (
            np.frombuffer(row[name], "<u8") for name in SHARD_COLUMNS
        )
        downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        return cls(LogFrequencyFilter(filter_words), tokens, downcast_counts)

    def to_row(self) -> dict[str, bytes]:
        """Serialize the shard to a dict keyed by ``SHARD_COLUMNS``."""
        arrays = self.filter.words, self.tokens, self.counts
        return {
            name: array.astype("<u8").tobytes()
            for name, array in zip(SHARD_COLUMNS, arrays)
        }

    def answer(self, keys: np.ndarray) -> np.ndarray:
        """Look up the keys and return one ``LOOKUP_RESULT_DTYPE`` record for each."""
        results = np.zeros(len(keys), LOOKUP_RESULT_DTYPE)
        results["level"] = self.filter.levels(keys)
        if len(self.tokens):
            unigram_indices = np.flatnonzero(keys & 1)
            positions = np.searchsorted(self.tokens, keys[unigram_indices]).clip(
                max=len(self.tokens) - 1
            )
            results["count"][unigram_indices] = self.counts[positions] * (
                self.tokens[positions] == keys[unigram_indices]
            )
        return results


def partition_by_shard(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted keys by their high bits; return non-empty shards' ids and bounds."""
    shard_ids = ((keys >> 32) * num_shards >> 32).view(np.int64)
    bounds = run_bounds(shard_ids)
    return shard_ids[bounds[:-1]], bounds
