"""Sliding-window SimHash fingerprints and exact search by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ownergraph.llm.arrays import sizes_to_bounds, concat_ranges
from ownergraph.llm.tasks import slices

BLOCKS, BLOCK_BITS = 4, 16
_COMPARISON_BATCH_SIZE = 1 << 18


class SlidingSimHash:
    """Computes the 64-bit SimHash of any window of feature hashes in constant time.

    A window's per-bit counts are the difference of two prefix sums. Several counters are packed
    into each machine word. They overflow into each other, but the carries cancel on subtraction.
    """

    def __init__(self, features: np.ndarray, max_width: int):
        self._counter = np.min_scalar_type(max_width)
        bits = np.unpackbits(
            np.concatenate([np.zeros(1, np.uint64), features]).view(np.uint8)
        )
        self._running = (
            bits.astype(self._counter, copy=False).reshape(-1, 64).view(np.uint64)
        )
        np.cumsum(self._running, axis=0, out=self._running)

    def windows(self, width: int, stride: int = 1) -> np.ndarray:
        """Fingerprint the windows of ``width`` features starting at each multiple of ``stride``."""
        return self._majority(
            self._running[width::stride] - self._running[:-width:stride], width
        )

    def windows_at(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Fingerprint the windows of ``width`` features starting at each offset in ``starts``."""
        bit_counts = self._running.take(starts + width, axis=0)
        bit_counts -= self._running.take(starts, axis=0)
        return self._majority(bit_counts, width)

    def _majority(self, bit_counts: np.ndarray, width: int) -> np.ndarray:
        return np.packbits(bit_counts.view(self._counter).ravel() > width // 2).view(
            np.uint64
        )


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a query.

    Uses multi-index hashing (Norouzi, Punjani and Fleet, 2012): matching fingerprints differ by at
    most ``radius // BLOCKS`` bits in at least one block. Each block is indexed under all values
    within that distance, so a query needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = self.flips(radius)
        self._tables = []
        for block in fingerprints.view(np.uint16).reshape(-1, BLOCKS).T:
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=1 << BLOCK_BITS)
            entries = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append(
                [a.astype(np.int32) for a in (sizes, sizes_to_bounds(sizes), entries)]
            )

    @staticmethod
    def flips(radius: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``radius // BLOCKS`` bits of a block."""
        masks = np.arange(1 << BLOCK_BITS, dtype=np.uint16)
        return masks[np.bitwise_count(masks) <= radius // BLOCKS]

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching query and stored fingerprint indices. Pairs may repeat."""
        blocks = queries.view(np.uint16).reshape(-1, BLOCKS).T
        for block, (sizes, starts, entries) in zip(blocks, self._tables):
            hit_indices = np.flatnonzero(sizes.take(block))
            keys = block[hit_indices]
            candidate_counts = sizes.take(keys)
            for batch in slices(candidate_counts, _COMPARISON_BATCH_SIZE):
                query_indices = np.repeat(hit_indices[batch], candidate_counts[batch])
                stored_indices = entries.take(
                    concat_ranges(starts.take(keys[batch]), candidate_counts[batch])
                )
                distances = np.bitwise_count(
                    queries.take(query_indices)
                    ^ self._fingerprints.take(stored_indices)
                )
                matches = np.flatnonzero(distances <= self._radius)
                yield query_indices[matches], stored_indices[matches]
