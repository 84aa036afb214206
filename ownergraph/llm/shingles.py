"""Word shingle sets with digests, MinHash signatures and exact Jaccard comparison."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ownergraph.llm.arrays import (
    sizes_to_bounds,
    mix64,
    parent_indices,
    random_uint64s,
    concat_ranges,
    reduce_lists,
    run_bounds,
)
from ownergraph.llm.words import Words, window_hashes

TOKEN_TYPE = np.dtype("<u2")
_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, stored as a flat array with offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Extract the distinct shingles of ``shingle_size`` words from each ASCII-lowercased text.

        A shorter text becomes a single shingle. A text with no words gives an empty set.
        """
        words = Words.of(pc.ascii_lower(texts))
        word_counts = np.diff(words.bounds)
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
        )
        starts = sizes_to_bounds(np.maximum(word_counts, shingle_size))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
        hashes = window_hashes(padded, shingle_size)[
            concat_ranges(starts[:-1], shingle_counts)
        ]
        bounds = sizes_to_bounds(shingle_counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        unique_indices = run_bounds(hashes, parent_indices(bounds))[:-1]
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, bounds))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest identifying each set, one per row."""
        halves = [
            reduce_lists(np.add, h, self.bounds)
            for h in (self.hashes, mix64(self.hashes))
        ]
        return np.column_stack(halves)

    def signatures(self, num_permutations: int) -> np.ndarray:
        """Return each set's MinHash signature: the low bits of its minimum hash per permutation."""
        values = (self.hashes >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        signatures = np.empty((len(self.sizes), num_permutations), TOKEN_TYPE)
        for i, multiplier in enumerate(
            random_uint64s(num_permutations).astype(np.uint32) | 1
        ):
            np.multiply(values, multiplier, out=permuted)
            signatures[:, i] = reduce_lists(np.minimum, permuted, self.bounds)
        return signatures

    def similar(self, min_percent: int) -> np.ndarray:
        """Return a pairwise mask of sets whose exact Jaccard similarity reaches ``min_percent``.

        Only off-diagonal entries are meaningful.
        """
        sort_order = np.argsort(self.hashes)
        doc_freqs = np.diff(run_bounds(self.hashes[sort_order]))
        set_indices = parent_indices(self.bounds)[sort_order][
            np.repeat(doc_freqs > 1, doc_freqs)
        ]
        shared_bounds = sizes_to_bounds(doc_freqs[doc_freqs > 1])

        num_sets = len(self.sizes)
        intersections = np.zeros((num_sets, num_sets), np.int64)
        batch_size = max(_MAX_MATRIX_CELLS // num_sets, 1)
        for start in range(0, len(shared_bounds) - 1, batch_size):
            batch_bounds = shared_bounds[start : start + batch_size + 1]
            incidence = np.zeros((num_sets, len(batch_bounds) - 1), np.float32)
            incidence[
                set_indices[batch_bounds[0] : batch_bounds[-1]],
                parent_indices(batch_bounds),
            ] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        return 100 * intersections >= min_percent * (
            self.sizes[:, None] + self.sizes - intersections
        )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex of a small undirected graph with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
