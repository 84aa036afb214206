"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from ownergraph.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    mix64,
    pack,
    concat_ranges,
    reduce_lists,
    unpack,
)

# Lookup table of bytes allowed in a word: everything except ASCII whitespace.
NOT_SPACE = ~np.isin(np.arange(256), [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20])
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts. Word ``j`` is ``data[starts[j]:ends[j]]``.

    Text ``i`` starts at byte offset ``text_bounds[i]`` and word index ``bounds[i]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
        """Tokenize each text into maximal runs of ``word_bytes``. Null texts have no words."""
        data, text_bounds = unpack(texts)
        in_word = word_bytes.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            text_bounds,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    def cut_at(self, offsets: np.ndarray) -> Words:
        """Split words at any ``offsets`` that fall inside them. Offsets must be distinct."""
        inside = np.searchsorted(self.starts, offsets) > np.searchsorted(
            self.ends, offsets, "right"
        )
        if not inside.any():
            return self
        starts, ends = (
            np.sort(np.append(old, offsets[inside])) for old in (self.starts, self.ends)
        )
        bounds = np.searchsorted(starts, self.text_bounds)
        return replace(self, starts=starts, ends=ends, bounds=bounds)

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the distinct words."""
        words = pack(self.data[self.in_word], sizes_to_bounds(self.ends - self.starts))
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.view(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(uint64_view[self.starts] & _LOW_BYTES[np.minimum(sizes, 8)])

        long_indices = np.flatnonzero(sizes > 8)
        n_extra_blocks = (sizes[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = uint64_view[self.starts[word_indices] + offsets]
        blocks &= _LOW_BYTES[np.minimum(sizes[word_indices] - offsets, 8)]
        blocks = mix64(mix64(blocks) + offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_indices] += reduce_lists(
            np.add, blocks, sizes_to_bounds(n_extra_blocks)
        )
        return mix64(hashes + sizes.view(np.uint64) * GOLDEN_GAMMA)

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return offsets - np.searchsorted(
            np.flatnonzero((self.data & 0xC0) == 0x80), offsets
        )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by start position."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        windows *= GOLDEN_GAMMA
        windows += hashes[offset : offset + n_windows]
    return mix64(windows)
