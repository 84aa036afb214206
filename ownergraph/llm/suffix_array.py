"""Suffix arrays and longest common prefix (LCP) arrays for integer sequences, in linear memory."""

from __future__ import annotations

import numpy as np

from ownergraph.llm.arrays import run_bounds

_COMPARISON_BATCH_SIZE = 1 << 22


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that are
    still tied, by the rank of the suffix that follows their already sorted prefix.
    """
    suffix_array = np.argsort(symbols)
    ranks = np.zeros(len(symbols) + 1, np.int64)
    tied = np.arange(len(symbols))
    keys = symbols[suffix_array]
    prefix_length = 1
    while len(tied):
        runs = run_bounds(keys)
        sizes = np.diff(runs)
        ranks[suffix_array[tied]] = np.repeat(tied[runs[:-1]] + 1, sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        starts = suffix_array[tied]
        keys = ranks[starts] * len(ranks) + ranks[starts + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[tied], keys, prefix_length = (
            starts[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` and its predecessor.

    Symbols must be non-negative. If both suffixes are preceded by the same symbol, their match
    continues an earlier one and ends at the same position. Only the remaining (irreducible) pairs
    are compared (Karkkainen, Manzini and Puglisi, 2009).
    """
    num_symbols = len(symbols)
    padded = np.append(symbols, -1)
    predecessors = np.full(num_symbols, num_symbols)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    match_ends = np.arange(num_symbols)
    starts = np.flatnonzero(symbols == padded[predecessors])
    starts = starts[padded[starts - 1] != padded[predecessors[starts] - 1]]
    match_length = 1
    while len(starts):
        offsets = match_length + np.arange(
            min(match_length, max(_COMPARISON_BATCH_SIZE // len(starts), 1))
        )
        suffix_symbols = padded.take(starts[:, None] + offsets, mode="clip")
        mismatches = suffix_symbols != padded.take(
            predecessors[starts, None] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        match_ends[starts[has_mismatch]] += match_length + mismatches[
            has_mismatch
        ].argmax(axis=1)
        starts = starts[~has_mismatch]
        match_length = match_length + len(offsets)
    return (np.maximum.accumulate(match_ends) - np.arange(num_symbols))[suffix_array]


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of repeated substrings of at least ``min_length`` symbols.

    The length of the longest repeat at a position is the value of the innermost LCP interval
    containing its suffix. Repeats contained in one that starts earlier are omitted.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = np.append(build_lcp_array(symbols, suffix_array), 0)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero(repeat_lengths >= min_length)
    ends = starts + repeat_lengths[starts]
    maximal_indices = run_bounds(ends)[:-1]
    return starts[maximal_indices], ends[maximal_indices]
