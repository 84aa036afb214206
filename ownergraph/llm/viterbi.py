"""Batched Viterbi decoding with a constant penalty for label transitions."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from ownergraph.llm.arrays import sizes_to_bounds, concat_ranges


def decode_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span bounds and labels of each sequence's best path.

    ``scores`` has one row per item and one column per label, and ``bounds`` splits the rows into
    sequences. A path's score is the sum of its item scores minus ``penalty`` per label change.
    Ties are broken by keeping the current label, then by choosing the lowest label.
    """
    relative_scores = _forward_pass(scores, bounds, penalty)
    seq_starts, ends = bounds[:-1], bounds[1:]
    # Flat indices where a label scores below the best by more than the transition penalty.
    breaks = np.concatenate([[-1], np.flatnonzero(relative_scores < -penalty)])
    label_by_start = np.full(len(scores), -1)
    while (active := seq_starts < ends).any():
        seq_starts = seq_starts[active]
        ends = ends[active]
        labels = relative_scores[:, ends - 1].argmax(axis=0)
        offsets = labels * len(scores)
        ends = np.maximum(
            breaks[np.searchsorted(breaks, offsets + ends) - 1] - offsets + 1,
            seq_starts,
        )
        label_by_start[ends] = labels
    span_starts = np.flatnonzero(label_by_start >= 0)
    return np.append(span_starts, len(scores)), label_by_start[span_starts]


def _forward_pass(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Score the best path ending at each label and item, relative to that item's best label.

    Items are laid out in time-major order, longest sequence first, so each step is a single slice.
    """
    sizes = np.diff(bounds)
    active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    step_bounds = sizes_to_bounds(active_counts)
    positions = step_bounds[concat_ranges(0, sizes)] + np.repeat(
        np.argsort(np.argsort(-sizes)), sizes
    )
    trellis = np.empty_like(scores)
    trellis[positions] = scores
    trellis = np.ascontiguousarray(trellis.T)
    previous = np.zeros((scores.shape[1], len(sizes)), scores.dtype)
    for start, end in pairwise(step_bounds.tolist()):
        current = trellis[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    return trellis.take(positions, axis=1)
