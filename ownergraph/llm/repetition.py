"""Quality filters that reject repetitive texts using a word-level suffix array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ownergraph.llm.arrays import (
    sizes_to_bounds,
    parent_indices,
    reduce_lists,
    to_struct_lists,
)
from ownergraph.llm.suffix_array import find_maximal_repeats
from ownergraph.llm.tasks import add_columns, unique_column_name
from ownergraph.llm.words import Words

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "repeat_chars": "long",
    "longest_repeat": "long",
    "repeat_spans": "array<struct<start: long, end: long>>",
}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    A repeat is a sequence of at least ``min_repeat_words`` words that occurs more than once in a
    text, including overlapping occurrences.

    A text fails the base rules if it has fewer than ``min_words`` words or repeats cover more than
    ``max_word_percent`` of its words. It is also rejected if repeats cover more than
    ``max_char_percent`` of its word characters, or if any repeat exceeds ``max_repeat_words``.
    """

    min_words: int = 10
    min_repeat_words: int = 5
    max_word_percent: int = 20
    max_char_percent: int = 20
    max_repeat_words: int = 200


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics for each full text and a ``kept`` flag, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. ``repeat_spans`` is the union of all
    repeats as zero-based, half-open word ranges; ``n_repeat_words`` and ``repeat_chars`` give its
    size. ``n_symbols`` (``#*$%&|<>``) and ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) are informational and do not affect ``kept``.

    Null and empty texts have no words and are rejected. A metric equal to its threshold passes.
    Rows are evaluated independently, so duplicate rows are preserved and empty input stays empty.
    Columns with the output names are overwritten; all others pass through, including nulls.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    return add_columns(
        docs,
        text_col,
        lambda t: list(map(_compute_metrics(t, rules).get, _METRIC_TYPES)),
        schema,
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``measure_repetition`` marks as kept, with their original columns."""
    kept_col = unique_column_name(docs, "kept")
    flagged = add_columns(
        docs,
        text_col,
        lambda t: [_compute_metrics(t, rules)["kept"]],
        f"{kept_col} boolean",
    )
    return flagged.filter(kept_col).drop(kept_col)


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> dict:
    words = Words.of(texts)
    word_ids, vocabulary = words.distinct()
    text_indices = parent_indices(words.bounds)
    # Offset word ids per text so one suffix array covers the batch without matching across texts.
    starts, ends = find_maximal_repeats(
        text_indices * len(vocabulary) + word_ids, rules.min_repeat_words
    )
    longest_repeat = reduce_lists(
        np.maximum, ends - starts, np.searchsorted(starts, words.bounds)
    )

    is_span_start = np.ones(len(starts) + 1, bool)
    is_span_start[1:-1] = (starts[1:] > ends[:-1]) | (
        text_indices[starts[1:]] != text_indices[starts[:-1]]
    )
    starts = starts[is_span_start[:-1]]
    ends = ends[is_span_start[1:]]
    span_bounds = np.searchsorted(starts, words.bounds)

    char_offsets = sizes_to_bounds(pc.utf8_length(vocabulary).to_numpy()[word_ids])
    n_words = np.diff(words.bounds)
    word_chars = np.diff(char_offsets[words.bounds])
    repeat_words = reduce_lists(np.add, ends - starts, span_bounds)
    repeat_chars = reduce_lists(
        np.add, char_offsets[ends] - char_offsets[starts], span_bounds
    )
    symbol_offsets = np.flatnonzero(_IS_SYMBOL.take(words.data))

    base_failed = (n_words < rules.min_words) | (
        100 * repeat_words > rules.max_word_percent * n_words
    )
    exceeds_char_limit = 100 * repeat_chars > rules.max_char_percent * word_chars
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_bounds)),
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()
        ],
        "n_repeat_words": repeat_words,
        "base_failed": base_failed,
        "kept": ~(
            base_failed | exceeds_char_limit | (longest_repeat > rules.max_repeat_words)
        ),
        "repeat_chars": repeat_chars,
        "longest_repeat": longest_repeat,
        "repeat_spans": to_struct_lists(
            span_bounds,
            start=starts - words.bounds[text_indices[starts]],
            end=ends - words.bounds[text_indices[starts]],
        ),
    }


def _count_duplicate_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
