"""Tests for the suffix array and repetition rules against brute-force implementations."""

import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ownergraph.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)
from ownergraph.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    records,
    with_conflicting_columns,
    split_words,
)


def common_prefix_lengths(suffixes):
    return [len(os.path.commonprefix(pair)) for pair in pairwise([[], *suffixes])]


def reference_metrics(text):
    words = split_words(text)
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    runs = [
        list(run)
        for is_covered, run in groupby(range(len(words)), covered.__contains__)
        if is_covered
    ]
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    max_lcp = max(
        common_prefix_lengths(sorted(words[n:] for n in range(len(words)))), default=0
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": len(words) < 10 or 100 * len(covered) > 20 * len(words),
        "repeat_chars": sum(len(words[n]) for n in covered),
        "longest_repeat": max_lcp if max_lcp >= 5 else 0,
        "repeat_spans": [{"start": run[0], "end": run[-1] + 1} for run in runs],
    }


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats):
    symbols = pattern * repeats
    suffix_array = build_suffix_array(np.array(symbols, np.int64))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda n: symbols[n:]
    )
    expected = common_prefix_lengths([symbols[n:] for n in suffix_array])
    assert (
        build_lcp_array(np.array(symbols, np.int64), suffix_array).tolist() == expected
    )


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "A ", "é\t", "b#\n", "b#\n", "\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, *["one two three four five six"] * 2]
    docs = with_conflicting_columns(documents(spark, texts), "kept", "n_words")
    for text, row in zip(texts, records(measure_repetition(docs)), strict=True):
        assert reference_metrics(text).items() <= row.items()
        assert not (row["kept"] and row["base_failed"]) and row["_0"] == "mine"
    assert measure_repetition(docs.limit(0)).count() == 0


def test_rule_thresholds_are_inclusive(spark):
    def repeat_with_gap(passage, gap_length):
        return [*passage, *[f"f{n:04}" for n in range(gap_length)], *passage]

    texts = [
        repeat_with_gap([f"p{n:04}" for n in range(5)], 40),
        repeat_with_gap([f"p{n:04}" for n in range(5)], 39),
        repeat_with_gap([f"a-much-longer-word-{n}" for n in range(5)], 45),
        repeat_with_gap(prose(1, 20), 1000),
        repeat_with_gap(prose(1, 21), 1000),
        prose(2, 10),
        prose(2, 9),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "kept")
    filtered_df = drop_repetitive(docs, RepetitionRules(max_repeat_words=20))
    assert filtered_df.columns == docs.columns
    assert [(row["doc_id"], row["kept"]) for row in records(filtered_df)] == [
        (n, "mine") for n in (0, 3, 5)
    ]


def test_long_texts_are_measured_without_truncation(spark):
    words = prose(4, 300_000)
    rows = records(
        measure_repetition(documents(spark, [words + words[:7], ["same"] * 100_000]))
    )
    actual = [
        (row["n_repeat_words"], row["longest_repeat"], row["kept"]) for row in rows
    ]
    assert actual == [(14, 7, True), (100_000, 99_999, False)]
