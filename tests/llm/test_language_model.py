"""Tests for the Bloom filter's one-sided error and for model scores against exact n-gram counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ownergraph.llm import ngram_store
from ownergraph.llm.arrays import random_uint64s
from ownergraph.llm.bloom import LogFrequencyFilter
from ownergraph.llm.language_model import Smoothing, score_texts
from ownergraph.llm.ngram_store import NgramStore
from ownergraph.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_dir

END_TOKEN = None


def ngrams_per_token(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = (END_TOKEN, *split_words(text, lower=True), END_TOKEN)
    return [
        [tokens[n - k : n + 1] for k in range(min(order, n + 1))]
        for n in range(1, len(tokens))
    ]


def reference_scores(train_texts, texts, order):
    counts = Counter(
        gram
        for text in train_texts
        for grams in ngrams_per_token(text, order)
        for gram in grams
    )
    unigram_counts = [count for gram, count in counts.items() if len(gram) == 1]
    total = sum(unigram_counts) + len(unigram_counts) + 1
    smoothing = Smoothing()

    def quantised_count(gram):
        return counts[gram] and 1.5 * 2 ** (counts[gram].bit_length() - 1) - 0.5

    def interpolated_prob(grams):
        prob = (quantised_count(grams[0]) + 1) / total
        for gram in grams[1:]:
            if prefix_count := quantised_count(gram[:-1]):
                weight = (
                    smoothing.max_weight
                    * prefix_count
                    / (prefix_count + smoothing.prior_count)
                )
                prob = (
                    weight * quantised_count(gram) / prefix_count + (1 - weight) * prob
                )
        return prob

    for tokens in (ngrams_per_token(text, order) for text in texts):
        yield {
            "n_tokens": len(tokens),
            "n_known": sum(grams[0] in counts for grams in tokens),
            "train_tokens": sum(unigram_counts),
            "base_score": sum(
                math.log10((counts[grams[0]] + 1) / total) for grams in tokens
            ),
            "score": sum(math.log10(interpolated_prob(grams)) for grams in tokens),
        }


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    present, absent = random_uint64s(100_000).reshape(2, -1)
    counts = np.random.default_rng(1).zipf(1.5, len(present))
    exact = np.array([count.bit_length() for count in counts.tolist()])
    bloom = LogFrequencyFilter.of(present, counts, bits_per_entry=12)
    assert (bloom.levels(present) >= exact).all()
    assert (bloom.levels(present) > exact).mean() < 0.02 and (
        bloom.levels(absent) > 0
    ).mean() < 0.02


def test_broadcast_and_shuffle_scoring_match_reference(spark, monkeypatch):
    monkeypatch.setattr(ngram_store, "_REQUEST_BYTES_PER_TASK", 500)
    train_texts = [
        " ".join(prose(seed, 30, vocabulary=12)) for seed in range(40)
    ] + EDGE_CASE_TEXTS * 2
    texts = [
        *train_texts,
        "W1 w2 unseen ONE",
        " ".join(prose(99, 30_000, vocabulary=14)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "chunk", "n_tokens"
    )
    # Use enough bits per entry to avoid Bloom filter false positives.
    store = NgramStore.count(
        documents(spark, train_texts), 3, 20_000, text_bytes_per_shard=900
    )

    broadcast = records(score_texts(docs, store))
    shuffled = records(score_texts(docs, NgramStore(store.table, broadcast_bytes=0)))

    assert shuffled == broadcast and broadcast[0]["chunk"] == "mine"
    for row, expected in zip(
        broadcast, reference_scores(train_texts, texts, 3), strict=True
    ):
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_learned_word_order_has_lower_perplexity(spark):
    rng = random.Random(2)
    phrases = [prose(seed, 6) for seed in range(30)]
    texts = [sum(rng.choices(phrases, k=20), []) for _ in range(200)]
    store = NgramStore.count(documents(spark, texts[1:]))
    held_out = documents(spark, [texts[0], rng.sample(texts[0], 120)])
    original, permuted = records(score_texts(held_out, store))
    assert original["base_score"] == pytest.approx(permuted["base_score"])
    assert original["perplexity"] < permuted["perplexity"] / 10


def test_empty_tables(spark):
    empty_docs = documents(spark, [])
    store = NgramStore.count(empty_docs)
    (row,) = records(score_texts(documents(spark, ["two words"]), store))
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )
    assert score_texts(empty_docs, store).count() == 0


def test_sample_model_trains_on_all_but_held_out_documents(spark):
    rows = records(language_model_scores(spark, sample_dir()))
    train_rows = [row for row in rows if not row["held_out"]]
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in train_rows)
    }
    assert all(row["n_known"] == row["n_tokens"] for row in train_rows)
    assert all(-math.inf < row["score"] < 0 for row in rows) and len(train_rows) < len(
        rows
    )
