"""An interpolated n-gram language model with counts stored in log-frequency Bloom filters.

A token's probability starts from its add-one smoothed unigram frequency and is interpolated with
its conditional frequency under each longer context. More frequent contexts get more weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ownergraph.llm.arrays import reduce_lists
from ownergraph.llm.bloom import EXPECTED_COUNT
from ownergraph.llm.ngram_store import NgramStore
from ownergraph.llm.ngrams import Ngrams
from ownergraph.llm.tasks import Columns

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double, "
    "perplexity double"
)


@dataclass(frozen=True)
class Smoothing:
    """Interpolation that weights a context of count ``c`` by ``max_weight * c / (c + prior_count)``."""

    max_weight: float = 0.5
    prior_count: float = 100

    def probabilities(
        self, ngrams: Ngrams, levels: list[np.ndarray], total: int
    ) -> np.ndarray:
        """Return each token's probability from the count ``levels`` of the n-grams ending at it."""
        prev_levels = levels[0]
        probs = np.minimum((EXPECTED_COUNT + 1) / total, 1).take(prev_levels)
        weight_per_count = self.max_weight / (EXPECTED_COUNT + self.prior_count)
        for raw_levels, valid in zip(levels[1:], ngrams.valid()[1:]):
            context_levels = np.roll(prev_levels, 1) * valid
            # An n-gram is never more frequent than its parts; capping fixes many false positives.
            prev_levels = np.minimum(
                raw_levels, np.minimum(prev_levels, context_levels)
            )
            probs *= (1 - weight_per_count * EXPECTED_COUNT).take(context_levels)
            probs += weight_per_count.take(context_levels) * EXPECTED_COUNT.take(
                prev_levels
            )
        return probs


def score_texts(
    docs: DataFrame,
    store: NgramStore,
    smoothing: Smoothing = Smoothing(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, the log10 probability of each full text, and its ``perplexity``.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token; null and
    empty texts contain only that token. ``n_known`` counts the tokens seen in training, and
    ``base_score`` is the log10 probability under exact unigram counts with add-one smoothing. A
    store built from an empty table has no known tokens and scores every text 0.

    Returns one row per input row, so duplicates are preserved and empty input gives empty output.
    Existing columns with the output names are overwritten; all others pass through.
    """
    train_tokens = store.n_tokens
    total = store.n_tokens + store.n_distinct + 1

    def score_batch(ngrams: Ngrams, lookups: list[np.ndarray]) -> Columns:
        counts = lookups[0]["count"]
        n_tokens = np.diff(ngrams.bounds)
        probs = smoothing.probabilities(
            ngrams, [lookup["level"] for lookup in lookups], total
        )
        n_known, base_scores, scores = (
            reduce_lists(np.add, values, ngrams.bounds)
            for values in (counts > 0, np.log10((counts + 1) / total), np.log10(probs))
        )
        perplexities = 10 ** (-scores / n_tokens)
        return (
            n_tokens,
            n_known,
            np.full(len(n_tokens), train_tokens),
            base_scores,
            scores,
            perplexities,
        )

    return store.score(docs, text_col, score_batch, _SCORES_SCHEMA)
