"""Language identification for whole texts and for spans of mixed-language texts.

A word's script restricts its candidate languages. Each candidate scores the word by its character
n-grams, and Viterbi decoding with a switch penalty labels the words in context. In scripts written
without spaces, each clause is treated as a word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.llm.arrays import (
    sizes_to_bounds,
    parent_indices,
    reduce_lists,
    to_struct_lists,
    unpack,
)
from ownergraph.llm.scripts import (
    NO_LETTER,
    NUM_SCRIPTS,
    script_table,
    find_unspaced_boundaries,
)
from ownergraph.llm.tasks import Batches, Columns, add_columns, iter_chunks, map_batches
from ownergraph.llm.viterbi import decode_spans
from ownergraph.llm.words import Words
from ownergraph.operators.joins import BROADCAST_LIMIT_BYTES
from ownergraph.sources.scratch import save

UNDETERMINED = "und"
_ORDERS = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 4 << 20
_SPANS_TYPE = "array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A character n-gram classifier with one column per language.

    ``weights`` holds the log-odds of each hashed n-gram relative to the mean over all languages,
    and ``written_in`` is a mask of the candidate languages for each script.
    """

    languages: list[str]
    weights: np.ndarray
    written_in: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        label_col: str = "lang",
        hash_bits: int = 17,
        smoothing: float = 0.02,
        min_script_share: float = 0.02,
    ) -> LanguageIdentifier:
        """Train on the full text of each labelled row, skipping rows with a null text or label.

        N-grams are hashed into ``2 ** hash_bits`` buckets, so model size depends only on the number
        of languages and is checked against the broadcast limit. ``smoothing`` is the weight of the
        cross-language mean in each language's n-gram frequencies. A language is a candidate for
        every script that accounts for at least ``min_script_share`` of its words.
        """
        labelled = docs.select(
            F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("lang")
        )
        totals = save(_count_features(labelled.dropna(), hash_bits))
        num_buckets = 1 << hash_bits
        if (
            totals.rows.select("lang").distinct().count() * 4 * num_buckets
            > BROADCAST_LIMIT_BYTES
        ):
            raise ValueError(
                f"too many values of {label_col} for a model with {hash_bits} hash bits"
            )
        table = totals.rows.toArrow()
        totals.discard()

        languages = sorted(table["lang"].unique().to_pylist())
        columns = pc.index_in(
            table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts = np.zeros((num_buckets + NUM_SCRIPTS, len(languages)))
        counts[table["feature"].to_numpy(), columns] = table["count"].to_numpy()
        counts[[0, num_buckets + NO_LETTER]] = 0
        ngrams, scripts = (
            part / part.sum(axis=0).clip(1) for part in np.split(counts, [num_buckets])
        )
        mean = ngrams.sum(axis=1, keepdims=True) / max(len(languages), 1)
        odds = np.divide(ngrams, mean, out=np.ones_like(ngrams), where=mean > 0)
        # Average over the n-gram orders, since they all cover the same characters.
        weights = np.log((1 - smoothing) * odds + smoothing) / _ORDERS
        written_in = scripts >= min_script_share
        written_in[~written_in.any(axis=1)] = True
        return cls(languages, weights.astype(np.float32), written_in)

    def predict(
        self, docs: DataFrame, text_col: str = "text", switch_penalty: float = 10
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and labelled ``spans``, computed over each full text.

        Span offsets are in code points, end-exclusive. The prediction is the language covering the
        most letters, with ties broken alphabetically. The score, from 0 to 1, is the fraction of
        letters in that language, each weighted by the probability of its span's label.

        Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if
        the model is empty. Returns one row per input row, so duplicates are preserved and empty
        input gives empty output. Existing columns with the output names are overwritten, and only
        the text column is read. No shuffle is required.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        chunk_bytes = _CHUNK_BYTES // max(len(self.languages) // 2, 1)
        schema = f"lang_pred string, score double, spans {_SPANS_TYPE}"
        return add_columns(
            docs,
            text_col,
            lambda texts: model_bc.value._label(texts, switch_penalty),
            schema,
            chunk_bytes,
        )

    def _label(self, texts: pa.Array, penalty: float) -> Columns:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        words = _words(texts)
        codes, vocabulary = words.distinct()
        word_scores, word_letters = self._score_words(vocabulary, penalty)
        alpha_indices = np.flatnonzero(word_letters[codes])
        codes = codes[alpha_indices]
        bounds = np.searchsorted(alpha_indices, words.bounds)
        scores = word_scores.take(codes, axis=0)
        splits, labels = decode_spans(scores, bounds, penalty)

        span_scores = reduce_lists(np.add, scores, splits).astype(float)
        label_scores = np.take_along_axis(span_scores, labels[:, None], axis=1)[:, 0]
        confidence = np.exp(label_scores - np.logaddexp.reduce(span_scores, axis=1))
        span_letters = reduce_lists(np.add, word_letters[codes], splits)
        span_bounds = np.searchsorted(splits[:-1], bounds)
        text_indices = parent_indices(span_bounds)
        votes, weighted_votes = np.zeros((2, len(texts), len(self.languages)))
        np.add.at(votes, (text_indices, labels), span_letters)
        np.add.at(weighted_votes, (text_indices, labels), span_letters * confidence)
        predictions = votes.argmax(axis=1)
        totals = votes.sum(axis=1)

        names = pa.array([*self.languages, UNDETERMINED])
        text_offsets = words.code_points(words.text_bounds[text_indices])
        spans = to_struct_lists(
            span_bounds,
            start=words.code_points(words.starts[alpha_indices[splits[:-1]]])
            - text_offsets,
            end=words.code_points(words.ends[alpha_indices[splits[1:] - 1]])
            - text_offsets,
            lang=names.take(labels),
        )
        text_scores = weighted_votes[np.arange(len(texts)), predictions] / totals.clip(
            1
        )
        return (
            names.take(np.where(totals > 0, predictions, len(self.languages))),
            text_scores,
            spans,
        )

    def _score_words(
        self, words: pa.Array, penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language scores and letter count.

        Candidate scores are clipped to within ``penalty`` of the best, so a single loanword or name
        never forms its own span.
        """
        chars = _NormalizedChars(words)
        hash_bits = len(self.weights).bit_length() - 1
        char_scores = sum(
            self.weights.take(ngrams, axis=0) for ngrams in chars.ngrams(hash_bits)
        )
        script_mask = np.where(self.written_in, 0, -np.inf).astype(np.float32)[
            chars.scripts
        ]
        scores = reduce_lists(np.add, char_scores, chars.bounds) + script_mask
        scores = (
            np.maximum(scores - scores.max(axis=1, keepdims=True), -penalty)
            + script_mask
        )
        return scores, reduce_lists(np.add, chars.is_letter, chars.bounds)


def _words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    return words.cut_at(find_unspaced_boundaries(words.data))


class _NormalizedChars:
    """Code points of lowercased, space-padded words, with non-letters replaced by spaces."""

    def __init__(self, words: pa.Array):
        padded = pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
        points = np.frombuffer(
            unpack(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        scripts = script_table().take(points)
        self.bounds = sizes_to_bounds(pc.utf8_length(padded))
        self.is_letter = scripts != NO_LETTER
        self.scripts = reduce_lists(np.maximum, scripts, self.bounds)
        self._points = np.where(self.is_letter, points, ord(" "))

    def ngrams(self, hash_bits: int) -> Iterator[np.ndarray]:
        """Yield each position's n-gram bucket per order; 0 if it has no letter or crosses words."""
        is_continuation = np.ones(len(self._points), bool)
        is_continuation[self.bounds[:-1]] = False
        hashes = np.ones_like(self._points)
        within_word = True
        has_letter = False
        for offset in range(_ORDERS):
            hashes = (
                hashes ^ hashes >> 15 ^ np.roll(self._points, -offset)
            ) * _HASH_MULTIPLIER
            has_letter = has_letter | np.roll(self.is_letter, -offset)
            yield (hashes >> 32 - hash_bits) * (has_letter & within_word)
            within_word = within_word & np.roll(is_continuation, -offset - 1)


def _count_features(labelled: DataFrame, hash_bits: int) -> DataFrame:
    """Count each ``feature`` per ``lang``. Feature ids are n-gram buckets followed by scripts."""
    num_buckets = 1 << hash_bits

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts_by_lang = defaultdict(lambda: np.zeros(num_buckets + NUM_SCRIPTS))
        for chunk in iter_chunks(batches, "text", 2 * _CHUNK_BYTES):
            for language in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
                codes, words = _words(texts).distinct()
                chars = _NormalizedChars(words)
                word_counts = np.bincount(codes)
                counts = counts_by_lang[language.as_py()]
                char_weights = np.repeat(
                    word_counts.astype(float), np.diff(chars.bounds)
                )
                for ngrams in chars.ngrams(hash_bits):
                    counts[:num_buckets] += np.bincount(
                        ngrams, char_weights, num_buckets
                    )
                counts[num_buckets:] += np.bincount(
                    chars.scripts, word_counts, NUM_SCRIPTS
                )
        for language, counts in counts_by_lang.items():
            features = np.flatnonzero(counts)
            yield [language] * len(features), features, counts[features].astype(
                np.int64
            )

    partial_counts = map_batches(
        labelled, count_partition, "lang string, feature long, count long"
    )
    return partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
