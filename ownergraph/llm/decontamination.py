"""Benchmark decontamination: find documents containing benchmark items to exclude from training.

A prefix filter first selects candidates: a text can only match an item if it contains one of the
item's prefix shingles. Windows of roughly the item length then slide over each candidate one word
at a time. A near match between window SimHashes locates the item, and the exact weighted overlap of
word shingles verifies it. Edits can push every window outside the Hamming radius, so unless this
finds a complete copy, all passages around the prefix hits are scored.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ownergraph.llm.arrays import sizes_to_bounds, concat_ranges, reduce_lists
from ownergraph.llm.corpus import filter_by_keys, row_key
from ownergraph.llm.simhash import BLOCKS, HammingIndex, SlidingSimHash
from ownergraph.llm.tasks import Batches, Columns, iter_chunks, map_batches
from ownergraph.llm.words import Words, window_hashes
from ownergraph.operators.joins import skew_join, union_all
from ownergraph.sources.scratch import MaterializedTable, read_scratch_tables, save

_WORD_BYTES = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"
# Scripts that are written without spaces. Each character is tokenized as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_FEATURE_WORDS = 2
_CHUNK_BYTES = 1 << 18
# Eight bytes per shingle hash, plus headroom for uneven partitions.
_PREFIX_FILTER_BYTES = 9


@dataclass(frozen=True)
class Decontaminator:
    """Flags documents in which a passage has at least ``min_similarity`` of an item's shingles.

    Shingles are weighted by word length, which downweights runs of function words. A passage is as
    long as the item, plus 25% on each side to allow for insertions. Case, punctuation and Unicode
    compatibility forms are ignored. Every qualifying passage is found regardless of its offset or
    edits; ``radius`` only affects performance. Items shorter than one shingle never match.

    The benchmark is broadcast in blocks, each with an index of at most ``index_bytes`` (or a single
    text). With multiple blocks, the corpus is prefiltered to texts that could match any item, and
    only those are scanned per block. This does not change the result or shuffle any text.

    Null and empty texts never match, and long texts are not truncated. Duplicate rows get the same
    result, duplicate items count once, and null ids are treated as ordinary ids. An empty corpus
    returns an empty result and an empty benchmark flags nothing. Other columns are not read.
    """

    min_similarity: float = 0.75
    shingle_words: int = 5
    radius: int = 7
    index_bytes: int = 64 << 20
    id_column: str = "doc_id"
    text: str = "text"

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's id, ``contaminated`` flag, matched ``item_ids`` and max ``similarity``.

        ``benchmark`` needs ``item_id`` and ``text``. Clean rows have no items and null similarity.
        """
        row_matches = (
            self._matches(docs, benchmark)
            .groupBy("row")
            .agg(
                F.sort_array(F.collect_set(F.struct("item_id")))["item_id"].alias(
                    "item_ids"
                ),
                F.max("similarity").alias("similarity"),
            )
        )
        row_keys = docs.select(row_key(self.id_column, self.text).alias("row"))
        return skew_join(row_keys, row_matches, "row", "left").select(
            F.col("row.id").alias(self.id_column),
            F.col("similarity").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "similarity",
        )

    def drop(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows with all columns unchanged."""
        flagged = save(self._matches(docs, benchmark).select("row").distinct())
        return filter_by_keys(
            docs, row_key(self.id_column, self.text), flagged, "left_anti"
        )

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        key = row_key(self.id_column, self.text)
        texts = docs.select(key.alias("row"), F.col(self.text).alias("text"))
        items = (
            benchmark.select("item_id", "text").filter(F.length("text") > 0).distinct()
        )
        blocks = list(self._blocks(items))
        if len(blocks) == 1:
            return self._scan(texts, blocks[0]).rows
        candidates = self._suspects(texts, items)
        matches = read_scratch_tables(
            [self._scan(candidates.rows, block) for block in blocks]
        )
        candidates.discard()
        return matches

    def _suspects(self, texts: DataFrame, items: DataFrame) -> MaterializedTable:
        """Select texts with any item's prefix shingle, in one pass per ``index_bytes`` of them."""

        def extract_prefixes(batches: Batches) -> Iterator[Columns]:
            for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
                words = tokenize_normalized(chunk["text"].to_pylist())
                weighted = build_weighted_shingles(words, self.shingle_words).values()
                if prefixes := [
                    select_prefix_shingles(*item, self.min_similarity)
                    for item in weighted
                ]:
                    yield [np.concatenate(prefixes).view(np.int64)]

        shingles = save(
            map_batches(
                items.select("text"), extract_prefixes, "shingle long"
            ).distinct()
        )
        num_parts = max(
            math.ceil(shingles.count * _PREFIX_FILTER_BYTES / self.index_bytes), 1
        )
        partitions = (
            shingles.rows.filter(F.pmod("shingle", num_parts) == i)
            for i in range(num_parts)
        )
        candidates = save(
            union_all(self._screen(texts, partition) for partition in partitions)
        )
        shingles.discard()
        return candidates

    def _screen(self, texts: DataFrame, shingles: DataFrame) -> DataFrame:
        # Append a max-value sentinel so that searchsorted always returns a valid index.
        prefixes = np.append(
            shingles.toArrow()["shingle"].to_numpy(), np.iinfo(np.int64).max
        )
        prefixes_bc = texts.sparkSession.sparkContext.broadcast(np.sort(prefixes))

        def prefilter(batches: Batches) -> Iterator[Columns]:
            for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
                words = tokenize_normalized(chunk["text"].to_pylist())
                hashes = window_hashes(words.hashes(), self.shingle_words).view(
                    np.int64
                )
                counts = (np.diff(words.bounds) - self.shingle_words + 1).clip(0)
                hashes = hashes[concat_ranges(words.bounds[:-1], counts)]
                is_hit = (
                    prefixes_bc.value.take(np.searchsorted(prefixes_bc.value, hashes))
                    == hashes
                )
                hits = reduce_lists(np.add, is_hit, sizes_to_bounds(counts))
                yield chunk.filter(pa.array(hits > 0)).columns

        return map_batches(texts, prefilter, texts.schema)

    def _blocks(self, items: DataFrame, depth: int = 0) -> Iterator[DataFrame]:
        """Recursively hash-partition the items until each block's measured size fits the limit."""
        # Each word takes at least two bytes and starts two windows (one per size) and a prefix shingle.
        cost_per_byte = 4 * BLOCKS * len(HammingIndex.flips(self.radius)) + 40
        text_hash = F.xxhash64(F.lit(depth), "text")
        saved = save(
            items,
            size=F.sum(F.octet_length("text")),
            varied=F.min(text_hash) < F.max(text_hash),
        )
        size_ratio = (saved.metrics["size"] or 0) * cost_per_byte / self.index_bytes
        if size_ratio > 1 and saved.metrics["varied"]:
            num_parts = min(math.ceil(1.25 * size_ratio), saved.count)
            for i in range(num_parts):
                block = saved.rows.filter(F.pmod(text_hash, num_parts) == i)
                yield from self._blocks(block, depth + 1)
        elif saved.count or not depth:
            yield saved.rows

    def _scan(self, texts: DataFrame, block: DataFrame) -> MaterializedTable:
        items = block.toArrow()
        index = ItemIndex(items["text"].to_pylist(), self)
        index_bc = texts.sparkSession.sparkContext.broadcast(
            (index, items["item_id"].to_pylist())
        )

        def find_matches(batches: Batches) -> Iterator[Columns]:
            local_index, item_ids = index_bc.value
            for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
                if scores := local_index.matches(chunk["text"].to_pylist()):
                    rows = chunk["row"].take([row for row, _ in scores])
                    yield rows, [item_ids[item] for _, item in scores], list(
                        scores.values()
                    )

        similarity = StructField("similarity", DoubleType())
        schema = StructType([texts.schema["row"], block.schema["item_id"], similarity])
        matches = save(map_batches(texts, find_matches, schema))
        index_bc.unpersist()
        return matches


class ItemIndex:
    """Index of the SimHash windows, weighted shingles and prefix shingles of a block of items.

    Item lengths are rounded down to a geometric sequence of *spans*. The window length is 75% of
    the span, and every window of an item is indexed. Each item is also indexed under the next
    shorter span, whose windows can match between edits and within truncated copies.
    """

    def __init__(self, items: Sequence[str], settings: Decontaminator):
        self._settings = settings
        words = tokenize_normalized(items)
        hashes = words.hashes()
        size = settings.shingle_words
        self._lengths = np.diff(words.bounds)
        self._shingles = build_weighted_shingles(words, size)
        entries_by_span = defaultdict(list)
        for item in self._shingles:
            start, end = words.bounds[item : item + 2].tolist()
            hasher = SlidingSimHash(
                window_hashes(hashes[start:end], _FEATURE_WORDS), end - start
            )
            for span in _span_lengths(size, end - start)[-2:]:
                simhashes, offsets = np.unique(
                    hasher.windows(_window_size(span)), return_index=True
                )
                entries_by_span[span].append(
                    (simhashes, np.full(len(simhashes), item), offsets)
                )

        self._by_span = {}
        for span, entries in entries_by_span.items():
            simhashes, item_indices, offsets = map(np.concatenate, zip(*entries))
            self._by_span[span] = (
                HammingIndex(simhashes, settings.radius),
                item_indices,
                offsets,
            )

        prefixes = [
            select_prefix_shingles(*item, settings.min_similarity)
            for item in self._shingles.values()
        ]
        shingles = np.concatenate([np.zeros(0, np.uint64), *prefixes])
        item_indices = np.repeat(
            np.fromiter(self._shingles, np.int64), list(map(len, prefixes))
        )
        order = np.argsort(shingles)
        self._telltales = shingles[order]
        self._telltale_items = item_indices[order]

    def matches(self, texts: Sequence[str | None]) -> dict[tuple[int, int], float]:
        """Return the similarity of each matching (text index, item index) pair."""
        words = tokenize_normalized(texts)
        size = self._settings.shingle_words
        hashes = words.hashes()
        shingles = window_hashes(hashes, size)
        prefix_hits = self._sightings(shingles, words.bounds)
        if not prefix_hits:
            return {}
        candidate_texts = np.unique([text for text, _ in prefix_hits])
        scores: dict[tuple[int, int], float] = {}
        for text, item, start in self._candidates(
            hashes, words.bounds, candidate_texts
        ):
            if (text, item) not in prefix_hits or scores.get((text, item)) == 1:
                continue
            length = self._lengths[item]
            passage = np.array([start - length // 4, start + length + length // 4])
            first, last = passage.clip(words.bounds[text], words.bounds[text + 1])
            scores[text, item] = self._similarity(item, hashes[first:last])
        for (text, item), positions in prefix_hits.items():
            if scores.get((text, item)) != 1:
                text_shingles = shingles[
                    words.bounds[text] : words.bounds[text + 1] - size + 1
                ]
                scores[text, item] = self._best_similarity(
                    item, text_shingles, np.array(positions)
                )
        return {
            pair: s for pair, s in scores.items() if s >= self._settings.min_similarity
        }

    def _sightings(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Map each (text, item) pair to the sorted word offsets of its prefix hits in the text."""
        if not len(self._telltales):
            return {}
        starts = np.searchsorted(self._telltales, shingles)
        positions = np.flatnonzero(
            self._telltales.take(starts, mode="clip") == shingles
        )
        text = np.searchsorted(bounds, positions, "right") - 1
        counts = (
            np.searchsorted(self._telltales, shingles[positions], "right")
            - starts[positions]
        )
        counts[positions + self._settings.shingle_words > bounds[text + 1]] = 0
        items = self._telltale_items[concat_ranges(starts[positions], counts)]
        pairs = zip(np.repeat(text, counts).tolist(), items.tolist())
        prefix_hits = defaultdict(list)
        for pair, offset in zip(
            pairs, np.repeat(positions - bounds[text], counts).tolist()
        ):
            prefix_hits[pair].append(offset)
        return prefix_hits

    def _candidates(
        self, hashes: np.ndarray, bounds: np.ndarray, candidate_texts: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text, item, estimated start word) for window matches within the Hamming radius.

        Windows have a stride of one word and never cross text boundaries.
        """
        sizes = np.diff(bounds)[candidate_texts]
        positions = concat_ranges(bounds[candidate_texts], sizes)
        features = window_hashes(hashes[positions], _FEATURE_WORDS)
        hasher = SlidingSimHash(features, max(self._by_span))
        candidates = set()
        for span, (index, item_indices, offsets) in self._by_span.items():
            width = _window_size(span)
            counts = (sizes - _FEATURE_WORDS + 2 - width).clip(0)
            text = np.repeat(candidate_texts, counts)
            starts = concat_ranges(sizes_to_bounds(sizes)[:-1], counts)
            for probes, hits in index.search(hasher.windows_at(starts, width)):
                columns = (
                    text[probes],
                    item_indices[hits],
                    positions[starts[probes]] - offsets[hits],
                )
                candidates.update(zip(*(column.tolist() for column in columns)))
        return candidates

    def _similarity(self, item: int, passage: np.ndarray) -> float:
        shingles, weights = self._shingles[item]
        present = np.isin(
            shingles, window_hashes(passage, self._settings.shingle_words)
        )
        return float(weights[present].sum() / weights.sum())

    def _best_similarity(
        self, item: int, text_shingles: np.ndarray, hits: np.ndarray
    ) -> float:
        """Return the maximum similarity over the passages that cover a position in ``hits``."""
        shingles, weights = self._shingles[item]
        length = self._lengths[item]
        width = length + 2 * (length // 4) - self._settings.shingle_words + 1
        ends = np.minimum(hits + width, len(text_shingles))
        starts = np.maximum(hits - width + 1, np.append(0, ends[:-1]))
        positions = concat_ranges(starts, ends - starts)
        positions = positions[np.isin(text_shingles[positions], shingles)]
        positions = positions[np.argsort(text_shingles[positions], kind="stable")]
        shingle_indices = np.searchsorted(shingles, text_shingles[positions])

        # Count each occurrence only for passages that cover it and start after the previous one.
        range_starts = positions - width + 1
        repeats = np.flatnonzero(shingle_indices[1:] == shingle_indices[:-1]) + 1
        range_starts[repeats] = np.maximum(
            range_starts[repeats], positions[repeats - 1] + 1
        )
        order = np.argsort(np.concatenate([positions + 1, range_starts]), kind="stable")
        deltas = np.concatenate([-weights[shingle_indices], weights[shingle_indices]])[
            order
        ]
        return float(deltas.cumsum().max() / weights.sum())


def tokenize_normalized(texts: Sequence[str | None]) -> Words:
    """Split texts into alphanumeric tokens after NFKC normalization and case folding."""
    folded = [unicodedata.normalize("NFKC", text or "").casefold() for text in texts]
    spaced = pc.replace_substring_regex(
        pa.array(folded, pa.string()), _NON_ASCII_SEPARATOR, " "
    )
    return Words.of(
        pc.replace_substring_regex(spaced, _UNSPACED_SCRIPT_PATTERN, r" \0 "),
        _WORD_BYTES,
    )


def build_weighted_shingles(
    words: Words, size: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return distinct shingles and byte-length weights for texts with at least ``size`` words."""
    hashes = words.hashes()
    byte_offsets = sizes_to_bounds(words.ends - words.starts)
    weighted = {}
    for text, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        if end - start >= size:
            shingles, first = np.unique(
                window_hashes(hashes[start:end], size), return_index=True
            )
            weighted[text] = (
                shingles,
                byte_offsets[start + first + size] - byte_offsets[start + first],
            )
    return weighted


def select_prefix_shingles(
    shingles: np.ndarray, weights: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Select an item's highest-weight shingles until the rest cannot reach ``min_similarity``.

    Every matching text contains at least one of them. Long words are rare, so few other texts do.
    """
    order = np.argsort(weights, kind="stable")
    in_prefix = np.cumsum(weights[order]) / weights.sum() >= min_similarity
    return shingles[order[in_prefix]]


def _span_lengths(min_length: int, max_length: int) -> list[int]:
    spans = [min_length]
    while (next_span := math.ceil(1.5 * spans[-1])) <= max_length:
        spans.append(next_span)
    return spans


def _window_size(span: int) -> int:
    """Return the number of features per window for this span."""
    return math.ceil(0.75 * span) - _FEATURE_WORDS + 1
