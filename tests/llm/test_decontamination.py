"""Tests for SimHash search against brute force and for detection of injected benchmark items."""

import random
from itertools import product

import numpy as np
import pytest

from ownergraph.llm.arrays import random_uint64s
from ownergraph.llm.decontamination import Decontaminator, ItemIndex
from ownergraph.llm.simhash import HammingIndex, SlidingSimHash
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support import make_df

ITEMS = "item_id bigint, text string"


def similarity(item, words):
    def shingles(sequence):
        return {tuple(sequence[n : n + 5]) for n in range(len(sequence) - 4)}

    def weight(shingle_set):
        return sum(len(word) for shingle in shingle_set for word in shingle)

    return weight(shingles(item) & shingles(words)) / weight(shingles(item))


def brute_force_matches(items, texts):
    """Return the best similarity of each matching (text, item) pair by scoring every window."""
    best = {}
    for (t, words), (i, item) in product(enumerate(texts), enumerate(items)):
        if similarity(item, words) >= 0.75:
            width = len(item) + 2 * (len(item) // 4)
            best[t, i] = max(
                similarity(item, words[n : n + width]) for n in range(len(words))
            )
    return {pair: score for pair, score in best.items() if score >= 0.75}


@pytest.mark.parametrize(
    "width, stride", [(1, 1), (8, 3), (255, 7), (301, 50), (2000, 1)]
)
def test_sliding_fingerprints_match_bitwise_majority(width, stride):
    features = random_uint64s(1500)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    votes = [
        bits[n : n + width].sum(axis=0) for n in range(0, len(bits) - width + 1, stride)
    ]
    expected = [int(np.packbits(2 * vote > width).view(np.uint64)[0]) for vote in votes]
    assert SlidingSimHash(features, width).windows(width, stride).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = random.Random(1)
    indexed = random_uint64s(300)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 12)) for n in range(3000)
    ]
    probes = np.tile(indexed, 10) ^ np.array(flip_masks, np.uint64)
    actual = {
        pair
        for part in HammingIndex(indexed, radius).search(probes)
        for pair in zip(*part)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )


def test_detects_exact_copies_at_any_length_and_offset():
    items = [prose(length, length) for length in [*range(5, 70), 400]]
    texts = [
        prose(-n, n % 37) + item + prose(n, n % 3)
        for n, item in enumerate(items * 6, 1000)
    ]
    index = ItemIndex(list(map(" ".join, items)), Decontaminator())
    expected = {(n, n % len(items)): 1.0 for n in range(len(texts))}
    assert index.matches(list(map(" ".join, texts))) == expected


def test_similarity_is_exact_for_edited_and_truncated_copies():
    items = [prose(seed, 20 + seed % 60) for seed in range(600)]
    copies = [
        replace_random_words(item, n % 4, n) if n % 4 else item[: -n % 15 - 15]
        for n, item in enumerate(items)
    ]
    texts = [
        prose(1000 + n, 30) + copy + prose(2000 + n, 30)
        for n, copy in enumerate(copies)
    ]
    expected = {
        (n, n): s for n, s in enumerate(map(similarity, items, texts)) if s >= 0.75
    }

    actual = ItemIndex(list(map(" ".join, items)), Decontaminator()).matches(
        list(map(" ".join, texts))
    )

    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) == len(expected) > 300


@pytest.mark.parametrize("length", [27, 28, 41, 59])
def test_detects_copy_with_middle_edit_at_any_offset(length):
    items = [prose(seed, length) for seed in range(30)]
    mid, texts = length // 2, []
    for n, item in enumerate(items):
        # Apply one synthetic edit: substitute, delete or insert a word.
        copy = item[:mid] + [["new"], [], ["new", item[mid]]][n % 3] + item[mid + 1 :]
        texts += [
            prose(1000 + n, offset) + copy + prose(2000 + n, n % 7)
            for offset in range(12)
        ]
    expected = brute_force_matches(items, texts)

    index = ItemIndex(list(map(" ".join, items)), Decontaminator())

    assert len(expected) == len(texts)
    assert index.matches(list(map(" ".join, texts))) == pytest.approx(expected)


@pytest.mark.parametrize("radius", [0, 7])
def test_scattered_and_repeated_fragments_are_scored_by_best_window(radius):
    rng, texts = random.Random(3), []
    items = [
        prose(seed, 5 + 3 * seed, vocabulary=3 if seed % 4 else 5000)
        for seed in range(20)
    ]
    for n, item in enumerate(items * 6):
        split = rng.randrange(len(item))
        filler = prose(1000 + n, rng.randrange(len(item)))
        fragments = [item[:split], item[split:], item[split // 2 : split], filler]
        texts.append(
            [word for fragment in rng.sample(fragments, 4) for word in fragment]
        )

    index = ItemIndex(list(map(" ".join, items)), Decontaminator(radius=radius))

    assert index.matches(list(map(" ".join, texts))) == pytest.approx(
        brute_force_matches(items, texts)
    )


def test_matches_are_independent_of_other_texts_in_batch():
    items = [prose(seed, 20 + seed % 60) for seed in range(600)]
    texts = [
        " ".join(prose(1000 + n, 30) + replace_random_words(item, 1 + n % 3, n))
        for n, item in enumerate(items)
    ]
    index = ItemIndex(list(map(" ".join, items)), Decontaminator())
    baseline, *shifted = [
        index.matches([" ".join(prose(-1, shift)), *texts]) for shift in range(6)
    ]
    assert shifted == [baseline] * 5


def test_multi_block_index_matches_single_block_and_scans_corpus_once(spark):
    items = [prose(seed, 20 + seed % 60) for seed in range(60)]
    copies = [
        replace_random_words(item, n % 6, n)[n % 5 :]
        for n, item in enumerate(items * 3)
    ]
    texts = [prose(1000 + n, n % 40) + copy for n, copy in enumerate(copies)]
    texts += [prose(2000 + n, 50) for n in range(50)]
    benchmark = make_df(
        spark, ITEMS, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    docs = documents(spark, texts)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_docs = docs.mapInArrow(count_rows, docs.schema)
    multi_block_report = Decontaminator(index_bytes=2 << 20).report(
        instrumented_docs, benchmark
    )

    assert rows_read.value == len(texts)
    expected = records(Decontaminator().report(docs, benchmark))
    assert records(multi_block_report) == expected
    assert 50 < sum(row["contaminated"] for row in expected) < len(copies)


def test_handles_edge_case_rows_with_multi_block_index(spark):
    # The questions are synthetic.
    question = (
        "Which straße leads from the old mill to the harbour, and how long is it?"
    )
    cjk_text = "哪条路从老磨坊通向港口"
    null_id_text = " ".join(prose(1, 30))
    items = [
        (1, question),
        (1, question),
        (2, question),
        (3, cjk_text),
        (None, null_id_text),
        (4, None),
        (5, "one"),
    ]
    reformatted_question = "See: “WHICH STRASSE leads from the old mill\nto the harbour – and how long is it”"
    texts = [
        reformatted_question,
        f"请问{cjk_text}呢",
        prose(2, 200_000) + null_id_text.split(),
        question[:40],
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).union(
        make_df(spark, DOCUMENTS, [(None, null_id_text), (None, null_id_text)])
    )
    docs = with_conflicting_columns(docs, "row", "key", "similarity")

    report = records(
        Decontaminator(index_bytes=60_000).report(docs, make_df(spark, ITEMS, items))
    )
    clean_docs = Decontaminator().drop(docs, make_df(spark, ITEMS, items))

    no_matches = [[]] * (len(texts) - 3)
    assert [row["item_ids"] for row in report] == [
        [1, 2],
        [3],
        [None],
        *no_matches,
        [None],
        [None],
    ]
    assert {(row["contaminated"], row["similarity"]) for row in report} == {
        (True, 1),
        (False, None),
    }
    assert clean_docs.columns == docs.columns
    assert [row["doc_id"] for row in records(clean_docs)] == list(range(3, len(texts)))


def test_empty_tables(spark):
    docs = documents(spark, [prose(1, 20)])
    items = make_df(spark, ITEMS, [(1, "a b c d e f")])
    assert Decontaminator().drop(docs, items.limit(0)).count() == 1
    assert Decontaminator().report(docs.limit(0), items).count() == 0
