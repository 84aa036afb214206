"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import pyarrow as pa
import pytest

from ownergraph.llm import exact_links
from ownergraph.llm.arrays import pack
from ownergraph.llm.chosen_path import PathTreeConfig
from ownergraph.llm.exact_links import SliceSize, find_verified_components
from ownergraph.llm.near_duplicates import NearDuplicateDetector
from ownergraph.llm.queries import near_duplicate_components
from ownergraph.llm.shingles import ShingleSets
from ownergraph.sql import load_sql
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_random_words,
    prose,
    records,
    shingles_of,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    row_multiset,
    make_df,
    collect_rows,
    run_sql,
    sample_dir,
)


def assert_components_match_brute_force(spark, texts, detector=NearDuplicateDetector()):
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    expected = [
        (doc_id, len(shingles_of(text)), component_id, doc_id == component_id)
        for doc_id, (text, component_id) in enumerate(
            zip(texts, brute_force_components(texts))
        )
    ]
    assert (
        sorted(collect_rows(detector.components(documents(spark, texts)))) == expected
    )


def test_threshold_pairs_chains_and_edge_cases_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b\tC", "a B\nc", "a b", "É", "é"]
    for seed in range(60):
        words = prose(seed, 104)
        texts += [words, words[: 79 if seed % 3 else 78]]
    chain = prose(100, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    assert_components_match_brute_force(spark, texts)


def test_node_splitting_and_block_tiling_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_links, "_SLICES_WORTH_A_BOUND", 0)
    base, shared_prefix = prose(1, 120), prose(2, 60)
    texts = [replace_random_words(base, 1 + seed % 4, seed) for seed in range(120)] + [
        base
    ] * 30
    for seed in range(120):
        words = shared_prefix + prose(10 + seed, 5 + seed // 2)
        texts += [words, replace_random_words(words, 2, seed)][: 1 + seed % 2]
    detector = NearDuplicateDetector(
        trees=PathTreeConfig(leaf_size=40), slice_size=SliceSize(sets=30)
    )
    assert_components_match_brute_force(spark, texts, detector)


@pytest.mark.parametrize("slices_worth_a_bound", [0, 100])
def test_tiling_preserves_links_across_slices(spark, monkeypatch, slices_worth_a_bound):
    monkeypatch.setattr(exact_links, "_SLICES_WORTH_A_BOUND", slices_worth_a_bound)
    chain = prose(3, 400)
    texts = [
        " ".join(chain[start : start + 100])
        for start in [*range(0, 100, 10), *range(200, 300, 10)]
    ]
    shingles = ShingleSets.of(pa.array(texts), 5)
    ids = [bytes([n]) for n in range(len(texts))]
    rows = zip(
        ids, shingles.sizes.tolist(), pack(shingles.hashes, shingles.bounds).to_pylist()
    )
    sets_df = make_df(spark, "id binary, n_shingles long, shingles binary", rows)
    block = [(ids[0], set_id, n % 2 == 0) for n, set_id in enumerate(ids)]

    components_df = find_verified_components(
        make_df(spark, "anchor binary, id binary, core boolean", block),
        sets_df,
        75,
        SliceSize(sets=4),
    )

    assert sorted(collect_rows(components_df)) == [
        (set_id, ids[n // 10 * 10]) for n, set_id in enumerate(ids)
    ]


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    long_words = prose(5, 200_000)
    a, b, c = (" ".join(words) for words in (prose(6, 40), prose(7, 40), long_words))
    same_prefix = " ".join(long_words[:150_000] + prose(8, 50_000))
    rows = [
        (None, a),
        (3, a),
        (3, a),
        (4, a + " more"),
        (4, b),
        (None, "alone"),
        (5, None),
        (5, None),
    ]
    rows += [(7, c), (6, "new " + c), (8, same_prefix)]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS, rows), "key", "row", "id", "kept"
    )

    deduplicated_df = NearDuplicateDetector().drop(docs)

    assert deduplicated_df.columns == docs.columns
    expected = [
        (3, a),
        (4, b),
        (5, None),
        (5, None),
        (6, "new " + c),
        (8, same_prefix),
        (None, "alone"),
    ]
    assert [
        (row["doc_id"], row["text"]) for row in records(deduplicated_df)
    ] == expected


def test_empty_input_returns_no_components(spark):
    assert row_multiset(NearDuplicateDetector().components(documents(spark, []))) == {}


def test_tree_count_grows_with_recall_and_unreachable_recall_raises():
    assert PathTreeConfig(recall=0.9).trees < PathTreeConfig(recall=0.9999).trees
    with pytest.raises(ValueError, match="recall"):
        assert PathTreeConfig(recall=0.9999, tokens=8).trees


def test_sample_corpus_matches_reference_sql(spark):
    expected = run_sql(
        sample_dir(), load_sql("near_duplicate_components"), ["documents"]
    )
    assert_same_table(near_duplicate_components(spark, sample_dir()), expected)
