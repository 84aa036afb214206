"""Tests that totals built from signed deltas match a full recount despite replays and failures."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ownergraph.llm import token_counts
from ownergraph.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from ownergraph.sources.tables import Batch
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import row_multiset, make_df, collect_rows

COUNTS = "source string, lang string, tokenizer string, n_tokens bigint"


def reference_counts(rows):
    doc_counts = Counter(row[:3] for row in rows)
    token_totals = Counter()
    for row in rows:
        token_totals[row[:3]] += row[3] or 0
    return Counter(
        (*group, doc_counts[group], token_totals[group]) for group in doc_counts
    )


def test_inserts_deletes_and_updates_are_applied_idempotently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_counts, "MERGE_AT_PATHS", 2)
    rng = random.Random(1)
    current_rows = []
    delta_batches = []

    def generate_rows(count):
        choices = ["a", "a", None], ["en", None], ["v1", "v2"], [None, 0, 5, 2**40]
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    for step in range(4):
        inserted, deleted, before, after = (
            generate_rows(20),
            current_rows[:8],
            current_rows[8:13],
            generate_rows(len(current_rows[8:13])),
        )
        current_rows = current_rows[13:] + inserted + after
        inserted, deleted, before, after = (
            make_df(spark, COUNTS, rows) for rows in (inserted, deleted, before, after)
        )
        delta_batches.append(
            build_insert_deltas(inserted)
            .union(build_delete_deltas(deleted))
            .union(build_update_deltas(before, after))
        )
        applied = [
            TokenRollup(spark, tmp_path).commit(deltas, Batch(f"day {n}"))
            for n, deltas in enumerate(delta_batches)
        ]
        assert applied == [False] * step + [True]
        assert row_multiset(TokenRollup(spark, tmp_path).totals()) == reference_counts(
            current_rows
        )


def test_handles_failed_empty_and_out_of_order_batches(spark, tmp_path):
    rollup = TokenRollup(spark, tmp_path)
    counts_df = make_df(spark, COUNTS, [("a", "en", "v1", 5)])
    with pytest.raises(Exception, match="boom"):
        rollup.commit(
            build_delete_deltas(counts_df).filter(
                F.raise_error(F.lit("boom")).isNull()
            ),
            Batch("delete"),
        )
    assert rollup.totals().count() == 0
    assert rollup.commit(build_insert_deltas(counts_df.limit(0)), Batch("nothing"))
    assert rollup.commit(build_delete_deltas(counts_df), Batch("delete"))
    assert collect_rows(rollup.totals()) == [("a", "en", "v1", -1, -5)]
    assert rollup.commit(build_insert_deltas(counts_df), Batch("insert"))
    assert rollup.totals().count() == 0


def test_edge_case_documents_are_counted_and_rolled_up(
    spark, tmp_path, vocabulary, library_ids
):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "long " * 100_000]
    docs = with_conflicting_columns(
        documents(spark, texts), "n_tokens", "n_docs", "tokenizer"
    )
    rollup = TokenRollup(spark, tmp_path)
    rollup.commit(build_insert_deltas(count_tokens(docs, vocabulary)), Batch("load"))
    total = (
        None,
        None,
        vocabulary.name,
        len(texts),
        sum(len(library_ids(t)) for t in texts),
    )
    levels = [(False, False), (False, True), (True, False), (True, True)]
    assert row_multiset(rollup.subtotals()) == Counter(
        (*total, *level) for level in levels
    )
