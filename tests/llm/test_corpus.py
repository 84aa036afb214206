"""Tests that filtering by key gives the same result for any key count and shuffles few rows."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ownergraph.llm import corpus
from ownergraph.llm.corpus import filter_by_keys, row_key
from ownergraph.operators.joins import BROADCAST_LIMIT_BYTES
from ownergraph.sources.scratch import save
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import row_multiset, make_df, plan_metric

TEXTS = "doc_id bigint, text string"


@pytest.fixture
def keys_too_large(spark, monkeypatch):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr(corpus, "ROW_KEY_BYTES", BROADCAST_LIMIT_BYTES)
    spark.conf.set(conf_key, -1)
    yield
    spark.conf.unset(conf_key)


@pytest.mark.parametrize("key_count", [10, 10**7, 10**10])
def test_result_is_independent_of_key_count(spark, key_count):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "another"),
        (None, None),
        (None, "one"),
    ] * 2
    key_rows = [(0, None), (3, "one"), (None, "one"), (99, "absent")]
    docs = with_conflicting_columns(
        make_df(spark, TEXTS, rows), "key", "key_hash", "_block", "_words"
    )
    key = row_key("doc_id", "text")
    keys = replace(
        save(make_df(spark, TEXTS, key_rows).select(key.alias("row"))), count=key_count
    )

    for how, keep_matches in (("left_semi", True), ("left_anti", False)):
        filtered = filter_by_keys(docs, key, keys, how)
        expected = Counter(row for row in rows if (row in key_rows) == keep_matches)
        assert filtered.columns == docs.columns
        assert row_multiset(filtered.select("doc_id", "text")) == expected


@pytest.mark.parametrize("how, rows", [("left_semi", 1000), ("left_anti", 99_000)])
def test_shuffles_only_prefiltered_rows(spark, keys_too_large, how, rows):
    docs = save(
        spark.range(100_000).selectExpr("id as doc_id", "md5(string(id)) as text")
    ).rows
    key = row_key("doc_id", "text")
    keys = save(docs.filter("doc_id < 1000").select(key.alias("row")))

    filtered = filter_by_keys(docs, key, keys, how)

    assert (
        2000 <= plan_metric(filtered, "ShuffleExchange", "shuffleRecordsWritten") < 6000
    )
    assert filtered.count() == rows
