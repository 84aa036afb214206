"""Tests for jump consistent hashing: shard balance, minimal data movement and contiguous slots."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from ownergraph.llm.arrays import random_uint64s
from ownergraph.llm.queries import shard_documents
from ownergraph.llm.sharding import (
    assign_shards,
    jump_hash,
    assign_slots,
    plan_resharding,
    write_shards,
)
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    records,
    with_conflicting_columns,
)
from tests.support import row_multiset, make_df


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 100_000])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = random_uint64s(500)
    assert jump_hash(keys, shards).tolist() == [
        reference_jump_hash(k, shards) for k in keys.tolist()
    ]


def test_shards_are_balanced_and_resharding_minimizes_movement():
    keys = random_uint64s(400_000)
    before = jump_hash(keys, 40)
    after = jump_hash(keys, 50)
    assert np.bincount(before) == pytest.approx(10_000, rel=0.04)
    assert (after[before != after] >= 40).all()
    assert (before != after).mean() == pytest.approx(10 / 50, rel=0.02)


def test_slots_are_contiguous_with_null_and_hot_keys(spark):
    ids = [*range(300), *[7] * 200, None, None]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS, zip(ids)), "shard", "slot", "order", "first"
    )
    rows = assign_slots(assign_shards(docs, 5)).toArrow().to_pylist()

    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_doc[row["doc_id"]].add(row["shard"])
    assert len(rows) == len(ids) and set(slots_by_shard) == set(range(5))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc.values())
    assert {(row["order"], row["first"], row["a.b c"]) for row in rows} == {
        ("mine",) * 3
    }
    assert assign_slots(assign_shards(docs.limit(0), 5)).count() == 0


def test_writes_assigned_shards_and_plans_moves_to_new_shard(spark, tmp_path):
    docs = documents(spark, ["text"] * 400)
    write_shards(docs, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert row_multiset(written_df) == row_multiset(
        assign_shards(docs.repartition(3), 4).select("doc_id", "shard")
    )
    moves = records(plan_resharding(docs, 4, 5))
    assert {row["grown_shard"] for row in moves} == {4} and 50 < len(moves) < 110


def test_sizes_and_checksums_for_edge_case_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = [
        (row["size"], row["text_crc32"])
        for row in records(shard_documents(spark, tmp_path))
    ]
    assert actual == [
        (len(data := (text or "").encode()) + 16, zlib.crc32(data)) for text in texts
    ]
