"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

Each key seeds an increasing pseudorandom sequence of shard ids and is assigned the last one below
the shard count. No lookup table is needed, and adding shards only moves rows into the new shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownergraph.llm.tasks import unique_column_name, prepare_workers
from ownergraph.operators.joins import broadcast_if_small
from ownergraph.operators.numbering import with_global_position
from ownergraph.sources.scratch import materialize_and_clean, save

# Multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)
_BYTES_PER_SHARD_START = 64


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id for each unsigned 64-bit key, in about ``log(num_shards)`` steps."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1) * (2.0**31 / ((keys >> 33) + 1))
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def assign_shards(
    df: DataFrame, num_shards: int, key_col: str = "doc_id", into: str = "shard"
) -> DataFrame:
    """Add a shard id from 0 to ``num_shards - 1`` as column ``into``, without a shuffle.

    Assignment depends only on the key, cast to string, and the shard count. Rows with equal keys
    share a shard, as do all rows with null keys. An existing ``into`` column is overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    prepare_workers(df.sparkSession)

    @F.arrow_udf("int")
    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return df.withColumn(into, compute_shard_ids(_stable_hash(key_col)))


def plan_resharding(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that must move from ``shard`` to ``grown_shard`` when shards are added."""
    sharded = assign_shards(
        assign_shards(df, num_shards, key_col), new_num_shards, key_col, "grown_shard"
    )
    return sharded.filter(F.col("shard") != F.col("grown_shard"))


def assign_slots(sharded: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Add ``slot``, a contiguous zero-based row number per ``shard``, ordered by key hash.

    The sort is range-partitioned, so a shard or even a single hot key can span many tasks. Rows
    with equal or null keys get adjacent slots in unspecified order. Empty input stays empty, and
    an existing ``slot`` column is overwritten.
    """
    hash_col, row_id_col, offset_col = (
        unique_column_name(sharded, name) for name in ("order", "serial", "first")
    )

    def compute_slots() -> DataFrame:
        # Materialize the generated row ids so they stay stable across task retries.
        sort_keys = {
            hash_col: _stable_hash(key_col),
            row_id_col: F.monotonically_increasing_id(),
        }
        staged = save(sharded.drop("slot").withColumns(sort_keys))
        numbered = with_global_position(
            staged.rows, ["shard", hash_col, row_id_col], "slot"
        )
        staged.discard()
        offsets = save(numbered.groupBy("shard").agg(F.min("slot").alias(offset_col)))
        lookup = broadcast_if_small(
            offsets.rows, offsets.count * _BYTES_PER_SHARD_START
        )
        slots = numbered.join(lookup, "shard").withColumn(
            "slot", F.col("slot") - F.col(offset_col)
        )
        return slots.drop(hash_col, row_id_col, offset_col)

    return materialize_and_clean(sharded.sparkSession, compute_slots)


def write_shards(
    df: DataFrame, path: str, num_shards: int, key_col: str = "doc_id"
) -> None:
    """Write the rows as Parquet partitioned by shard. Large shards span multiple files."""
    sharded = assign_shards(df, num_shards, key_col)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _stable_hash(key_col: str) -> Column:
    return F.xxhash64(F.col(key_col).cast("string"))
