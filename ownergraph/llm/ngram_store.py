"""Corpus n-gram counts, stored as a table of sharded log-frequency Bloom filters.

The store grows with the corpus and is never pruned. If its measured size fits the broadcast
threshold, it is broadcast and texts are scored without a shuffle. Otherwise, each chunk of texts
shuffles its distinct keys to the shards for lookup. Both strategies give the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.llm.arrays import pack, reduce_lists, run_bounds, unpack
from ownergraph.llm.ngrams import (
    LOOKUP_RESULT_DTYPE,
    SHARD_COLUMNS,
    Ngrams,
    Shard,
    partition_by_shard,
)
from ownergraph.llm.tasks import (
    Batches,
    Columns,
    add_columns,
    add_columns_by_group,
    iter_chunks,
    unique_column_name,
    map_batches,
)
from ownergraph.operators.joins import skew_join
from ownergraph.sources.scratch import materialize

BROADCAST_BYTES = 256 << 20
_CHUNK_BYTES = 2 << 20
_KEYS_PER_FLUSH = 4 << 20
_REQUEST_BYTES_PER_TASK = 16 << 20
_SHARD_SCHEMA = "filter binary, tokens binary, counts binary, shard long, n_tokens long, n_distinct long"

# Computes output columns from a batch's n-grams and the lookup results for each n-gram order.
Scorer = Callable[[Ngrams, list[np.ndarray]], Columns]


class NgramStore:
    """N-gram counts in a ``table`` with one row per shard, which can round-trip through Parquet."""

    def __init__(self, table: DataFrame, broadcast_bytes: int = BROADCAST_BYTES):
        sum_exprs = [
            F.zeroifnull(F.sum(name)) for name in ("n_tokens", "n_distinct", "bytes")
        ]
        layout_exprs = [
            F.coalesce(F.max(name), F.lit(1)) for name in ("shards", "order")
        ]
        stats = table.agg(*sum_exprs, *layout_exprs).first()
        self.n_tokens, self.n_distinct, self.size_bytes, self.shards, self.order = stats
        self.table = table
        self._broadcast_bytes = broadcast_bytes

    @classmethod
    def count(
        cls,
        docs: DataFrame,
        order: int = 2,
        bits_per_entry: int = 12,
        text_bytes_per_shard: int = 8 << 20,
        text_col: str = "text",
    ) -> NgramStore:
        """Count all n-grams up to ``order`` in every row, including duplicate rows.

        Tasks pre-aggregate their counts and send one packed row per shard, so a frequent n-gram
        costs no more to shuffle than a rare one. Twelve bits per entry give a false positive rate
        of about 1%.
        """
        texts = docs.select(F.col(text_col).alias("text"))
        total_bytes = texts.agg(
            F.sum(F.zeroifnull(F.octet_length("text")) + 1)
        ).first()[0]
        shards = math.ceil((total_bytes or 1) / text_bytes_per_shard)

        def merge_counts(partial_counts: pa.Table) -> pa.Table:
            return _merge_partial_counts(partial_counts, bits_per_entry)

        count_keys = partial(_count_keys, order, shards)
        partial_counts = map_batches(
            texts, count_keys, "shard long, keys binary, counts binary"
        )
        metadata = {
            "bytes": sum(F.length(name).cast("long") for name in SHARD_COLUMNS),
            "shards": F.lit(shards),
            "order": F.lit(order),
        }
        table = (
            partial_counts.groupBy("shard")
            .applyInArrow(merge_counts, _SHARD_SCHEMA)
            .withColumns(metadata)
        )
        return cls(materialize(table))

    def score(
        self, docs: DataFrame, text_col: str, scorer: Scorer, schema: str
    ) -> DataFrame:
        """Apply ``scorer`` to the n-grams of ``text_col`` and add the columns in ``schema``."""
        if self.size_bytes <= self._broadcast_bytes:
            return self._score_in_place(docs, text_col, scorer, schema)
        return self._score_by_shuffle(docs, text_col, scorer, schema)

    @cached_property
    def _broadcasts(self) -> dict[int, Broadcast]:
        """One broadcast variable per shard, so the driver collects only a few shards at a time."""
        broadcast = self.table.sparkSession.sparkContext.broadcast
        rows = self.table.toLocalIterator()
        return {row["shard"]: broadcast(Shard.from_row(row)) for row in rows}

    def _score_in_place(
        self, docs: DataFrame, text_col: str, scorer: Scorer, schema: str
    ) -> DataFrame:
        broadcasts = self._broadcasts
        shards = self.shards
        order = self.order

        def score_chunk(texts: pa.Array) -> Columns:
            ngrams = Ngrams.of(texts, order)
            keys, inverse_indices = ngrams.distinct()
            results = np.zeros(len(keys), LOOKUP_RESULT_DTYPE)
            shard_ids, bounds = partition_by_shard(keys, shards)
            for shard_id, (start, end) in zip(
                shard_ids.tolist(), pairwise(bounds.tolist())
            ):
                if shard_id in broadcasts:
                    results[start:end] = broadcasts[shard_id].value.answer(
                        keys[start:end]
                    )
            return scorer(ngrams, list(map(results.take, inverse_indices)))

        return add_columns(docs, text_col, score_chunk, schema, _CHUNK_BYTES)

    def _score_by_shuffle(
        self, docs: DataFrame, text_col: str, scorer: Scorer, schema: str
    ) -> DataFrame:
        shards, order = self.shards, self.order
        chunk_col, chunk_count = unique_column_name(docs, "chunk"), 0

        def assign_chunk_id(texts: pa.Array) -> Columns:
            nonlocal chunk_count
            chunk_count += 1
            return [
                np.full(len(texts), TaskContext.get().partitionId() << 32 | chunk_count)
            ]

        def build_requests(rows: pa.Table) -> pa.Table:
            keys, _ = Ngrams.of(rows["text"].combine_chunks(), order).distinct()
            shard_ids, bounds = partition_by_shard(keys, shards)
            chunk_ids = pa.repeat(rows["chunk"][0], len(shard_ids))
            return pa.table(
                {"chunk": chunk_ids, "shard": shard_ids, "keys": pack(keys, bounds)}
            )

        def score_chunk(texts: pa.Array, responses: pa.Table) -> Columns:
            ngrams = Ngrams.of(texts, order)
            results, _ = unpack(
                responses.sort_by("shard")["answers"], LOOKUP_RESULT_DTYPE
            )
            return scorer(ngrams, list(map(results.take, ngrams.distinct()[1])))

        # Materialize the chunk ids so they stay stable across task retries.
        chunked = materialize(
            add_columns(
                docs, text_col, assign_chunk_id, f"{chunk_col} long", _CHUNK_BYTES
            )
        )
        texts = chunked.select(
            F.col(chunk_col).alias("chunk"), F.col(text_col).alias("text")
        )
        requests = texts.groupBy("chunk").applyInArrow(
            build_requests, "chunk long, shard long, keys binary"
        )
        responses = self._reply(materialize(requests)).withColumnRenamed(
            "chunk", chunk_col
        )
        return add_columns_by_group(
            chunked, text_col, responses, chunk_col, score_chunk, schema
        ).drop(chunk_col)

    def _reply(self, requests: DataFrame) -> DataFrame:
        """Serve lookup requests, replicating each shard in proportion to its request volume."""
        num_replicas = F.ceil(F.sum(F.length("keys") + 32) / _REQUEST_BYTES_PER_TASK)
        replica_counts = requests.groupBy("shard").agg(num_replicas.alias("copies"))
        request_batches = (
            skew_join(requests, replica_counts, "shard")
            .groupBy("shard", F.pmod(F.xxhash64("chunk"), "copies").alias("copy"))
            .agg(F.collect_list(F.struct("chunk", "keys")).alias("requests"))
        )
        joined = skew_join(
            request_batches, self.table.select("shard", *SHARD_COLUMNS), "shard", "left"
        )
        return map_batches(
            joined, _serve_lookup_requests, "chunk long, shard long, answers binary"
        )


def _count_keys(order: int, shards: int, batches: Batches) -> Iterator[Columns]:
    """Yield distinct keys and their partial counts, one row per shard on each buffer flush."""

    def flush() -> Columns:
        keys = np.concatenate(buffer)
        buffer.clear()
        keys.sort()
        runs = run_bounds(keys)
        keys = keys[runs[:-1]]
        counts = np.diff(runs).astype(np.uint32)
        shard_ids, bounds = partition_by_shard(keys, shards)
        return shard_ids, pack(keys, bounds), pack(counts, bounds)

    buffer: list[np.ndarray] = []
    for chunk in iter_chunks(batches, "text"):
        ngrams = Ngrams.of(chunk["text"], order)
        buffer += [keys[valid] for keys, valid in zip(ngrams.keys, ngrams.valid())]
        if sum(map(len, buffer)) >= _KEYS_PER_FLUSH:
            yield flush()
    if buffer:
        yield flush()


def _merge_partial_counts(partial_counts: pa.Table, bits_per_entry: int) -> pa.Table:
    keys = unpack(partial_counts["keys"], np.uint64)[0]
    counts = unpack(partial_counts["counts"], np.uint32)[0]
    sort_order = np.argsort(keys)
    runs = run_bounds(keys[sort_order])
    totals = reduce_lists(np.add, counts[sort_order].astype(np.int64), runs)
    shard = Shard.build(keys[sort_order[runs[:-1]]], totals, bits_per_entry)
    stats = {
        "shard": partial_counts["shard"][0].as_py(),
        "n_tokens": int(shard.counts.sum()),
        "n_distinct": len(shard.tokens),
    }
    return pa.Table.from_pylist([shard.to_row() | stats])


def _serve_lookup_requests(batches: Batches) -> Iterator[Columns]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        chunk_ids, packed_keys = row["requests"].values.flatten()
        keys, bounds = unpack(packed_keys, np.uint64)
        results = np.zeros(len(keys), LOOKUP_RESULT_DTYPE)
        if row["filter"].is_valid:
            shard = Shard.from_row(
                {name: row[name].as_buffer() for name in SHARD_COLUMNS}
            )
            results = shard.answer(keys)
        yield chunk_ids, pa.repeat(row["shard"], len(chunk_ids)), pack(results, bounds)
