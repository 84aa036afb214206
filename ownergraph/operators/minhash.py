"""Find pairs of texts with similar trigram sets using MinHash LSH banding.

Spark's built-in ``MinHashLSH`` uses one hash per band, which makes nearly all addresses in a city
candidates for each other. This version uses several hashes per band, scaled with table size, and a
bitmap of each set prunes most false positives during pairing. Bands are shuffled once and never
materialized; trigrams are recomputed from the texts for the few remaining pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownergraph.operators.blocking import ROWS_PER_TILE, tiled_join
from ownergraph.operators.joins import broadcast_if_small, estimate_row_bytes
from ownergraph.operators.partitions import repartition_small_input
from ownergraph.session import add_library_to_worker_path
from ownergraph.sources.scratch import save

BANDS_PER_TASK = 1_000_000
_SIGNATURE_TYPE = "struct<size: int, bands: array<bigint>, low: bigint, high: bigint>"
_BUCKET_MEMBER_COLUMNS = ["id", "bucket", "size", "low", "high"]


def choose_lsh_params(
    num_texts: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Choose the band count and hashes per band to meet ``miss_rate`` for pairs at the threshold."""
    hashes_per_band = max(4, math.ceil(math.log10(num_texts + 1)) + 1)
    collision_prob = min(threshold**hashes_per_band, 1 - miss_rate)
    return (
        math.ceil(math.log(miss_rate) / math.log(1 - collision_prob)),
        hashes_per_band,
    )


def find_similar_pairs(
    texts: DataFrame, threshold: float, miss_rate: float = 0.005
) -> DataFrame:
    """Find text pairs within each block with trigram Jaccard similarity of at least ``threshold``.

    ``texts`` has a unique ``id``, a ``block`` and a ``text``. The result has ``id_a`` < ``id_b``
    and the exact ``similarity``, with no false positives. A pair exactly at the threshold is missed
    with probability ``miss_rate``; more similar pairs are missed far less often.
    """
    valid_texts = save(
        texts.filter(F.col("block").isNotNull() & (F.length("text") >= 3))
    )
    bands, hashes_per_band = choose_lsh_params(valid_texts.count, threshold, miss_rate)
    members = _assign_buckets(
        valid_texts.rows, valid_texts.count, bands, hashes_per_band
    )
    candidates = _candidates(members, (1 - threshold) / (1 + threshold))

    for suffix in "ab":
        text_lookup = valid_texts.rows.select(
            *_suffixed_columns(suffix, "id", "block", "text")
        )
        candidates = candidates.join(text_lookup, f"id_{suffix}")
    trigrams = [
        F.regexp_extract_all(f"text_{suffix}", F.lit("(?s)(?=(...))."))
        for suffix in "ab"
    ]
    similarity = F.array_size(F.array_intersect(*trigrams)) / F.array_size(
        F.array_union(*trigrams)
    )
    is_match = (F.col("block_a") == F.col("block_b")) & (similarity >= threshold)
    return candidates.filter(is_match).select(
        "id_a", "id_b", similarity.alias("similarity")
    )


def _suffixed_columns(suffix: str, *names: str) -> list[Column]:
    return [F.col(name).alias(f"{name}_{suffix}") for name in names]


def _assign_buckets(
    texts: DataFrame, count: int, bands: int, hashes_per_band: int
) -> DataFrame:
    """Return one row per text and band, partitioned and locally sorted by ``bucket``.

    Each block is spread over only as many partitions as its size requires. This keeps a text's
    rows adjacent in the shuffle, so their repeated values compress well.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(count * bands / BANDS_PER_TASK))
    partitions_per_block = F.ceil(F.count("*") * num_partitions / max(count, 1)).alias(
        "shares"
    )
    blocks = texts.groupBy("block").agg(partitions_per_block)
    blocks = save(blocks, size=F.sum(estimate_row_bytes(blocks)))
    return (
        repartition_small_input(texts)
        .join(broadcast_if_small(blocks.rows, blocks.metrics["size"]), "block")
        .withColumn("sketch", _sketch(F.col("text"), bands, hashes_per_band))
        .select("id", "block", "shares", "sketch.*")
        .withColumn("band", F.explode_outer("bands"))
        .withColumn("bucket", F.xxhash64("block", "band"))
        .repartition(num_partitions, "block", F.pmod("bucket", "shares"))
        .select(_BUCKET_MEMBER_COLUMNS)
        .sortWithinPartitions("bucket")
    )


def _candidates(members: DataFrame, tolerance: float) -> DataFrame:
    """Return same-bucket pairs whose fraction of differing trigrams may be within ``tolerance``.

    The Hamming distance between two bitmaps is a lower bound on the number of differing trigrams.
    Small buckets are paired within their partition. Oversized buckets go through a tiled join.
    """
    add_library_to_worker_path(members.sparkSession)
    schema = members.withColumn("other", F.col("id")).schema.toNullable()
    max_bucket_size = ROWS_PER_TILE
    local_results = save(
        members.mapInArrow(
            lambda batches: _generate_candidate_pairs(
                batches, tolerance, max_bucket_size
            ),
            schema,
        ),
        pairs=F.count("other"),
    )
    ordered_ids = F.least("id", "other").alias("id_a"), F.greatest("id", "other").alias(
        "id_b"
    )
    pairs = local_results.rows.dropna(subset="other").select(*ordered_ids)
    if local_results.count > local_results.metrics["pairs"]:
        oversized = local_results.rows.filter(F.col("other").isNull())
        sides = [
            oversized.select(
                "bucket", *_suffixed_columns(s, "id", "size", "low", "high")
            )
            for s in "ab"
        ]
        hamming_distance = F.expr(
            "bit_count(low_a ^ low_b) + bit_count(high_a ^ high_b)"
        )
        max_distance = F.ceil((F.col("size_a") + F.col("size_b")) * tolerance)
        is_candidate = (F.col("id_a") < F.col("id_b")) & (
            hamming_distance <= max_distance
        )
        pairs = pairs.union(
            tiled_join(*sides, ["bucket"]).filter(is_candidate).select("id_a", "id_b")
        )
    return pairs.distinct()


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch], tolerance: float, max_bucket_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate (``id``, ``other``) pairs, passing oversized buckets through unpaired."""

    def process_batch(batch: pa.RecordBatch, stop: int) -> Iterator[pa.RecordBatch]:
        buckets, sizes, low, high = (
            batch[name].to_numpy() for name in _BUCKET_MEMBER_COLUMNS[1:]
        )
        # Use unsigned views because NumPy counts the bits of a signed integer's absolute value.
        bitmaps = low.view(np.uint64), high.view(np.uint64)
        _, starts, counts = np.unique(buckets, return_index=True, return_counts=True)
        ends = np.repeat(starts + counts, counts)
        is_oversized = np.repeat(counts > max_bucket_size, counts)[:stop]
        ids, *other_columns = batch.take(np.flatnonzero(is_oversized)).columns
        yield pa.record_batch(
            [ids, *other_columns, pa.nulls(len(ids), ids.type)],
            [*_BUCKET_MEMBER_COLUMNS, "other"],
        )

        rows, index_pairs = np.flatnonzero(~is_oversized), [np.empty((2, 0), np.int64)]
        for offset in range(1, max_bucket_size):
            if not len(rows := rows[rows + offset < ends[rows]]):
                break
            hamming_distance = sum(
                np.bitwise_count(bits[rows] ^ bits[rows + offset]) for bits in bitmaps
            )
            matches = rows[
                hamming_distance
                <= np.ceil((sizes[rows] + sizes[rows + offset]) * tolerance)
            ]
            index_pairs.append((matches, matches + offset))
        ids, other_ids = map(batch["id"].take, np.hstack(index_pairs))
        null_columns = [
            pa.nulls(len(ids), batch[name].type) for name in _BUCKET_MEMBER_COLUMNS[1:]
        ]
        yield pa.record_batch(
            [ids, *null_columns, other_ids], [*_BUCKET_MEMBER_COLUMNS, "other"]
        )

    # The last bucket may span batches. Buffer enough of its rows to detect whether it is oversized.
    buffered = []
    for batch in filter(len, batches):
        (batch,) = (
            pa.Table.from_batches([*buffered, batch]).combine_chunks().to_batches()
        )
        buckets = batch["bucket"].to_numpy()
        stop = max(
            int(np.searchsorted(buckets, buckets[-1])), len(batch) - max_bucket_size - 1
        )
        yield from process_batch(batch, stop)
        buffered = [batch.slice(stop)]
    for batch in buffered:
        yield from process_batch(batch, len(batch))


def _sketch(text: Column, bands: int, hashes_per_band: int) -> Column:
    """Compute a text's distinct trigram count, band hashes and 128-bit trigram bitmap.

    Three 21-bit code points are packed into one bigint, so trigrams are compared without hashing.
    """

    def mix(values: np.ndarray) -> np.ndarray:
        # The SplitMix64 finaliser.
        values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> 31)

    multipliers = (
        mix(np.arange(1, bands * hashes_per_band + 1, dtype=np.uint64)).reshape(
            bands, hashes_per_band
        )
        | 1
    )

    @F.arrow_udf(_SIGNATURE_TYPE)
    def sketch(batch: pa.Array) -> pa.Array:
        trigram_sets = []
        for value in batch.to_pylist():
            code_points = np.frombuffer(value.encode("utf-32-le"), np.uint32).astype(
                np.uint64
            )
            trigram_sets.append(
                np.unique(
                    code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
                )
            )
        offsets = np.cumsum([0, *map(len, trigram_sets)])
        starts = offsets[:-1]
        trigrams = np.concatenate(trigram_sets)
        hashes = mix(trigrams)

        keys = np.zeros((len(trigram_sets), bands), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[:, band] = mix(
                keys[:, band] ^ np.minimum.reduceat(hashes * multiplier, starts)
            )
        bits = np.uint64(1) << (hashes & 63)
        in_high_word = hashes >> 63
        columns = {
            "size": np.diff(offsets).astype(np.int32),
            "bands": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
            "low": np.bitwise_or.reduceat(bits * (1 - in_high_word), starts).view(
                np.int64
            ),
            "high": np.bitwise_or.reduceat(bits * in_high_word, starts).view(np.int64),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return sketch(text)
