"""Exact edit-distance similarity join, implemented as an equi-join.

Each indexed string is split into segments. Up to ``k`` edits affect at most ``k`` segments, so the
rest appear in the edited string, shifted by any preceding insertions and deletions. Each string is
indexed under every combination of ``k`` omitted segments, and a probe generates a key for each
combination and shift. Keys cover most of the string, so false positives are rare. This extends the
partition filter of Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011).

Only hashes are shuffled with the keys. Strings are joined back once, after deduplicating the pairs.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownergraph.operators.blocking import tiled_join
from ownergraph.operators.key_filter import KeyBloomFilter
from ownergraph.sources.scratch import MaterializedTable, save

_LAYOUTS_TYPE = "array<struct<growth: int, kept: array<int>, shifts: array<int>>>"


def edit_distance_join(
    probes: DataFrame,
    probe_column: str,
    indexed: DataFrame,
    indexed_column: str,
    max_distance: int,
    on: Sequence[str] = (),
    segments: int = 5,
) -> DataFrame:
    """Return all distinct row pairs whose strings are at most ``max_distance`` edits apart.

    An edit inserts, deletes or replaces one code point. Rows must also match on the join keys
    ``on``; other column names must differ. The result has both sides' columns and ``distance``.
    Increasing ``segments`` yields more keys and fewer false positives without changing the result.
    """
    segments = max(segments, 2 * max_distance + 1)
    index_keys = save(
        _build_blocking_keys(
            indexed,
            indexed_column,
            on,
            segments,
            _enumerate_layouts(segments, max_distance, (0,)),
        )
    )
    probe_keys = _build_blocking_keys(
        probes,
        probe_column,
        on,
        segments,
        _enumerate_layouts(segments, max_distance, (-1, 0, 1)),
    )
    candidates = tiled_join(
        _bloom_prefilter(probe_keys, index_keys).toDF("_probe", "_key"),
        index_keys.rows.toDF("_filed", "_key"),
        ["_key"],
    )
    pairs = (
        candidates.drop("_key")
        .distinct()
        .join(probes.withColumn("_probe", F.xxhash64(*on, probe_column)), "_probe")
        .join(
            indexed.withColumn("_filed", F.xxhash64(*on, indexed_column)),
            ["_filed", *on],
        )
        .drop("_probe", "_filed")
    )
    distance = F.levenshtein(probe_column, indexed_column, max_distance)
    return pairs.filter(distance >= 0).distinct().withColumn("distance", distance)


def _bloom_prefilter(probe_keys: DataFrame, index_keys: MaterializedTable) -> DataFrame:
    """Use a Bloom filter to drop most unmatched probe keys before the shuffle.

    If the filter is too large to broadcast, skip it and let the join drop them.
    """
    if not KeyBloomFilter.fits(index_keys.count):
        return probe_keys
    return KeyBloomFilter(index_keys.rows.select("_key"), index_keys.count).split(
        probe_keys, "_key"
    )[0]


def _enumerate_layouts(
    segments: int, num_edits: int, length_deltas: Sequence[int]
) -> list[dict]:
    """List the ways to omit ``num_edits`` segments, each resized by one of ``length_deltas``.

    Multiple edits in one segment are treated as one edit each in that segment and its neighbours.
    """
    layouts = set()
    for omitted in combinations(range(segments), num_edits):
        retained = tuple(s for s in range(segments) if s not in omitted)
        for deltas in product(length_deltas, repeat=num_edits):
            shifts = tuple(
                sum(d for index, d in zip(omitted, deltas) if index < s)
                for s in retained
            )
            layouts.add((sum(deltas), retained, shifts))
    return [
        dict(zip(("growth", "kept", "shifts"), layout)) for layout in sorted(layouts)
    ]


def _build_blocking_keys(
    df: DataFrame,
    text_column: str,
    on: Sequence[str],
    segments: int,
    layouts: list[dict],
) -> DataFrame:
    """Return each string's hash and, per layout, a ``_key`` of its length and retained segments."""
    layout = F.col("_layout")
    length = F.col("_length") - layout["growth"]

    def segment_start(segment: Column) -> Column:
        return (length * segment / segments).cast("int")

    def extract_segment(index: int) -> Column:
        segment = layout["kept"][index]
        start = segment_start(segment)
        return F.substring(
            text_column,
            start + layout["shifts"][index] + 1,
            segment_start(segment + 1) - start,
        )

    substrings = map(extract_segment, range(len(layouts[0]["kept"])))
    return (
        df.withColumns(
            {"_length": F.length(text_column), "_text": F.xxhash64(*on, text_column)}
        )
        .withColumn(
            "_layout", F.explode(F.from_json(F.lit(json.dumps(layouts)), _LAYOUTS_TYPE))
        )
        .filter(length >= 0)
        .select(
            "_text", F.xxhash64(*on, length, layout["kept"], *substrings).alias("_key")
        )
    )
