"""Blocking join for candidate pair generation, with oversized blocks salted into tiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.sources.scratch import save

ROWS_PER_TILE = 500


def tiled_join(
    probes: DataFrame,
    indexed: DataFrame,
    on: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. The ``indexed`` rows must be distinct.

    Adaptive query execution detects skew by input size, so it misses a block with a small input
    but a large join output. The indexed rows of such a block are salted into tiles and its probe
    rows are replicated to every tile. All pairs are preserved, and each task's work is bounded by
    roughly ``rows_per_tile`` times its input.
    """
    on = list(on)
    hot_keys = save(
        indexed.groupBy(on)
        .agg(F.ceil(F.count("*") / rows_per_tile).alias("_tiles"))
        .filter(F.col("_tiles") > 1)
    )
    if not hot_keys.count:
        return probes.join(indexed.hint("merge"), on)

    num_tiles = F.coalesce("_tiles", F.lit(1))
    indexed = indexed.join(hot_keys.rows, on, "left").select(
        *indexed.columns,
        (F.pmod(F.xxhash64(*indexed.columns), num_tiles) + 1).alias("_tile"),
    )
    probes = probes.join(hot_keys.rows, on, "left").select(
        *probes.columns, F.explode(F.sequence(F.lit(1), num_tiles)).alias("_tile")
    )
    return probes.join(indexed.hint("merge"), [*on, "_tile"]).drop("_tile")
