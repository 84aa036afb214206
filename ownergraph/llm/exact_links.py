"""Exact verification of candidate blocks on full shingle sets, without materializing all pairs.

Shingle sets are shuffled into *tiles* of bounded size. Each task compares all sets in a tile and
emits only enough edges to connect the similar ones. Large blocks are first split into slices that
each include the anchor, which connects a group of near-duplicates in linear time. Only the outliers
(members outside the block's largest component) are then compared with the rest, so no edge that
would merge two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownergraph.graph.components import connected_components, relabel_vertices
from ownergraph.llm.arrays import sizes_to_bounds, unpack
from ownergraph.llm.shingles import ShingleSets, label_components
from ownergraph.llm.tasks import Batches, Columns, add_columns, map_batches
from ownergraph.operators.joins import broadcast_if_small, skew_join
from ownergraph.operators.partitions import coalesce_output
from ownergraph.sources.scratch import MaterializedTable, materialize, save

_TILE_ROW_BYTES = 192
# Up to this many slices of outliers, direct comparison is cheaper than pruning by overlap first.
_SLICES_WORTH_A_BOUND = 8


@dataclass(frozen=True)
class SliceSize:
    """Upper limits on the mean size of a slice. A tile contains one or two slices."""

    sets: int = 400
    shingles: int = 500_000

    def slices(self, where: Column) -> Column:
        """Return an aggregate for the number of slices needed by the rows matching ``where``."""
        shingles = F.sum(F.when(where, F.least("n_shingles", F.lit(self.shingles))))
        return F.greatest(
            F.ceil(F.count_if(where) / self.sets), F.ceil(shingles / self.shingles)
        )


def find_verified_components(
    blocks: DataFrame, sets: DataFrame, min_percent: int, size: SliceSize
) -> DataFrame:
    """Return the ``component`` of each ``id`` that has a verified edge.

    ``sets`` must contain ``n_shingles`` and the packed ``shingles`` for every id in ``blocks``.
    """
    members = skew_join(blocks, sets.select("id", "n_shingles"), "id")
    slice_counts = members.groupBy("anchor").agg(
        size.slices(F.lit(True)).alias("slices")
    )
    large_blocks = save(coalesce_output(slice_counts.filter("slices > 1")))
    sliced = blocks.join(large_blocks.rows, "anchor", "left").select(
        "anchor", "id", F.explode(_assigned_slices()).alias("slice")
    )
    tiles = sliced.select(F.struct("anchor", "slice"), "id", "id").toDF(
        "tile", "id", "label"
    )
    components = _compute_components(_link_tiles(tiles, sets, min_percent))
    if not large_blocks.count:
        return components

    labelled = members.join(large_blocks.rows, "anchor", "left_semi").withColumn(
        "label", F.col("id")
    )
    labelled = _flag_outliers(
        relabel_vertices(labelled, "label", components, "component")
    )
    flagged = save(coalesce_output(labelled), strays=F.count_if("stray"))
    members = flagged.rows
    if flagged.metrics["strays"] > _SLICES_WORTH_A_BOUND * size.sets:
        members = materialize(
            coalesce_output(_prune_unmatchable_outliers(flagged, sets, min_percent))
        )
    new_edges = save(
        coalesce_output(
            _link_tiles(_build_outlier_tiles(members, size), sets, min_percent)
        )
    )
    if not new_edges.count:
        return components
    merged = _compute_components(new_edges.rows)
    new_vertices = merged.join(components, "id", "left_anti")
    return relabel_vertices(components, "component", merged, "component").unionByName(
        new_vertices
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialize(coalesce_output(connected_components(edges).drop("size")))


def _slice_index(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("anchor", "id"), num_slices)


def _all_slice_indices(num_slices: Column) -> Column:
    return F.sequence(F.lit(0), num_slices - 1)


def _assigned_slices() -> Column:
    num_slices = F.coalesce("slices", F.lit(1))
    is_anchor = F.col("id") == F.col("anchor")
    return F.when(is_anchor, _all_slice_indices(num_slices)).otherwise(
        F.array(_slice_index(num_slices))
    )


def _flag_outliers(members: DataFrame) -> DataFrame:
    """Add ``stray`` (outside the main component) and ``smallest`` (minimum set size) per block."""
    component_stats = members.groupBy("anchor", "label").agg(
        F.count_if("core").alias("cores"), F.min("n_shingles").alias("smallest")
    )
    block_stats = component_stats.groupBy("anchor").agg(
        F.max(F.struct("cores", "label")).alias("main"),
        F.min("smallest").alias("smallest"),
    )
    is_outlier = F.col("label") != F.col("main.label")
    return (
        skew_join(members, block_stats, "anchor")
        .withColumn("stray", is_outlier)
        .drop("main")
    )


def _prune_unmatchable_outliers(
    members: MaterializedTable, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Drop outliers that share too few shingles with all other components combined.

    That count is an upper bound on an outlier's overlap with any one set, so no edge is lost. In
    linear time, this prunes large groups that only share a long passage, as well as edited copies
    just below the similarity threshold.
    """

    def unpack_shingles(packed: pa.Array) -> Columns:
        hashes, bounds = unpack(packed, np.int64)
        return [pa.ListArray.from_arrays(bounds, hashes)]

    def explode_shingles(df: DataFrame) -> DataFrame:
        df = df.select("id", F.xxhash64("label").alias("class")).distinct()
        joined = sets.join(
            broadcast_if_small(df, members.count * _TILE_ROW_BYTES), "id"
        )
        unpacked = add_columns(
            joined, "shingles", unpack_shingles, "shingles array<long>"
        )
        return unpacked.select("id", "class", F.explode("shingles").alias("shingle"))

    by_shingle = explode_shingles(members.rows).groupBy("shingle")
    mixed = by_shingle.agg((F.min("class") < F.max("class")).alias("mixed")).filter(
        "mixed"
    )
    shared = skew_join(
        explode_shingles(members.rows.filter("stray")), mixed, "shingle", "left_semi"
    )
    max_overlap = F.zeroifnull("count")
    min_union = F.col("n_shingles") + F.greatest("smallest", max_overlap) - max_overlap
    with_counts = skew_join(members.rows, shared.groupBy("id").count(), "id", "left")
    can_match = 100 * max_overlap >= min_percent * min_union
    return with_counts.filter(~F.col("stray") | can_match).drop("count")


def _build_outlier_tiles(members: DataFrame, size: SliceSize) -> DataFrame:
    """Build tiles covering all in-block pairs with different labels and at least one core member.

    The pairs form two grids of slices: core outliers against all members, and the remaining core
    members against non-core outliers.
    """
    is_core = F.col("core")
    is_outlier = F.col("stray")

    def assign_axis(grid: int, is_column: bool, condition: Column) -> Column:
        return F.when(
            condition,
            F.struct(F.lit(grid).alias("grid"), F.lit(is_column).alias("across")),
        )

    axes = F.array(
        assign_axis(0, False, is_core & is_outlier),
        assign_axis(0, True, F.lit(True)),
        assign_axis(1, False, is_core & ~is_outlier),
        assign_axis(1, True, ~is_core & is_outlier),
    )
    assigned = members.select(
        "anchor", "id", "label", "n_shingles", F.inline(F.array_compact(axes))
    )
    is_column = F.col("across")
    grids = assigned.groupBy("anchor", "grid").agg(
        size.slices(~is_column).alias("rows"), size.slices(is_column).alias("columns")
    )
    slice_index = _slice_index(
        F.when(is_column, F.col("columns")).otherwise(F.col("rows"))
    )
    other_indices = _all_slice_indices(
        F.when(is_column, F.col("rows")).otherwise(F.col("columns"))
    )
    cell = F.when(is_column, F.array("other", slice_index)).otherwise(
        F.array(slice_index, "other")
    )
    return (
        skew_join(
            assigned, grids.filter("rows > 0 and columns > 0"), ["anchor", "grid"]
        )
        .withColumn("other", F.explode(other_indices))
        .select(F.struct("anchor", "grid", cell).alias("tile"), "id", "label")
    )


def _link_tiles(tiles: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return edges (``src``, ``dst``) connecting the distinct labels of similar sets per tile."""

    def find_edges(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            labels, shingles = batch["members"].flatten().flatten()
            hashes, bounds = unpack(shingles, np.uint64)
            roots = np.arange(len(labels))
            for start, end in pairwise(
                sizes_to_bounds(pc.list_value_length(batch["members"])).tolist()
            ):
                offsets = bounds[start : end + 1]
                tile = ShingleSets(
                    hashes[offsets[0] : offsets[-1]], offsets - offsets[0]
                )
                roots[start:end] = start + label_components(tile.similar(min_percent))
            root_labels = labels.take(roots)
            is_edge = pc.not_equal(labels, root_labels)
            yield root_labels.filter(is_edge), labels.filter(is_edge)

    saved = save(coalesce_output(tiles))
    joined = sets.join(
        broadcast_if_small(saved.rows, saved.count * _TILE_ROW_BYTES), "id"
    )
    members = F.collect_list(F.struct("label", "shingles")).alias("members")
    grouped = joined.groupBy("tile").agg(members).drop("tile")
    return map_batches(grouped, find_edges, "src binary, dst binary")
