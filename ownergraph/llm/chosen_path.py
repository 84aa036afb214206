"""Candidate generation for the chosen-path set similarity join (Christiani, Pagh, Sivertsen, 2018).

Each tree starts with all sets in its root. Every branch of a node samples a few MinHash tokens, and
the sets that match on them form a child. Similar sets are likely to share a path to any depth,
while dissimilar sets quickly end up in singleton nodes. Small nodes are compared pairwise.
Oversized nodes are split again after removing the sets close to a pivot, which further splitting
would not separate.

The output is *blocks* of candidate sets rather than pairs, each identified by an ``anchor``. Two
sets in a block only need to be compared if at least one of them is ``core``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownergraph.llm.arrays import sizes_to_bounds, unpack
from ownergraph.llm.shingles import TOKEN_TYPE, label_components
from ownergraph.llm.tasks import Batches, Columns, map_batches
from ownergraph.operators.joins import skew_join, union_all
from ownergraph.operators.partitions import coalesce_output
from ownergraph.sources.scratch import MaterializedTable, materialize, save

# For a pair at the similarity threshold, the matching token count falls this many standard
# deviations below the mean about once in a million times.
_STD_DEVIATIONS = 5
# Excluding the sets near its pivot, an oversized node shrinks to about a third or less per level,
# so this depth is enough for a billion sets. Trees still grow deeper if needed.
_PLANNED_DEPTH = 16
_MAX_TREES = 100


@dataclass(frozen=True)
class PathTreeConfig:
    """Configuration for the chosen-path trees.

    ``recall`` is the minimum probability of finding a pair with exactly ``min_percent`` similarity,
    even in deep trees. ``leaf_size`` is the maximum node size for pairwise comparison.
    """

    min_percent: int = 75
    recall: float = 0.999
    tokens: int = 128
    tokens_per_branch: int = 3
    leaf_size: int = 200

    def __post_init__(self):
        if not (0 < self.min_percent <= 100 and self.leaf_size > 1):
            raise ValueError(
                "min_percent must be from 1 to 100, and a leaf must hold two sets"
            )

    @property
    def branches(self) -> int:
        """The branching factor at which a pair at the threshold shares two children on average."""
        return math.ceil(2 / (self.min_percent / 100) ** self.tokens_per_branch)

    @property
    def trees(self) -> int:
        """The minimum number of independent trees needed to achieve ``recall``."""
        similarity = self.min_percent / 100
        match_counts = np.arange(self.tokens + 1)
        binomial_coeffs = np.array(
            [math.comb(self.tokens, n) for n in match_counts], float
        )
        match_probs = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (self.tokens - match_counts)
        )
        collision_probs = (match_counts / self.tokens) ** self.tokens_per_branch
        survival_probs = np.ones(len(match_counts))
        for _ in range(_PLANNED_DEPTH):
            survival_probs = 1 - (1 - collision_probs * survival_probs) ** self.branches
        for num_trees in range(1, _MAX_TREES + 1):
            if match_probs @ (1 - survival_probs) ** num_trees <= 1 - self.recall:
                return num_trees
        raise ValueError(
            "this recall needs longer signatures or fewer tokens in each branch"
        )

    @property
    def reach(self) -> int:
        """The maximum Hamming distance, in tokens, between the signatures of a candidate pair."""
        mismatch_prob = 1 - self.min_percent / 100
        std_dev = math.sqrt(self.tokens * mismatch_prob * (1 - mismatch_prob))
        return math.ceil(self.tokens * mismatch_prob + _STD_DEVIATIONS * std_dev)


def build_candidate_blocks(sets: DataFrame, config: PathTreeConfig) -> DataFrame:
    """Group distinct sets (``id``, ``signature``) into blocks (``anchor``, ``id``, ``core``)."""
    roots = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(config.trees)))
    members = sets.select(roots.alias("node"), "id", "signature")
    is_oversized = F.col("size") > config.leaf_size
    leaves, blocks = [], []
    while True:
        level = _drop_singleton_nodes(
            _expand_to_children(members, config), sets, is_oversized
        )
        leaves.append(level.rows.filter(~is_oversized))
        if not level.metrics["crowded"]:
            break
        dense_blocks, members = _extract_dense_blocks(
            level.rows.filter(is_oversized), config
        )
        blocks.append(dense_blocks)
        sets = members.select("id", "signature").distinct()
    blocks.append(_compare_leaves(union_all(leaves), config))
    return union_all(blocks).groupBy("anchor", "id").agg(F.max("core").alias("core"))


def _signature_token(signature_column: str, index: Column) -> Column:
    return F.substring(
        signature_column, index * TOKEN_TYPE.itemsize + 1, TOKEN_TYPE.itemsize
    )


def _expand_to_children(members: DataFrame, config: PathTreeConfig) -> DataFrame:
    """Assign each member's ``id`` to one child node per branch."""
    branch = F.explode(F.sequence(F.lit(1), F.lit(config.branches)))
    sampled_tokens = [
        _signature_token(
            "signature", F.pmod(F.hash("node", "branch", F.lit(n)), config.tokens)
        )
        for n in range(config.tokens_per_branch)
    ]
    child_id = F.xxhash64("node", "branch", *sampled_tokens)
    return members.withColumn("branch", branch).select(child_id.alias("node"), "id")


def _drop_singleton_nodes(
    members: DataFrame, sets: DataFrame, is_oversized: Column
) -> MaterializedTable:
    """Drop singleton nodes, joining the node ``size`` and signature only to the remaining rows."""
    node_sizes = (
        members.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
    )
    with_signatures = skew_join(
        skew_join(members, node_sizes, "node"), sets.select("id", "signature"), "id"
    )
    return save(coalesce_output(with_signatures), crowded=F.count_if(is_oversized))


def _extract_dense_blocks(
    oversized_nodes: DataFrame, config: PathTreeConfig
) -> tuple[DataFrame, DataFrame]:
    """Return a block around each node's pivot, and the non-core members to split further.

    The pivot is the member with the largest total node size. In a cluster of near-duplicates this
    is the original, so all its nodes produce the same block and the anchor matches most members.
    Core members are within ``reach`` of the pivot. Signature distances satisfy the triangle
    inequality, so all their matches are within the core radius plus ``reach`` of the pivot.
    """
    total_node_sizes = oversized_nodes.groupBy("id").agg(
        F.sum("size").alias("crowding")
    )
    pivot = F.max(F.struct("crowding", "id", "signature"))
    pivots = (
        skew_join(oversized_nodes, total_node_sizes, "id")
        .groupBy("node")
        .agg(pivot["id"].alias("anchor"), pivot["signature"].alias("pivot"))
    )
    token_indices = F.sequence(F.lit(0), F.lit(config.tokens - 1))
    distance = F.size(
        F.filter(
            token_indices,
            lambda i: _signature_token("signature", i) != _signature_token("pivot", i),
        )
    )
    with_distances = (
        skew_join(oversized_nodes, pivots, "node")
        .withColumn("distance", distance)
        .drop("pivot")
    )
    with_distances = materialize(coalesce_output(with_distances)).withColumn(
        "core", F.col("distance") <= config.reach
    )
    core_stats = (
        with_distances.filter("core")
        .groupBy("node")
        .agg(F.max("distance").alias("radius"), F.count("*").alias("core_size"))
    )
    blocks = skew_join(
        with_distances.drop("signature"), core_stats.filter("core_size > 1"), "node"
    )
    blocks = blocks.filter(F.col("distance") <= F.col("radius") + config.reach)
    return blocks.select("anchor", "id", "core"), with_distances.filter("not core")


def _compare_leaves(leaves: DataFrame, config: PathTreeConfig) -> DataFrame:
    """Compare each leaf's signatures pairwise and return the connected components as blocks.

    Two sets are connected if their distance is at most ``reach``. A block's anchor is its minimum
    id, so the same block found in several leaves can be deduplicated.
    """
    num_tokens = config.tokens
    max_distance = config.reach

    def compare_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids, signatures = batch["members"].flatten().flatten()
            signatures = unpack(signatures, TOKEN_TYPE)[0].reshape(-1, num_tokens)
            anchors = np.arange(len(ids))
            for start, end in pairwise(
                sizes_to_bounds(pc.list_value_length(batch["members"])).tolist()
            ):
                leaf = signatures[start:end]
                adjacency = (leaf[:, None] != leaf).sum(
                    axis=2, dtype=np.uint16
                ) <= max_distance
                anchors[start:end] = start + label_components(adjacency)
            matched_indices = np.flatnonzero(np.bincount(anchors)[anchors] > 1)
            yield ids.take(anchors[matched_indices]), ids.take(
                matched_indices
            ), np.ones(len(matched_indices), bool)

    members = F.sort_array(F.collect_list(F.struct("id", "signature"))).alias("members")
    grouped = leaves.groupBy("node").agg(members).drop("node")
    return map_batches(
        grouped, compare_batches, "anchor binary, id binary, core boolean"
    )
