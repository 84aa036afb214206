"""Vertex centrality measures: PageRank and approximate reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.graph.traversal import (
    add_reverse_edges,
    propagate_until_converged,
    propagate_weights,
)
from ownergraph.sources.scratch import materialize, save

# Theta sketches are exact up to 2 ** 11 vertices, with a standard error of 2.2% above that.
REACH_SKETCH_LG_ENTRIES = 11


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each vertex ``id`` with a fixed number of power iterations.

    Dangling vertices distribute their score uniformly. Each iteration therefore adds the same base
    score to every vertex, and the final score sums those base scores, each propagated along the
    edges for the remaining iterations. One traversal from all vertices computes this sum: its
    frontier shrinks as chains end, and no iteration blocks on a global aggregation.
    """
    edges = materialize(edges.select("src", "dst"))
    degrees = save(
        add_reverse_edges(edges)
        .groupBy("src")
        .agg(F.count_if("forward").alias("degree"))
    )
    factor = (damping / F.col("degree")).alias("factor")
    transitions = materialize(
        edges.join(degrees.rows, "src").select("src", "dst", factor)
    )
    seeds = degrees.rows.select("src", F.lit(1.0), F.lit(0)).toDF(
        "id", "weight", "hops"
    )
    walks = propagate_weights(seeds, transitions, iterations)

    # Scores sum to 1, so each base score comes from the mass not retained from earlier iterations.
    mass_by_hops = dict(walks.groupBy("hops").sum("weight").collect())
    base_by_age: list[float] = []
    for _ in range(iterations + 1):
        retained = sum(
            base * mass_by_hops.get(age, 0.0) for age, base in enumerate(base_by_age, 1)
        )
        base_by_age.insert(0, (1 - retained) / max(degrees.count, 1))
    score = F.sum(F.col("weight") * F.lit(base_by_age)[F.col("hops")])
    return seeds.unionByName(walks).groupBy("id").agg(score.alias("score"))


def estimate_reach(edges: DataFrame) -> DataFrame:
    """Estimate how many vertices can ``reach`` each vertex ``id`` that has incoming edges.

    Propagates bounded-size theta sketches along the edges instead of full vertex sets.
    """
    initial_sketches = edges.groupBy(F.col("dst").alias("id")).agg(
        F.theta_sketch_agg(F.col("src").cast("string"), REACH_SKETCH_LG_ENTRIES).alias(
            "value"
        )
    )
    sketches = propagate_until_converged(
        initial_sketches,
        edges,
        lambda column: F.theta_union_agg(column, REACH_SKETCH_LG_ENTRIES),
    )
    return sketches.select("id", F.theta_sketch_estimate("value").alias("reach"))
