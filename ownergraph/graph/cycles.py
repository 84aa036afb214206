"""Strongly connected components by trimming and forward-backward colouring.

Trimming removes vertices that have only short walks in one of the two directions, which covers most
of a hierarchy. Colouring then labels each vertex with the lowest-ranked vertex that reaches it and
the lowest-ranked vertex that it reaches. If both are the same vertex, it belongs to that vertex's
component. Vertices in a component share both colours, so edges between differently coloured
vertices are dropped before the next pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.graph.traversal import (
    HOPS_PER_CHECKPOINT,
    add_reverse_edges,
    hop,
    propagate_until_converged,
)
from ownergraph.operators.joins import skew_join, union_all
from ownergraph.sources.scratch import MaterializedTable, materialize, save

# Keep trimming while each pass retains less than this fraction of the edges.
TRIM_SHRINK_THRESHOLD = 0.8


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``ring`` and component ``size`` for every vertex on a cycle.

    ``ring`` is the smallest id in the vertex's strongly connected component. A single-vertex
    component is included only if it has a self-loop.
    """
    edges = materialize(edges.select("src", "dst"))
    is_self_loop = F.col("src") == F.col("dst")
    members = [
        edges.filter(is_self_loop)
        .select("src", "dst", F.lit(False))
        .toDF("id", "head", "shared")
    ]

    graph = _trim(save(edges.filter(~is_self_loop)))
    while graph.count:
        coloured = materialize(_edges_within_colours(graph.rows, seed=len(members)))
        is_resolved = F.col("reached_by") == F.col("reaches")
        new_members = coloured.filter(is_resolved).select("src", "reaches", F.lit(True))
        members.append(new_members.toDF("id", "head", "shared"))
        graph.discard()
        graph = _trim(save(coloured.filter(~is_resolved).select("src", "dst")))

    by_vertex = union_all(members).groupBy("id")
    leaders = materialize(by_vertex.agg(F.max_by("head", "shared").alias("head")))
    components = leaders.groupBy("head").agg(
        F.min("id").alias("ring"), F.count("*").alias("size")
    )
    return skew_join(leaders, components, "head").drop("head")


def _trim(graph: MaterializedTable) -> MaterializedTable:
    while graph.count:
        bidirectional = add_reverse_edges(graph.rows)
        frontier = bidirectional.select(F.col("dst").alias("id"), "forward").distinct()
        for _ in range(HOPS_PER_CHECKPOINT - 1):
            frontier = (
                hop(frontier, bidirectional, scope=["forward"]).count().drop("count")
            )
        candidates = save(
            frontier.groupBy("id").count().filter(F.col("count") == 2).select("id")
        )
        trimmed_edges = graph.rows
        for endpoint in ("src", "dst"):
            trimmed_edges = trimmed_edges.join(
                candidates.rows.toDF(endpoint), endpoint, "left_semi"
            )
        previous, graph = graph, save(trimmed_edges)
        previous.discard()
        candidates.discard()
        if graph.count >= TRIM_SHRINK_THRESHOLD * previous.count:
            break
    return graph


def _edges_within_colours(edges: DataFrame, seed: int) -> DataFrame:
    """Return edges whose endpoints share both colours, added as ``reached_by`` and ``reaches``."""
    bidirectional = add_reverse_edges(edges)
    ranked = F.struct(
        F.xxhash64(F.lit(seed), "id").alias("rank"), F.col("id").alias("vertex")
    )
    initial_colours = (
        bidirectional.select(F.col("src").alias("id"))
        .distinct()
        .select(
            "id",
            F.explode(F.lit([True, False])).alias("forward"),
            ranked.alias("value"),
        )
    )

    def jump_pointers(values: DataFrame) -> DataFrame:
        pointers = values.select("id", "forward", F.col("value.vertex").alias("via"))
        return (
            values.withColumnRenamed("id", "via")
            .join(pointers, ["via", "forward"])
            .drop("via")
        )

    colours = (
        propagate_until_converged(
            initial_colours, bidirectional, F.min, ["forward"], jump_pointers
        )
        .groupBy("id")
        .agg(
            F.max_by("value.vertex", "forward").alias("reached_by"),
            F.min_by("value.vertex", "forward").alias("reaches"),
        )
    )
    colour_cols = ["reached_by", "reaches"]
    with_src_colours = skew_join(edges, colours.toDF("src", *colour_cols), "src")
    return skew_join(
        with_src_colours, colours.toDF("dst", *colour_cols), ["dst", *colour_cols]
    )
