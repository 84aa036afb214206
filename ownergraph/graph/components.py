"""Connected components by randomised contraction.

In each pass, every vertex selects its neighbour with the lowest hash and merges into either that
neighbour or the neighbour's own selection, whichever hashes lower. A star collapses in one pass,
and any graph loses a constant fraction of its vertices, so even a long chain takes O(log n) passes.
Based on Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownergraph.graph.traversal import add_reverse_edges
from ownergraph.operators.joins import skew_join
from ownergraph.operators.partitions import coalesce_output
from ownergraph.sources.scratch import MaterializedTable, materialize, save


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each vertex ``id`` with its ``component`` (smallest member id) and component ``size``.

    Edge direction and duplicate edges are ignored. Ids only match when their ``scope`` columns are
    equal and non-null.
    """
    graph = save(_deduplicate_edges(edges, scope))
    mappings: list[MaterializedTable] = []
    while graph.count or not mappings:
        mappings.append(save(_choose_leaders(graph.rows, scope, seed=len(mappings))))
        contracted = graph.rows
        for endpoint in ("src", "dst"):
            contracted = relabel_vertices(
                contracted, endpoint, mappings[-1].rows, "leader", scope
            )
        contracted = contracted.filter(F.col("src") != F.col("dst"))
        previous = graph
        graph = save(_deduplicate_edges(contracted, scope))
        previous.discard()

    # Compose the mappings in reverse order, because the later ones are smaller.
    leaders = mappings[-1].rows
    for mapping in reversed(mappings[:-1]):
        leaders = relabel_vertices(mapping.rows, "leader", leaders, "leader", scope)
    leaders = materialize(coalesce_output(leaders))
    for table in (graph, *mappings):
        table.discard()

    components = leaders.groupBy("leader", *scope).agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    return skew_join(leaders, components, ["leader", *scope]).select(
        *scope, "id", "component", "size"
    )


def relabel_vertices(
    df: DataFrame,
    vertex_col: str,
    mapping: DataFrame,
    label_col: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Replace each id in ``vertex_col`` with its ``label_col`` value in ``mapping``, if any."""
    lookup = mapping.select("id", *scope, label_col).toDF(vertex_col, *scope, "_name")
    joined = skew_join(df, lookup, [vertex_col, *scope], "left")
    return joined.withColumn(vertex_col, F.coalesce("_name", vertex_col)).select(
        *df.columns
    )


def _deduplicate_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    endpoints = [
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    ]
    return coalesce_output(edges.select(*scope, *endpoints).distinct())


def _choose_leaders(edges: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    def rank(vertex_col: str) -> Column:
        return F.xxhash64(F.lit(seed), vertex_col)

    by_vertex = add_reverse_edges(edges).groupBy(F.col("src").alias("id"), *scope)
    choices = by_vertex.agg(F.min_by("dst", rank("dst")).alias("first"))
    candidates = skew_join(
        choices, choices.toDF("first", *scope, "second"), ["first", *scope]
    )
    leader = F.when(rank("first") < rank("second"), F.col("first")).otherwise(
        F.col("second")
    )
    return coalesce_output(candidates.select("id", *scope, leader.alias("leader")))
