"""Dense core and community detection for bipartite graphs with deduplicated edges.

``src`` and ``dst`` are separate vertex sets, so the same id on each side is a different vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.graph.traversal import add_reverse_edges, propagate_by_threshold
from ownergraph.operators.joins import skew_join
from ownergraph.sources.scratch import materialize, save

# Once a pass retains more than this fraction of the edges, another full rewrite is not worthwhile.
PEEL_SHRINK_THRESHOLD = 0.9


def find_dense_core(
    edges: DataFrame, min_src_degree: int, min_dst_degree: int
) -> DataFrame:
    """Return the largest edge set in which every vertex meets the minimum degree for its side.

    Full passes remove low-degree vertices while the graph shrinks quickly. After that, removals
    propagate incrementally, to avoid rewriting a mostly stable graph at each step of a long chain.
    """
    core = None
    while True:
        for side, min_degree in (("src", min_src_degree), ("dst", min_dst_degree)):
            eligible = (
                edges.groupBy(side)
                .count()
                .filter(F.col("count") >= min_degree)
                .select(side)
            )
            edges = skew_join(edges, eligible, side, "left_semi")
        previous = core
        core = save(edges.select("src", "dst"))
        edges = core.rows
        if previous:
            previous.discard()
            if previous.count == core.count:
                return edges
            if core.count > PEEL_SHRINK_THRESHOLD * previous.count:
                return _peel_incrementally(edges, min_src_degree, min_dst_degree)


def _peel_incrementally(
    edges: DataFrame, min_src_degree: int, min_dst_degree: int
) -> DataFrame:
    """Remove vertices below the minimum degree, cascading to neighbours that drop below it."""
    vertex_ids = {
        side: F.concat(F.lit(side), F.col(side).cast("string"))
        for side in ("src", "dst")
    }
    bidirectional = add_reverse_edges(edges.withColumns(vertex_ids))
    min_degree = F.when(F.max("forward"), min_dst_degree).otherwise(min_src_degree)
    slack = materialize(
        bidirectional.groupBy("dst").agg((F.count("*") - min_degree).alias("spare"))
    )
    weighted = skew_join(bidirectional.drop("forward"), slack, "dst").withColumn(
        "weight", F.lit(1)
    )
    seeds = slack.filter("spare < 0").select(F.col("dst").alias("id"))
    removed = propagate_by_threshold(seeds, weighted, F.col("spare"))
    for vertex_id in vertex_ids.values():
        edges = edges.join(removed, vertex_id == F.col("id"), "left_anti")
    return edges


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Detect communities by label propagation; return ``side``, ``id`` and ``label`` per vertex.

    Each ``src`` vertex starts with its own id as its label. In every iteration, ``dst`` and then
    ``src`` vertices adopt their neighbours' most frequent label. Ties go to the smallest label.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")

    def vote(labels: DataFrame, from_side: str, to_side: str) -> DataFrame:
        label_counts = (
            skew_join(edges, labels, from_side).groupBy(to_side, "label").count()
        )
        top_label = F.min(F.struct(-F.col("count"), "label"))["label"]
        return label_counts.groupBy(to_side).agg(top_label.alias("label"))

    state = save(edges.groupBy("dst").agg(F.min("src").alias("label")))
    for _ in range(iterations - 1):
        previous = state
        state = save(vote(vote(state.rows, "dst", "src"), "src", "dst"))
        previous.discard()

    def with_side(labels: DataFrame, side: str) -> DataFrame:
        return labels.select(
            F.lit(side).alias("side"), F.col(side).alias("id"), "label"
        )

    return with_side(vote(state.rows, "dst", "src"), "src").unionByName(
        with_side(state.rows, "dst")
    )
