"""Temporal graph operations on edges with validity intervals.

A *timeline* has integer columns ``src``, ``dst``, ``since`` and ``until`` (exclusive). The rows for
each ``src`` span ``DAWN`` to ``DUSK`` without gaps or overlaps. ``dst`` is null for intervals with
no active edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownergraph.operators.joins import skew_join
from ownergraph.operators.numbering import with_global_position
from ownergraph.sources.scratch import materialize, save

DAWN, DUSK = -(2**63), 2**63 - 1


def select_preferred_edges(edges: DataFrame) -> DataFrame:
    """Build a timeline of each ``src``'s active edge with the lowest ``rank``, then ``dst``.

    Each vertex's interval boundaries are indexed, and each edge is assigned to the few segment tree
    nodes that cover its index range. Each interval looks up only its ancestor nodes, which avoids
    joining many overlapping edges to each other or sorting them in a single task.
    """
    edges = materialize(edges)
    times = F.explode(F.array(F.lit(DAWN), "since", "until", F.lit(DUSK))).alias("time")
    boundaries = with_global_position(
        edges.select("src", times).distinct(), ["src", "time"], "place"
    )
    for time_col, index_col in (("since", "first"), ("until", "end")):
        edges = skew_join(
            edges, boundaries.toDF("src", time_col, index_col), ["src", time_col]
        )
    ranges = save(edges, longest=F.max(F.col("end") - F.col("first")))
    levels = F.explode(
        F.sequence(F.lit(0), F.lit((ranges.metrics["longest"] or 1).bit_length() - 1))
    )

    def get_tree_node(index: Column) -> Column:
        return F.call_function("shiftright", index, F.col("level"))

    low = get_tree_node(F.col("first") - 1) + 1
    high = get_tree_node(F.col("end"))
    segment_tree = (
        ranges.rows.withColumn("level", levels)
        .filter(low < high)
        .withColumn("node", F.explode(F.array(low, high - 1)))
        .groupBy("level", "node")
        .agg(F.min(F.struct("rank", "dst")).alias("best"))
    )
    next_boundaries = boundaries.select("src", "time", F.col("place") - 1).toDF(
        "src", "until", "place"
    )
    intervals = boundaries.withColumnRenamed("time", "since").join(
        next_boundaries, ["place", "src"]
    )
    queries = intervals.withColumn("level", levels).withColumn(
        "node", get_tree_node(F.col("place"))
    )
    by_interval = skew_join(queries, segment_tree, ["level", "node"], "left").groupBy(
        "src", "since", "until"
    )
    return by_interval.agg(F.min("best")["dst"].alias("dst"))


def resolve_roots_over_time(timeline: DataFrame) -> DataFrame:
    """Build a timeline of each chain's root vertex, which is null while the chain leads to a cycle.

    As in ``resolve_roots``, pointer jumping doubles the distance covered in each pass. An interval
    is split wherever the timeline of its current ``dst`` changes.
    """
    is_resolved = F.col("dst").isNull().alias("ended")
    state = save(timeline.select("src", "dst", "since", "until", is_resolved))
    while True:
        successors = state.rows.select("src", "dst", "since", "until", "ended")
        successors = successors.toDF(
            "dst", "next", "next_since", "next_until", "next_ended"
        )
        advanced = skew_join(
            state.rows.filter("not ended"), successors, "dst", "left"
        ).select(
            "src",
            F.coalesce("next", "dst").alias("dst"),
            F.greatest("since", "next_since").alias("since"),
            F.least("until", "next_until").alias("until"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        advanced = advanced.filter("since < until").withColumn("fresh", F.col("ended"))
        updated = (
            state.rows.filter("ended")
            .withColumn("fresh", F.lit(False))
            .unionByName(advanced)
        )
        previous = state
        state = save(updated, fresh=F.count_if("fresh"), ended=F.count_if("ended"))
        previous.discard()
        if not state.metrics["fresh"] or state.metrics["ended"] == state.count:
            root = F.when(F.col("ended"), F.col("dst")).alias("dst")
            return state.rows.select("src", root, "since", "until")


def find_change_points(timeline: DataFrame) -> DataFrame:
    """Return each ``src`` and ``time`` at which ``dst`` changes from ``old`` to ``new``."""
    boundaries = F.stack(
        F.lit(2), "until", "dst", F.lit(None), "since", F.lit(None), "dst"
    )
    return (
        timeline.select("src", boundaries.alias("time", "old", "new"))
        .filter(~F.col("time").isin(DAWN, DUSK))
        .groupBy("src", "time")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~F.equal_null("old", "new"))
    )
