"""Graph traversal and iterative value propagation.

Only the frontier is expanded, and messages are aggregated per vertex before the next hop, so paths
are never enumerated. Several hops run as one Spark query, then are checkpointed to scratch storage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ownergraph.operators.joins import skew_join, union_all
from ownergraph.operators.key_filter import split_by_keys
from ownergraph.operators.lookup import lookup_by_keys
from ownergraph.sources.scratch import (
    MaterializedTable,
    materialize,
    read_scratch_tables,
    save,
)

HOPS_PER_CHECKPOINT = 4


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, with a ``forward`` flag marking the original."""
    endpoints = F.stack(F.lit(2), "src", "dst", F.lit(True), "dst", "src", F.lit(False))
    return edges.select(
        *edges.drop("src", "dst").columns, endpoints.alias("src", "dst", "forward")
    )


def hop(
    frontier: DataFrame,
    edges: DataFrame,
    apart: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> GroupedData:
    """Join each frontier vertex ``id`` to its outgoing edges and group by destination vertex.

    ``apart`` lists additional grouping keys. ``scope`` lists additional join keys, which are also
    included in the grouping.
    """
    messages = skew_join(
        edges, frontier.withColumnRenamed("id", "src"), ["src", *scope]
    )
    return messages.groupBy(F.col("dst").alias("id"), *apart, *scope)


def breadth_first_search(
    seeds: DataFrame,
    edges: DataFrame,
    nearest_only: bool = False,
    max_hops: int | None = None,
) -> DataFrame:
    """Return the minimum ``hops`` from each seed ``origin`` to each reachable vertex ``id``.

    ``seeds`` must be unique by ``id``; each seed reaches itself in 0 hops. With ``nearest_only``,
    each vertex keeps only its nearest seed, with ties broken by the smallest id.
    """
    group_cols = ["origin"]
    hop_aggs = []
    nearest_aggs = [F.min("hops").alias("hops")]
    if nearest_only:
        group_cols = []
        hop_aggs = [F.min("origin").alias("origin")]
        nearest_aggs.append(F.min_by("origin", "hops").alias("origin"))
    checkpoints = [
        save(seeds.select("id", F.col("id").alias("origin"), F.lit(0).alias("hops")))
    ]
    depth = 0
    frontier_size = checkpoints[0].count
    edge_counts = []

    while frontier_size and depth != max_hops:
        # Long chains are rare, so keep pruning while it removes a significant fraction of edges.
        if depth and (len(edge_counts) < 2 or edge_counts[-1] < 0.75 * edge_counts[-2]):
            pruned = _prune_shallow_edges(edges)
            edges = pruned.rows
            edge_counts = [*edge_counts, pruned.count]
        frontier = checkpoints[-1].rows.filter(F.col("hops") == depth)
        frontiers = []
        while len(frontiers) < HOPS_PER_CHECKPOINT and depth != max_hops:
            depth += 1
            frontier = hop(frontier, edges, group_cols).agg(
                *hop_aggs, F.lit(depth).alias("hops")
            )
            frontiers.append(frontier)
        reached = union_all(frontiers).groupBy("id", *group_cols).agg(*nearest_aggs)
        visited = read_scratch_tables(checkpoints)
        if edge_counts:
            visited, _ = split_by_keys(
                visited, edges.select(F.col("dst").alias("id")), edge_counts[-1]
            )
        unvisited = reached.join(visited, ["id", *group_cols], "left_anti")
        checkpoints.append(save(unvisited, frontier=F.count_if(F.col("hops") == depth)))
        frontier_size = checkpoints[-1].metrics["frontier"]
    return read_scratch_tables(checkpoints)


def _prune_shallow_edges(edges: DataFrame) -> MaterializedTable:
    """Keep all edges traversable after ``HOPS_PER_CHECKPOINT`` hops, plus a few false positives."""
    edge_count = edges.count()
    for _ in range(HOPS_PER_CHECKPOINT):
        pruned = save(
            split_by_keys(edges, edges.select(F.col("dst").alias("src")), edge_count)[0]
        )
        edges, edge_count = pruned.rows, pruned.count
    return pruned


def reconstruct_paths(steps: DataFrame) -> DataFrame:
    """Return every step from each ``start`` vertex to each of its goals, numbered by ``step``.

    For each ``src`` and ``goal``, ``steps`` holds the next vertex ``dst`` and the remaining
    ``hops``; other columns describe that step. In the result, ``hops`` is the total path length.
    Each pass appends the known steps of the last vertex reached, so n steps take log n passes.
    """
    first_steps = steps.withColumns({"start": F.col("src"), "step": F.lit(1)})

    def continues_after(step: int) -> Column:
        return (F.col("step") == step) & (F.col("hops") > step)

    checkpoints = [save(first_steps, unfinished=F.count_if(continues_after(1)))]
    prefix_length = 1
    while unfinished_count := checkpoints[-1].metrics["unfinished"]:
        last_steps = checkpoints[-1].rows.filter(continues_after(prefix_length))
        frontier = last_steps.select("start", "goal", "hops", F.col("dst").alias("via"))
        suffixes = (
            read_scratch_tables(checkpoints)
            .drop("hops")
            .withColumnRenamed("start", "via")
        )
        suffixes, _ = split_by_keys(
            suffixes, frontier.select("via", "goal"), unfinished_count
        )
        next_steps = skew_join(frontier, suffixes, ["via", "goal"]).withColumn(
            "step", F.col("step") + prefix_length
        )
        prefix_length *= 2
        checkpoints.append(
            save(
                next_steps.select(*first_steps.columns),
                unfinished=F.count_if(continues_after(prefix_length)),
            )
        )
    return read_scratch_tables(checkpoints)


def propagate_weights(
    seeds: DataFrame, edges: DataFrame, max_hops: int, apart: Sequence[str] = ()
) -> DataFrame:
    """Return the total ``weight`` reaching each vertex ``id`` per ``hops`` count, starting at 1.

    A seed's ``weight`` is multiplied by the ``factor`` of every edge traversed, and walks may
    revisit vertices. ``apart`` lists seed columns to use as additional grouping keys.
    """
    weight_sum = F.sum(F.col("weight") * F.col("factor")).alias("weight")
    frontier, checkpoints = seeds, []
    for first_hop in range(1, max_hops + 1, HOPS_PER_CHECKPOINT):
        last_hop = min(first_hop + HOPS_PER_CHECKPOINT - 1, max_hops)
        frontiers = []
        for depth in range(first_hop, last_hop + 1):
            frontier = hop(frontier, edges, apart).agg(
                weight_sum, F.lit(depth).alias("hops")
            )
            frontiers.append(frontier)
        is_frontier = F.col("hops") == last_hop
        checkpoints.append(save(union_all(frontiers), frontier=F.count_if(is_frontier)))
        if not checkpoints[-1].metrics["frontier"]:
            break
        frontier = checkpoints[-1].rows.filter(is_frontier)
    return read_scratch_tables(checkpoints)


def propagate_until_converged(
    values: DataFrame,
    edges: DataFrame,
    agg_fn: Callable[[str], Column],
    scope: Sequence[str] = (),
    shortcut_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Aggregate the ``value`` of each vertex ``id`` with those of all vertices that reach it.

    ``agg_fn`` must be insensitive to order and duplicates, such as a minimum or a set union. Only
    changed values are propagated. ``shortcut_fn`` can derive additional valid rows from the current
    values to speed up convergence over long paths.
    """
    columns = ["id", *scope, "value"]
    merged_value = agg_fn("value").alias("value")
    change_count = F.count_if("changed")
    state = save(
        values.select(*columns, F.lit(True).alias("changed")), changes=change_count
    )

    while state.metrics["changes"]:
        current = state.rows.select(columns)
        frontier = state.rows.filter("changed").select(columns)
        messages = [shortcut_fn(current)] if shortcut_fn else []
        for _ in range(HOPS_PER_CHECKPOINT):
            frontier = hop(frontier, edges, scope=scope).agg(merged_value)
            messages.append(frontier)
        updated = (
            current.withColumn("before", F.col("value"))
            .unionByName(union_all(messages), allowMissingColumns=True)
            .groupBy("id", *scope)
            .agg(merged_value, F.max("before").alias("before"))
            .select(*columns, (~F.equal_null("value", "before")).alias("changed"))
        )
        previous = state
        state = save(updated, changes=change_count)
        previous.discard()
    return state.rows.select(columns)


def propagate_by_threshold(
    seeds: DataFrame, edges: DataFrame, threshold: float | Column
) -> DataFrame:
    """Run a linear threshold cascade; return each activated vertex ``id`` and activation ``step``.

    A vertex activates once the total ``weight`` of its edges from active vertices exceeds the
    threshold, which may be an edge column. Weights must be non-negative. Seeds must be distinct and
    activate at step 0. Each step looks up the outgoing edges of newly activated vertices and writes
    updated totals only for their destinations.
    """
    edges = materialize(
        edges.withColumn("threshold", F.lit(threshold)), sorted_by=["src"]
    )
    # Use the result type of sum(weight) for running totals so that additions do not widen it again.
    total_type = edges.agg(F.sum("weight")).schema[0].dataType
    initial = seeds.select(
        "id", F.lit(0).cast(total_type).alias("total"), F.lit(0).alias("step")
    )
    updates = [save(initial, fallen=F.count("step"))]

    while frontier_size := updates[-1].metrics["fallen"]:
        frontier = (
            updates[-1].rows.dropna(subset="step").select(F.col("id").alias("src"))
        )
        by_target = lookup_by_keys(edges, frontier, frontier_size).groupBy(
            F.col("dst").alias("id")
        )
        increments = by_target.agg(
            F.sum("weight").alias("gain"), F.max("threshold").alias("threshold")
        )
        total = (F.max("gain") + F.zeroifnull(F.max("total"))).cast(total_type)
        step = F.when(total > F.max("threshold"), len(updates))
        totals = (
            skew_join(read_scratch_tables(updates), increments, "id", "left_semi")
            .unionByName(increments, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                total.alias("total"),
                step.alias("step"),
                F.count("step").alias("fell_before"),
            )
            .filter("fell_before = 0")
            .drop("fell_before")
        )
        updates.append(save(totals, fallen=F.count("step")))
    return read_scratch_tables(updates).select("id", "step").dropna()


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``src`` to its root vertex, given exactly one outgoing edge per ``src``.

    Returns ``src``, the root as ``dst``, and ``hops``; the last two are null if the chain leads to
    a cycle. Pointer jumping doubles the distance in each pass, so n hops take log n passes.
    """
    state = save(
        pointers.select(
            "src", "dst", F.lit(1).alias("hops"), F.lit(False).alias("ended")
        )
    )
    while True:
        successors = state.rows.toDF("dst", "next", "more_hops", "next_ended")
        advanced = skew_join(
            state.rows.filter("not ended"), successors, "dst", "left"
        ).select(
            "src",
            F.coalesce("next", "dst").alias("dst"),
            (F.col("hops") + F.coalesce("more_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        updated = state.rows.filter("ended").unionByName(advanced)
        previous = state
        state = save(updated, ended=F.count_if("ended"))
        previous.discard()
        # Every chain length up to the maximum occurs, so if a pass resolves none, only cycles remain.
        if state.metrics["ended"] in (state.count, previous.metrics.get("ended", 0)):
            break
    resolved_cols = {
        name: F.when(F.col("ended"), F.col(name)) for name in ("dst", "hops")
    }
    return state.rows.withColumns(resolved_cols).drop("ended")
