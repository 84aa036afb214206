"""Exact k-nearest-neighbour search for low-dimensional vectors.

Space is split recursively, as in a k-d tree, into cells with roughly equal point counts. Searching
a point's own cell gives an upper bound on the distance to its true neighbours. A tree of the cells'
bounding boxes, as in a packed R-tree, is then traversed to find and search every other cell within
that radius. Each task splits its cell further to reduce the number of distance computations.

Splits are chosen from a sample of at most about ``LARGEST_SAMPLE`` points. They only affect load
balancing: the bounding boxes cover all points, so the result does not depend on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownergraph.operators.joins import broadcast_if_small, estimate_row_bytes
from ownergraph.operators.partitions import repartition_small_input
from ownergraph.operators.ranking import top_per_group
from ownergraph.session import add_library_to_worker_path
from ownergraph.sources.scratch import MaterializedTable, materialize, save

BOXES_PER_NODE = 16
PROBES_PER_TASK = 100_000
SAMPLE_PER_CELL, LARGEST_SAMPLE = 32, 1 << 18
_POINTS_PER_LEAF, _PROBES_AT_ONCE = 256, 256
# Tolerance that keeps bounds conservative under floating-point rounding.
_EPSILON = 1e-9


def find_nearest_neighbours(
    points: DataFrame, k: int, cell_size: int = 16_384
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within its ``block``, by Euclidean distance.

    ``points`` has a unique bigint ``id``, a ``block`` and a ``vector`` of up to about ten doubles.
    The result has ``id``, ``neighbour`` and ``distance``. Distance ties are broken by the lowest
    id.
    """
    saved = save(points, dimensions=F.max(F.size("vector")))
    target_cells = min(
        max(saved.count / cell_size, 1), LARGEST_SAMPLE // SAMPLE_PER_CELL
    )
    split_depth = math.ceil(math.log2(target_cells))
    cells = materialize(saved.rows.withColumn("cell", _cell_id(saved, split_depth)))

    local_neighbours = materialize(
        _search_cells(cells.withColumn("radius", F.lit(math.inf)), cells, k)
    )
    radii = local_neighbours.groupBy("id").agg(
        F.when(F.count("*") == k, F.max("distance")).alias("radius")
    )
    probes = materialize(cells.join(radii, "id", "left").fillna({"radius": math.inf}))
    depth = max(math.ceil(split_depth / math.log2(BOXES_PER_NODE)), 1)
    candidate_cells = _find_candidate_cells(
        repartition_small_input(probes), cells, saved.metrics["dimensions"] or 1, depth
    )
    candidates = local_neighbours.unionByName(
        _search_cells(materialize(candidate_cells), cells, k)
    )
    return top_per_group(
        candidates, ["id"], ["distance", "neighbour"], k, "_rank"
    ).drop("_rank")


def _find_candidate_cells(
    probes: DataFrame, cells: DataFrame, dimensions: int, depth: int
) -> DataFrame:
    """Pair each probe with the other cells whose bounding boxes intersect its search ``radius``."""

    def merge_boxes(boxes: DataFrame, node: Column) -> DataFrame:
        lower_bounds = [F.min(low).alias(low) for low in low_cols]
        upper_bounds = [F.max(high).alias(high) for high in high_cols]
        return boxes.groupBy("block", node.alias("node")).agg(
            *lower_bounds, *upper_bounds
        )

    def extract_coordinates(names: list[str]) -> dict[str, Column]:
        return {name: F.col("vector")[axis] for axis, name in enumerate(names)}

    # One column per axis keeps the join's generated code small enough to compile.
    coord_cols, low_cols, high_cols = (
        [f"{name}{n}" for n in range(dimensions)] for name in ("x", "low", "high")
    )
    deltas = [
        F.col(x) - F.least(F.greatest(x, low), high)
        for x, low, high in zip(coord_cols, low_cols, high_cols)
    ]
    within_radius = F.sqrt(sum(F.pow(delta, 2) for delta in deltas)) <= F.col(
        "radius"
    ) * (1 + _EPSILON)

    point_boxes = cells.withColumns(
        extract_coordinates(low_cols) | extract_coordinates(high_cols)
    )
    leaves = materialize(merge_boxes(point_boxes, F.col("cell")))
    frontier = probes.withColumns(
        {**extract_coordinates(coord_cols), "parent": F.lit(0)}
    )
    for level in reversed(range(depth)):
        boxes = merge_boxes(leaves, F.floor(F.col("node") / BOXES_PER_NODE**level))
        boxes = _broadcast_if_small(
            boxes.withColumn("parent", F.floor(F.col("node") / BOXES_PER_NODE))
        )
        frontier = frontier.join(boxes, ["block", "parent"]).filter(within_radius)
        frontier = frontier.select(
            *probes.columns, *coord_cols, F.col("node").alias("parent")
        )
    return (
        frontier.filter("parent != cell")
        .drop("cell", *coord_cols)
        .withColumnRenamed("parent", "cell")
    )


def _broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a cell lookup table and broadcast it if small, to avoid shuffling the points."""
    saved = save(lookup, size=F.sum(estimate_row_bytes(lookup)))
    return broadcast_if_small(saved.rows, saved.metrics["size"])


def _search_cells(probes: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """Find each probe's ``k`` nearest points in its ``cell``, salting cells with many probes."""
    add_library_to_worker_path(cells.sparkSession)
    cell_keys = ["block", "cell"]
    salt_counts = probes.groupBy(cell_keys).agg(
        F.ceil(F.count("*") / PROBES_PER_TASK).alias("copies")
    )
    salt_counts = _broadcast_if_small(salt_counts)
    salted_probes = probes.join(salt_counts, cell_keys).withColumn(
        "copy", F.pmod(F.xxhash64("id"), "copies")
    )
    salts = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    replicated_cells = cells.join(salt_counts, cell_keys).select(
        *cell_keys, salts, "id", "vector"
    )
    replicated_cells = replicated_cells.toDF(
        "its_block", "its_cell", "its_copy", "neighbour", "its_vector"
    )
    return (
        salted_probes.groupBy(*cell_keys, "copy")
        .cogroup(replicated_cells.groupBy(replicated_cells.columns[:3]))
        .applyInArrow(
            lambda left, right: _find_nearest_in_cell(left, right, k),
            "id bigint, neighbour bigint, distance double",
        )
    )


def _find_nearest_in_cell(probes: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    neighbour_ids = cell["neighbour"].to_numpy()
    vectors = _to_matrix(cell["its_vector"].combine_chunks())
    ids = probes["id"].to_numpy()
    points = _to_matrix(probes["vector"].combine_chunks())
    radii = _fill_missing_radii(points, probes["radius"].to_numpy(), vectors, k)
    pairs = [np.empty((2, 0), np.int64)]
    for probe_idx, leaf_idx in _find_leaves_within_radius(points, radii, vectors):
        rows, columns = _shortlist(
            points[probe_idx], radii[probe_idx], vectors[leaf_idx], k
        )
        pairs.append((probe_idx[rows], leaf_idx[columns]))
    rows, columns = np.hstack(pairs)
    not_self = ids[rows] != neighbour_ids[columns]
    rows, columns = rows[not_self], columns[not_self]
    distances = np.linalg.norm(points[rows] - vectors[columns], axis=1)
    order = np.lexsort((neighbour_ids[columns], distances, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k]
    nearest = [ids[rows[top_k]], neighbour_ids[columns[top_k]], distances[top_k]]
    return pa.table(nearest, ["id", "neighbour", "distance"])


def _split_at_median(
    vectors: np.ndarray, member_idx: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the highest-variance axis and the lower and upper half of ``member_idx`` along it."""
    node_vectors = vectors[member_idx]
    axis = node_vectors.var(axis=0).argmax()
    sorted_idx = member_idx[np.lexsort((member_idx, node_vectors[:, axis]))]
    return axis, sorted_idx[: len(member_idx) // 2], sorted_idx[len(member_idx) // 2 :]


def _fill_missing_radii(
    points: np.ndarray, radii: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Replace each infinite radius with one that covers ``k + 1`` vectors in the point's leaf."""
    radii = radii.copy()
    stack = [(np.flatnonzero(np.isinf(radii)), np.arange(len(vectors)))]
    while stack:
        probe_idx, member_idx = stack.pop()
        if len(probe_idx) and len(member_idx) > max(_POINTS_PER_LEAF, 2 * k + 1):
            axis, lower, upper = _split_at_median(vectors, member_idx)
            below_split = points[probe_idx, axis] < vectors[upper[0], axis]
            stack += [(probe_idx[below_split], lower), (probe_idx[~below_split], upper)]
        elif len(probe_idx) and len(member_idx) > k:
            for batch, sq_distances, tolerance in _approx_squared_distances(
                points[probe_idx], vectors[member_idx]
            ):
                radii[probe_idx[batch]] = np.sqrt(
                    np.partition(sq_distances, k, axis=1)[:, k] + tolerance
                )
    return radii


def _find_leaves_within_radius(
    points: np.ndarray, radii: np.ndarray, vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (point indices, vector indices) per leaf, for points within radius of its bounds."""
    stack = [(np.arange(len(points)), np.arange(len(vectors)))]
    while stack:
        probe_idx, member_idx = stack.pop()
        node_vectors = vectors[member_idx]
        deltas = points[probe_idx]
        deltas -= deltas.clip(node_vectors.min(axis=0), node_vectors.max(axis=0))
        probe_idx = probe_idx[
            np.einsum("pa,pa->p", deltas, deltas)
            <= radii[probe_idx] ** 2 * (1 + _EPSILON)
        ]
        if len(probe_idx) and len(member_idx) > _POINTS_PER_LEAF:
            stack += [
                (probe_idx, half) for half in _split_at_median(vectors, member_idx)[1:]
            ]
        elif len(probe_idx):
            yield probe_idx, member_idx


def _shortlist(
    points: np.ndarray, radii: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point, vector) indices of in-radius candidates for each point's ``k + 1`` nearest."""
    flat_indices = []
    for batch, sq_distances, tolerance in _approx_squared_distances(points, vectors):
        is_candidate = sq_distances <= (radii[batch] ** 2 + tolerance)[:, None]
        if (needs_pruning := np.count_nonzero(is_candidate, axis=1) > k + 1).any():
            threshold = (
                np.partition(sq_distances[needs_pruning], k, axis=1)[:, k]
                + tolerance[needs_pruning]
            )
            is_candidate[needs_pruning] &= (
                sq_distances[needs_pruning] <= threshold[:, None]
            )
        flat_indices.append(batch.start * len(vectors) + np.flatnonzero(is_candidate))
    return np.divmod(np.concatenate(flat_indices), len(vectors))


def _approx_squared_distances(
    points: np.ndarray, vectors: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, squared distances and rounding error bounds for each batch of points."""
    point_sq_norms = (points**2).sum(axis=1)
    vector_sq_norms = (vectors**2).sum(axis=1)
    left = np.column_stack([points, np.ones(len(points)), point_sq_norms])
    right = np.vstack([-2 * vectors.T, vector_sq_norms, np.ones(len(vectors))])
    for start in range(0, len(points), _PROBES_AT_ONCE):
        batch = slice(start, start + _PROBES_AT_ONCE)
        yield batch, left[batch] @ right, _EPSILON * (
            point_sq_norms[batch] + vector_sq_norms.max()
        )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _cell_id(points: MaterializedTable, split_depth: int) -> Column:
    """Compute each point's cell id, one bit per split. Ties on a split value are broken by id."""
    if not split_depth:
        return F.lit(0).cast("long")
    sample_fraction = (SAMPLE_PER_CELL << split_depth) / points.count
    sample_df = points.rows.filter(
        F.pmod(F.xxhash64("id"), F.lit(1 << 32)) < sample_fraction * (1 << 32)
    )
    sample = sample_df.select("id", "vector").toArrow().sort_by("id")
    sample_ids = sample["id"].to_numpy()
    sample_vectors = np.array(sample["vector"].to_pylist())

    # The children of node n are nodes 2n and 2n + 1.
    axes, split_values, split_ids = (
        np.zeros(1 << split_depth, dtype) for dtype in (int, float, np.int64)
    )
    node_members = [None, np.arange(len(sample))]
    for node in range(1, 1 << split_depth):
        lower = upper = node_members[node]
        if len(upper):
            axes[node], lower, upper = _split_at_median(
                sample_vectors, node_members[node]
            )
            split_values[node], split_ids[node] = (
                sample_vectors[upper[0], axes[node]],
                sample_ids[upper[0]],
            )
        node_members += [lower, upper]

    @F.arrow_udf("bigint")
    def assign_cell(id_batch: pa.Array, vector_batch: pa.Array) -> pa.Array:
        ids = id_batch.to_numpy()
        vectors = vector_batch.flatten().to_numpy().reshape(len(ids), -1)
        nodes = np.ones(len(ids), np.int64)
        for _ in range(split_depth):
            coords = vectors[np.arange(len(ids)), axes[nodes]]
            thresholds = split_values[nodes]
            nodes = 2 * nodes + np.where(
                coords == thresholds, ids >= split_ids[nodes], coords > thresholds
            )
        return pa.array(nodes - (1 << split_depth))

    return assign_cell("id", "vector")
