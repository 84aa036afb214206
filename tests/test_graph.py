"""Test graph algorithms against brute-force results on graphs with hubs, long chains and cycles."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from ownergraph.graph.bipartite import find_dense_core, propagate_labels
from ownergraph.graph.centrality import estimate_reach, page_rank
from ownergraph.graph.components import connected_components
from ownergraph.graph.cycles import find_cyclic_components
from ownergraph.graph.traversal import (
    breadth_first_search,
    resolve_roots,
    propagate_by_threshold,
    propagate_weights,
)
from ownergraph.sources import scratch
from tests.brute_force import descendants, shortest_paths, successors, undirected
from tests.support import make_df, collect_rows

EDGES = "src bigint, dst bigint"


def random_edges(seed, num_vertices=60, count=80):
    rng = random.Random(seed)
    return sorted(
        {
            (rng.randrange(num_vertices), rng.randrange(num_vertices))
            for _ in range(count)
        }
    )


def path_edges(start, length):
    return list(pairwise(range(start, start + length + 1)))


def cycle_edges(start, size):
    return [*path_edges(start, size - 1), (start + size - 1, start)]


def test_connected_components_handles_long_chain_hub_and_self_loop(spark):
    edges = [
        *random_edges(1, count=45),
        *path_edges(1000, 1500),
        *[(5000, n) for n in range(5001, 5300)],
    ]
    edges += [(9000, 9000), edges[0]]
    rows = [("a", *edge) for edge in edges] + [("b", 1000, 5000)]

    result_df = connected_components(
        make_df(spark, f"source string, {EDGES}", rows), scope=["source"]
    )

    graph, expected = undirected(edges), {}
    for vertex in sorted(graph):
        if vertex not in expected:
            members = shortest_paths(graph, vertex)
            expected.update(
                {member: ("a", member, vertex, len(members)) for member in members}
            )
    other_source_rows = [("b", 1000, 1000, 2), ("b", 5000, 1000, 2)]
    assert (
        sorted(collect_rows(result_df)) == sorted(expected.values()) + other_source_rows
    )


def test_cycles_connected_in_one_direction_are_separate_components(spark):
    edges = [
        *random_edges(2),
        *cycle_edges(100, 40),
        *cycle_edges(200, 2),
        *cycle_edges(300, 3),
        *path_edges(400, 30),
    ]
    edges += [(100, 400), (430, 200), (200, 300), (415, 415), (300, 300), (500, 500)]

    result_df = find_cyclic_components(make_df(spark, EDGES, edges))

    graph = successors(edges)
    reachable = {vertex: descendants(graph, vertex) for vertex in graph}
    components = {
        v: [w for w in reachable[v] if v in reachable.get(w, ())] for v in graph
    }
    assert sorted(collect_rows(result_df)) == sorted(
        (v, min(c), len(c)) for v, c in components.items() if c
    )


def test_bfs_returns_shortest_distance_from_each_seed(spark):
    edges = [*random_edges(3), (0, 100), *path_edges(100, 8)]
    seeds = [0, 1, 2, 999]
    result_df = breadth_first_search(
        make_df(spark, "id bigint", zip(seeds)), make_df(spark, EDGES, edges)
    )
    assert sorted(collect_rows(result_df)) == sorted(
        (vertex, seed, hops)
        for seed in seeds
        for vertex, (hops, _) in shortest_paths(successors(edges), seed).items()
    )


def test_bfs_returns_nearest_seed_within_max_hops(spark):
    edges = [*random_edges(4), (3, 100), (2, 100), *path_edges(100, 9)]
    seeds = [2, 3, 7]
    result_df = breadth_first_search(
        make_df(spark, "id bigint", zip(seeds)),
        make_df(spark, EDGES, edges),
        True,
        max_hops=6,
    )
    distances = [
        (hops, seed, vertex)
        for seed in seeds
        for vertex, (hops, _) in shortest_paths(successors(edges), seed).items()
    ]
    nearest = {
        v: (v, seed, hops)
        for hops, seed, v in sorted(distances, reverse=True)
        if hops <= 6
    }
    assert sorted(collect_rows(result_df)) == sorted(nearest.values())


def test_propagate_weights_follows_cycles_until_hop_limit(spark):
    edges_df = make_df(
        spark, f"{EDGES}, factor double", [(1, 2, 0.5), (2, 3, 0.5), (3, 2, 1.0)]
    )
    walks_df = propagate_weights(
        make_df(spark, "id bigint, weight double", [(1, 1.0)]), edges_df, 5
    )
    assert sorted(collect_rows(walks_df.select("hops", "id", "weight"))) == [
        (1, 2, 0.5),
        (2, 3, 0.25),
        (3, 2, 0.25),
        (4, 3, 0.125),
        (5, 2, 0.125),
    ]


def test_threshold_propagation_sums_weights_from_activated_vertices(spark):
    edges = [
        (1, 3, 30),
        (2, 3, 30),
        (1, 4, 25),
        (3, 4, 26),
        (4, 1, 90),
        (3, 5, 50),
        (5, 6, 100),
    ]
    result_df = propagate_by_threshold(
        make_df(spark, "id bigint", zip([1, 2])),
        make_df(spark, f"{EDGES}, weight int", edges),
        50,
    )
    assert sorted(collect_rows(result_df)) == [(1, 0), (2, 0), (3, 1), (4, 2)]


def test_resolve_roots_handles_deep_chains_and_returns_null_for_cycles(spark):
    cyclic_edges = [
        *cycle_edges(1000, 4),
        *cycle_edges(2000, 3),
        *path_edges(3000, 5),
        (3005, 1000),
    ]
    result_df = resolve_roots(make_df(spark, EDGES, path_edges(0, 700) + cyclic_edges))
    expected = [(n, 700, 700 - n) for n in range(700)] + [
        (n, None, None) for n, _ in cyclic_edges
    ]
    assert Counter(collect_rows(result_df)) == Counter(expected)


def test_page_rank_matches_power_iteration(spark):
    edges = random_edges(5)
    graph = successors(edges)
    vertices = list(undirected(edges))
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(7):
        contributions = dict.fromkeys(vertices, 0.0)
        for vertex, score in scores.items():
            for target in (targets := graph.get(vertex) or vertices):
                contributions[target] += score / len(targets)
        scores = {
            vertex: 0.15 / len(vertices) + 0.85 * total
            for vertex, total in contributions.items()
        }

    result_df = page_rank(make_df(spark, EDGES, edges), iterations=7)
    assert dict(collect_rows(result_df)) == pytest.approx(scores, rel=1e-11)


def test_reach_is_exact_for_small_sets_and_approximate_for_large_sets(spark):
    small_graph = [*cycle_edges(0, 3), (2, 3), (4, 3), (3, 5), (6, 6)]
    hub_edges = [(n, -1 - n % 2) for n in range(100, 50_100)]
    edges_df = make_df(spark, EDGES, [*small_graph, *hub_edges, (-1, -2), (-2, -1)])

    reach = dict(collect_rows(estimate_reach(edges_df)))

    assert reach.pop(-1) == reach.pop(-2) == pytest.approx(50_002, rel=0.07)
    assert reach == {0: 3, 1: 3, 2: 3, 3: 4, 5: 5, 6: 1}


@pytest.fixture
def written_rows(monkeypatch):
    """Record the row count of each scratch table the test writes, in write order."""
    row_counts = []
    original_write = scratch.write_observed

    def spy_write(*args, **metrics):
        observed = original_write(*args, **metrics)
        row_counts.append(observed["count"])
        return observed

    monkeypatch.setattr(scratch, "write_observed", spy_write)
    return row_counts


def test_pruning_deep_chain_does_not_rewrite_core_each_iteration(spark, written_rows):
    core_edges = [(person, company) for person in range(40) for company in range(40)]
    chain_edges = [
        (0, 100),
        *[(n, n + offset) for n in range(100, 112) for offset in (0, 1)],
    ]
    assert (
        sorted(
            collect_rows(
                find_dense_core(make_df(spark, EDGES, core_edges + chain_edges), 2, 2)
            )
        )
        == core_edges
    )
    assert (
        len(written_rows) > 20
        and sum(size >= len(core_edges) for size in written_rows) == 3
    )


def test_threshold_propagation_writes_only_changed_rows_each_iteration(
    spark, written_rows
):
    edges = [(src, dst, 60) for src, dst in path_edges(0, 10)] + [
        (0, n, 30) for n in range(100, 2_100)
    ]
    weighted_df = make_df(
        spark, f"{EDGES}, weight int", [*edges, (10, 100, 30), (10, 5, 60)]
    )
    result_df = propagate_by_threshold(spark.range(1), weighted_df, threshold=50)
    assert sorted(collect_rows(result_df)) == [*((n, n) for n in range(11)), (100, 11)]
    assert max(written_rows[3:]) == 1


def test_dense_core_iteratively_prunes_low_degree_vertices(spark):
    core_edges = [(person, company) for person in (1, 2) for company in (1, 2)]
    chain_edges = [(2, 3), (3, 3), (3, 4), (4, 4), (4, 5), (5, 5)]
    assert (
        sorted(
            collect_rows(
                find_dense_core(make_df(spark, EDGES, core_edges + chain_edges), 2, 2)
            )
        )
        == core_edges
    )


def test_label_propagation_uses_majority_and_breaks_ties_by_smallest_label(spark):
    edges = [(1, 1), (5, 1), (5, 2), (5, 3), (6, 2), (6, 3), (9, 9)]
    result_df = propagate_labels(make_df(spark, EDGES, edges), iterations=2)
    persons = [("src", 1, 1), ("src", 5, 5), ("src", 6, 5), ("src", 9, 9)]
    companies = [("dst", 1, 1), ("dst", 2, 5), ("dst", 3, 5), ("dst", 9, 9)]
    assert sorted(collect_rows(result_df)) == companies + persons
