"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

from collections import defaultdict
from functools import cache


def edit_distance(a: str, b: str, limit: int) -> int:
    """Return the Levenshtein distance, or some value above ``limit`` if it exceeds ``limit``."""
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
        if min(row) > limit:
            break
    return row[-1]


@cache
def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def trigram_similarity(a: str, b: str) -> float:
    """Return the Jaccard similarity of the two strings' trigram sets."""
    shared = len(_trigrams(a) & _trigrams(b))
    return shared / (len(_trigrams(a)) + len(_trigrams(b)) - shared)


def successors(edges) -> dict:
    """Build a directed adjacency map from an edge list."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def undirected(edges) -> dict:
    """Build an undirected adjacency map from an edge list."""
    return successors([*edges, *((dst, src) for src, dst in edges)])


def shortest_paths(graph: dict, source) -> dict:
    """Return the distance and shortest-path count for each vertex reachable from ``source``."""
    visited, frontier, depth = {}, {source: 1}, 0
    while frontier:
        visited.update(
            {vertex: (depth, n_paths) for vertex, n_paths in frontier.items()}
        )
        next_frontier = defaultdict(int)
        for vertex, n_paths in frontier.items():
            for neighbour in graph.get(vertex, ()):
                if neighbour not in visited:
                    next_frontier[neighbour] += n_paths
        frontier, depth = next_frontier, depth + 1
    return visited


def descendants(graph: dict, source) -> set:
    """Return the vertices reachable from ``source`` through one or more edges."""
    return {
        vertex
        for child in graph.get(source, ())
        for vertex in shortest_paths(graph, child)
    }


def betweenness(edges) -> dict:
    """Return each vertex's unnormalised betweenness centrality, treating edges as undirected."""
    graph = undirected(edges)
    centrality = dict.fromkeys(graph, 0.0)
    for source in graph:
        paths = shortest_paths(graph, source)
        dependency = defaultdict(float)
        for vertex, (depth, n_paths) in reversed(paths.items()):
            for neighbour in graph[vertex]:
                if paths[neighbour][0] == depth - 1:
                    dependency[neighbour] += (
                        paths[neighbour][1] / n_paths * (1 + dependency[vertex])
                    )
            if vertex != source:
                centrality[vertex] += dependency[vertex] / 2
    return centrality
