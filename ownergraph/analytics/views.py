"""Views over the edge table and the company register, shared by several reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.functions.labels import vertex_kind
from ownergraph.plans.edges import START, TARGET
from ownergraph.plans.warehouse import Graph
from ownergraph.sources.scratch import materialize


def materialize_node_edges(graph: Graph) -> Graph:
    """Return the graph with only the edges that start at a node, materialized for reuse.

    Only ids, types and labels are kept. Views of the result avoid recomputing the endpoint joins.
    """
    node_edges = graph.relations.filter(vertex_kind(F.col(START.type)) == "node")
    projected_edges = node_edges.select(
        START.id, START.type, TARGET.id, TARGET.type, "rel_type"
    )
    return replace(graph, relations=materialize(projected_edges))


def get_officer_company_pairs(graph: Graph) -> DataFrame:
    """Return distinct (``officer``, ``company``) pairs linked by an edge in either direction."""
    start_type = F.col(START.type)
    target_type = F.col(TARGET.type)
    from_officer = (start_type == "officer") & (target_type == "entity")
    to_officer = (start_type == "entity") & (target_type == "officer")
    return (
        graph.relations.filter(from_officer | to_officer)
        .select(
            F.when(from_officer, F.col(START.id))
            .otherwise(F.col(TARGET.id))
            .alias("officer"),
            F.when(from_officer, F.col(TARGET.id))
            .otherwise(F.col(START.id))
            .alias("company"),
        )
        .distinct()
    )


def get_company_jurisdictions(graph: Graph) -> DataFrame:
    """Return distinct pairs of a ``company`` and the country id of its ``jurisdiction``."""
    return (
        graph.relations.filter(F.col("rel_type") == "jurisdiction")
        .filter((F.col(START.type) == "entity") & (F.col(TARGET.type) == "country"))
        .select(
            F.col(START.id).alias("company"), F.col(TARGET.id).alias("jurisdiction")
        )
        .distinct()
    )


def get_address_edges(graph: Graph, *party_types: str) -> DataFrame:
    """Return party-to-address edges for the given party types, or for all nodes by default."""
    return (
        _filter_address_edges(graph, *party_types)
        .select(START.id, START.type, "source", TARGET.source_id, TARGET.id)
        .toDF("party", "party_type", "source", "source_address_id", "address_id")
    )


def get_party_addresses(graph: Graph, *party_types: str) -> DataFrame:
    """Join each ``party`` and ``party_type`` in ``get_address_edges`` to the address table."""
    edges = _filter_address_edges(graph, *party_types).select(
        START.id, START.type, TARGET.id
    )
    return edges.toDF("party", "party_type", "address_id").join(
        graph.addresses, "address_id"
    )


def _filter_address_edges(graph: Graph, *party_types: str) -> DataFrame:
    start_type = F.col(START.type)
    from_party = (
        start_type.isin(*party_types)
        if party_types
        else vertex_kind(start_type) == "node"
    )
    edges = graph.relations.filter(from_party & (F.col(TARGET.type) == "address"))
    return edges.dropna(subset=START.id)


def get_party_edges(graph: Graph) -> DataFrame:
    """Return the edges between two resolved nodes as ``src``, ``dst`` and ``rel_type``."""
    edges = graph.relations
    for endpoint in (START, TARGET):
        edges = edges.filter(
            F.col(endpoint.id).isNotNull()
            & (vertex_kind(F.col(endpoint.type)) == "node")
        )
    return edges.select(
        F.col(START.id).alias("src"), F.col(TARGET.id).alias("dst"), "rel_type"
    )


def get_person_company_pairs(appointments: DataFrame) -> DataFrame:
    """Return distinct (``person_id``, ``registration_no``) pairs from the company register."""
    return appointments.select("person_id", "registration_no").dropna().distinct()


def get_complete_leak_edges(relationships: DataFrame) -> DataFrame:
    """Return leak relationships as edges with non-null ``sourceid``, ``src`` and ``dst``."""
    edges = relationships.withColumnsRenamed(
        {"node_id_start": "src", "node_id_end": "dst"}
    )
    return edges.dropna(subset=["sourceid", "src", "dst"])
