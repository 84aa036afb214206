"""Build individual slices of the edge table and overwrite them in a stored table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.operators.numbering import assign_row_ids
from ownergraph.plans import edges
from ownergraph.plans.addresses import (
    LeakAddressFeed,
    resolve_all_addresses,
    with_null_address_id,
)
from ownergraph.plans.cascade import resolve
from ownergraph.plans.gazetteer import Gazetteer
from ownergraph.plans.warehouse import build_address_table
from ownergraph.rules import COMPATIBLE
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize, scratch_folder, scratch_scope
from ownergraph.sources.tables import Table

log = logging.getLogger(__name__)


def overwrite_edges(table: Table, edges_df: DataFrame) -> None:
    """Assign edge ids starting at 1 and overwrite ``table`` with the result."""
    with scratch_scope():
        edges_with_ids, next_id = assign_row_ids(edges_df, "rel_id")
        table.replace(edges_with_ids, next_id=next_id)


def replace_slice(
    table: Table, edge_slice: edges.EdgeSlice, edges_df: DataFrame
) -> None:
    """Atomically replace one slice of an ``edges.edge_table`` with ``edges_df``.

    Edges outside the slice keep their ``rel_id``. New edges get ids that the table has never used.
    """
    with scratch_scope():
        edges_with_ids, next_id = assign_row_ids(
            edges_df, "rel_id", table.version().properties["next_id"]
        )
        table.replace_where(
            edge_slice.holds(),
            edges_with_ids,
            edge_slice.parts_outside(),
            next_id=next_id,
        )


def build_leak_vertices_without_address_ids(inputs: Inputs) -> DataFrame:
    """Build vertices from the leak nodes and resolved addresses, leaving address ids null."""
    addresses = resolve(
        LeakAddressFeed(inputs["leak_addresses"], Gazetteer.read(inputs))
    )
    return edges.leak_vertices(inputs["nodes"], with_null_address_id(addresses))


def leak_relationship_edges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build leak relationship edges, keeping unmatched endpoints. Address ids are null.

    Source ids shared by multiple vertices are written to the ``vertex_key_violations`` table.
    """
    inputs = Inputs(spark, input_dir)
    vertices = materialize(build_leak_vertices_without_address_ids(inputs))
    violations_table = Table(
        spark, f"{output_dir or scratch_folder(spark, 'edges')}/vertex_key_violations"
    )
    violations = violations_table.stage(edges.find_duplicate_vertex_keys(vertices))
    violations_table.publish(violations)
    if violations.count:
        log.warning(
            "%d repeated vertex keys multiply edges: %s",
            violations.count,
            violations.path,
        )
    return cast_ids_to_string(
        edges.build_leak_relationship_edges(
            inputs["leak_relationships"], vertices, COMPATIBLE
        )
    )


def address_place_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build edges from each resolved address to its city and its country."""
    inputs = Inputs(spark, input_dir)
    return cast_ids_to_string(
        edges.build_place_edges(build_address_table(inputs, Gazetteer.read(inputs)))
    )


def leak_jurisdiction_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build an edge from each leak entity to every country named in its jurisdiction."""
    inputs = Inputs(spark, input_dir)
    return cast_ids_to_string(
        edges.build_leak_jurisdiction_edges(
            inputs["entity_jurisdictions"],
            inputs["nodes"],
            inputs["countries"],
            COMPATIBLE,
        )
    )


def ownership_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build edges from the ownership statements. Address ids are null."""
    inputs = Inputs(spark, input_dir)
    gazetteer = Gazetteer.read(inputs)
    addresses = with_null_address_id(resolve_all_addresses(inputs, gazetteer))
    return cast_ids_to_string(edges.build_ownership_edges(inputs, addresses, gazetteer))


def register_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build edges from the company register. Address ids are null."""
    inputs = Inputs(spark, input_dir)
    gazetteer = Gazetteer.read(inputs)
    addresses = with_null_address_id(resolve_all_addresses(inputs, gazetteer))
    return cast_ids_to_string(edges.build_register_edges(inputs, addresses, gazetteer))


def replace_edge_slices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write leak edges, reload the place and ownership slices, and count by source and type."""
    inputs = Inputs(spark, input_dir)
    gazetteer = Gazetteer.read(inputs)
    table = edges.edge_table(
        spark, f"{output_dir or scratch_folder(spark, 'edges')}/edges"
    )
    with scratch_scope():
        addresses = materialize(build_address_table(inputs, gazetteer))
        vertices = edges.leak_vertices(inputs["nodes"], addresses)
        leak_edges_df = edges.build_leak_relationship_edges(
            inputs["leak_relationships"], vertices, COMPATIBLE
        )
        overwrite_edges(table, leak_edges_df)
        replace_slice(table, edges.PLACE_SLICE, edges.build_place_edges(addresses))
        ownership_edges_df = edges.build_ownership_edges(inputs, addresses, gazetteer)
        replace_slice(table, edges.OWNERSHIP_SLICE, ownership_edges_df)
    return table.read().groupBy("source", "rel_type").agg(F.count("*").alias("edges"))
