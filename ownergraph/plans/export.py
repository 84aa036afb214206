"""Export the warehouse as vertex and edge tables for graph tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.labels import vertex_kind
from ownergraph.operators.joins import union_all
from ownergraph.plans.edges import START, TARGET
from ownergraph.plans.gazetteer import Gazetteer
from ownergraph.plans.warehouse import Graph, build_address_table
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize, scratch_folder, scratch_scope
from ownergraph.sources.tables import Table

VERTEX_KEY = ["kind", "vertex_id"]


def export_graph(graph: Graph, output_dir: str) -> tuple[Table, Table]:
    """Write ``vertices`` with their degrees, and the ``edges`` with both endpoints resolved.

    Node, address, city and country ids overlap, so vertices use a composite key of kind and id.
    Degrees count all edges, including those whose other endpoint is unresolved.
    """
    spark = graph.relations.sparkSession
    vertex_table = Table(spark, f"{output_dir}/vertices")
    edge_table = Table(spark, f"{output_dir}/edges")
    with scratch_scope():
        edges = materialize(
            graph.relations.select(
                vertex_kind(F.col(START.type)).alias("src_kind"),
                F.col(START.id).alias("src_id"),
                vertex_kind(F.col(TARGET.type)).alias("dst_kind"),
                F.col(TARGET.id).alias("dst_id"),
                "rel_type",
                "source",
            )
        )
        vertices_with_degrees = _build_vertices(graph).join(
            _compute_degrees(edges), VERTEX_KEY, "left"
        )
        staged_vertices = vertex_table.stage(
            vertices_with_degrees.fillna(0, ["out_degree", "in_degree"])
        )
        edge_table.replace(edges.dropna(subset=["src_id", "dst_id"]))
        vertex_table.publish(staged_vertices)
    return vertex_table, edge_table


def _build_vertices(graph: Graph) -> DataFrame:
    vertex_dfs = [
        graph.nodes.select(F.lit("node"), "node_id", "node_name"),
        graph.addresses.select(F.lit("address"), "address_id", "address"),
        graph.cities.select(F.lit("city"), "city_id", "city_name"),
        graph.countries.select(F.lit("country"), "country_id", "country_name"),
    ]
    return union_all(df.toDF(*VERTEX_KEY, "label") for df in vertex_dfs)


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = F.stack(
        F.lit(2), "src_kind", "src_id", F.lit(True), "dst_kind", "dst_id", F.lit(False)
    )
    return (
        edges.select(endpoints.alias(*VERTEX_KEY, "leaves"))
        .groupBy(VERTEX_KEY)
        .agg(
            F.count_if("leaves").alias("out_degree"),
            F.count_if(~F.col("leaves")).alias("in_degree"),
        )
    )


def export_graph_vertices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the graph and return the stored vertices, excluding addresses."""
    inputs = Inputs(spark, input_dir)
    gazetteer = Gazetteer.read(inputs)
    export_dir = output_dir or scratch_folder(spark, "export")
    with scratch_scope():
        addresses = materialize(build_address_table(inputs, gazetteer))
        vertex_table, _ = export_graph(
            Graph.link(inputs, addresses, gazetteer), export_dir
        )
    return vertex_table.read().filter(F.col("kind") != "address")
