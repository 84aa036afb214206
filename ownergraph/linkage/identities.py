"""Entity resolution using the explicit same-identity relationships in the leak data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.analytics.views import get_complete_leak_edges
from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.functions.labels import is_same_identity_label
from ownergraph.graph.components import connected_components, relabel_vertices
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize


def cluster_identities(relationships: DataFrame) -> DataFrame:
    """Cluster the records transitively linked by ``same`` relationships within each leak."""
    identity_edges = get_complete_leak_edges(relationships).filter(
        is_same_identity_label(F.col("rel_type"))
    )
    clusters = connected_components(identity_edges, scope=["sourceid"])
    return clusters.toDF("sourceid", "record_id", "cluster_id", "cluster_size")


def merge_identities(relationships: DataFrame) -> DataFrame:
    """Aggregate non-identity relationships between clusters, counting the rows merged into each."""
    clusters = materialize(
        cluster_identities(relationships).withColumnRenamed("record_id", "id")
    )
    edges = get_complete_leak_edges(relationships).filter(
        ~is_same_identity_label(F.col("rel_type"))
    )
    for endpoint in ("src", "dst"):
        edges = relabel_vertices(
            edges, endpoint, clusters, "cluster_id", scope=["sourceid"]
        )
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .withColumnsRenamed({"src": "start_id", "dst": "end_id"})
        .groupBy("sourceid", "start_id", "end_id", "rel_type")
        .agg(F.count("*").alias("merged_rows"))
    )


def identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group leak records into one cluster per party by following ``same`` relationships."""
    return cast_ids_to_string(
        cluster_identities(Inputs(spark, input_dir)["leak_relationships"])
    )


def merge_identities_in_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rewrite the leak graph with one vertex per resolved party and deduplicated edges."""
    return cast_ids_to_string(
        merge_identities(Inputs(spark, input_dir)["leak_relationships"])
    )
