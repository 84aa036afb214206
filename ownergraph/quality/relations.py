"""Data quality checks for the edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.operators.differences import multiset_diff
from ownergraph.plans.addresses import resolve_all_addresses, with_null_address_id
from ownergraph.plans.edges import START, TARGET, build_all_edges
from ownergraph.plans.gazetteer import Gazetteer
from ownergraph.plans.warehouse import Graph
from ownergraph.rules import COMPATIBLE, CORRECTED
from ownergraph.session import run_concurrently
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.schemas import RELATION_TEXT_LIMITS

# Natural key for comparing edges across builds, since surrogate ids may differ.
EDGE_KEY = [
    "source",
    "rel_type",
    START.source_id,
    TARGET.source_id,
    START.type,
    TARGET.type,
]


def summarise_relations(graph: Graph) -> DataFrame:
    """Count edges, distinct endpoint pairs and dangling edges for each edge type."""
    is_dangling = F.col(START.id).isNull() | F.col(TARGET.id).isNull()
    return (
        graph.relations.groupBy(EDGE_KEY)
        .agg(F.count("*").alias("edges"), F.count_if(is_dangling).alias("dangling"))
        .groupBy("source", "rel_type", START.type, TARGET.type)
        .agg(
            F.sum("edges").alias("edges"),
            F.count("*").alias("distinct_pairs"),
            F.sum("dangling").alias("dangling"),
        )
    )


def compare_relations(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the edges whose row counts differ between two edge tables."""
    return multiset_diff(old_df.select(EDGE_KEY), new_df.select(EDGE_KEY))


def find_oversized_texts(edges: DataFrame) -> DataFrame:
    """Count edges per string that exceeds its column's length limit.

    An edge is counted once for each of its oversized columns.
    """
    stack_rows = [
        (F.lit(name), name, F.lit(limit))
        for name, limit in RELATION_TEXT_LIMITS.items()
    ]
    unpivot_expr = F.stack(F.lit(len(stack_rows)), *sum(stack_rows, ())).alias(
        "column_name", "text", "limit"
    )
    return (
        edges.select(unpivot_expr)
        .filter(F.length("text") > F.col("limit"))
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("edges"))
    )


def relation_type_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the edge types in each source, with total, distinct and dangling edge counts."""
    return summarise_relations(Graph.derive(Inputs(spark, input_dir), COMPATIBLE))


def over_long_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report labels, sources and types too long for the edge table, with rejected edge counts."""
    inputs = Inputs(spark, input_dir)
    gazetteer = Gazetteer.read(inputs)
    addresses = with_null_address_id(resolve_all_addresses(inputs, gazetteer))
    return find_oversized_texts(build_all_edges(inputs, addresses, gazetteer))


def relations_rebuild_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the edges that would change if the warehouse switched to the corrected rules."""
    inputs = Inputs(spark, input_dir)
    compatible_graph, corrected_graph = run_concurrently(
        spark,
        lambda: Graph.derive(inputs, COMPATIBLE, with_texts=False),
        lambda: Graph.derive(inputs, CORRECTED, with_texts=False),
    )
    return cast_ids_to_string(
        compare_relations(compatible_graph.relations, corrected_graph.relations)
    )
