"""Refresh a stored warehouse from its inputs, preserving the ids of unchanged rows.

A full rebuild reassigns all address and relation ids, which breaks downstream references. A
refresh derives the same rows, but keeps the ids of unchanged rows stable and logs the inserts and
deletes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.operators.differences import (
    ReconciliationResult,
    multiset_diff,
    reconcile,
)
from ownergraph.operators.joins import union_all
from ownergraph.plans import edges
from ownergraph.plans.addresses import resolve_all_addresses
from ownergraph.plans.gazetteer import Gazetteer
from ownergraph.plans.warehouse import Warehouse
from ownergraph.rules import COMPATIBLE, CORRECTED
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize, materialize_and_clean
from ownergraph.sources.tables import Table

CHANGE_TYPES = ("kept", "inserted", "deleted")


def refresh(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Update the warehouse from ``inputs``, using the rules it was built with.

    Returns row counts for each of ``CHANGE_TYPES`` by table and source. Changed rows and their ids
    are written to ``address_changes`` and ``relation_changes``, whose older versions record earlier
    refreshes. The refresh is idempotent and commits all tables atomically.
    """
    inputs.check()
    return materialize_and_clean(inputs.spark, lambda: _refresh(warehouse, inputs))


def _refresh(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    stored_graph = warehouse.graph(inputs)
    build_properties = warehouse.relations.version().properties
    rules = (
        CORRECTED if build_properties["run"]["rules"] == CORRECTED.name else COMPATIBLE
    )
    gazetteer = Gazetteer.read(inputs, rules)

    resolved_addresses = resolve_all_addresses(inputs, gazetteer).drop("match_pass")
    next_address_id = warehouse.addresses.version(
        build_properties["addresses_version"]
    ).properties["next_id"]
    addresses = reconcile(
        stored_graph.addresses, resolved_addresses, "address_id", next_address_id
    )

    all_edges = edges.build_all_edges(inputs, _get_active_rows(addresses), gazetteer)
    all_edges = materialize(
        all_edges.withColumn("too_long", edges.first_oversized_column())
    )
    within_limits = F.col("too_long").isNull()
    valid_edges = all_edges.filter(within_limits).drop("too_long")
    relations = reconcile(
        stored_graph.relations, valid_edges, "rel_id", build_properties["next_id"]
    )

    summary = materialize(
        union_all(
            result.rows.select(
                F.lit(table_name).alias("table_name"), "source", "change"
            )
            for table_name, result in (
                ("addresses", addresses),
                ("relations", relations),
            )
        )
        .groupBy("table_name", "source")
        .agg(
            *[
                F.count_if(F.col("change") == change_type).alias(change_type)
                for change_type in CHANGE_TYPES
            ]
        )
    )
    rejected_edges = all_edges.filter(~within_limits)
    vertices = edges.leak_vertices(inputs["nodes"], _get_active_rows(addresses))
    violations = edges.find_duplicate_vertex_keys(vertices)
    if (
        addresses.changed
        or relations.changed
        or _has_changes(warehouse.rejected_relations, rejected_edges)
        or _has_changes(warehouse.vertex_key_violations, violations)
    ):
        _publish(
            warehouse, inputs, addresses, relations, rejected_edges, violations, summary
        )
    return summary


def _has_changes(table: Table, df: DataFrame) -> bool:
    """Return whether ``table`` and ``df`` differ, taking duplicate row counts into account."""
    return not multiset_diff(table.read(), df).isEmpty()


def _publish(
    warehouse: Warehouse,
    inputs: Inputs,
    addresses: ReconciliationResult,
    relations: ReconciliationResult,
    rejected_edges: DataFrame,
    violations: DataFrame,
    summary: DataFrame,
) -> None:
    def stage_table(table: Table, df: DataFrame, **properties) -> tuple:
        return table, table.stage(df), properties

    def stage_change_log(table_name: str, result: ReconciliationResult) -> tuple:
        changed_rows = result.rows.filter(F.col("change") != "kept")
        return stage_table(
            Table(inputs.spark, f"{warehouse.folder}/{table_name}"), changed_rows
        )

    audit = summary.select(
        "table_name", "source", (F.col("kept") + F.col("inserted")).alias("row_count")
    )
    Table.publish_together(
        stage_table(
            warehouse.addresses, _get_active_rows(addresses), next_id=addresses.next_id
        ),
        stage_table(
            warehouse.relations,
            _get_active_rows(relations),
            next_id=relations.next_id,
            addresses_version=warehouse.addresses.version().number + 1,
        ),
        stage_table(warehouse.rejected_relations, rejected_edges),
        stage_table(warehouse.vertex_key_violations, violations),
        stage_table(warehouse.load_audit, audit.filter("row_count > 0")),
        stage_change_log("address_changes", addresses),
        stage_change_log("relation_changes", relations),
    )


def _get_active_rows(result: ReconciliationResult) -> DataFrame:
    return result.rows.filter(F.col("change") != "deleted").drop("change")
