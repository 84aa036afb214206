"""Build and persist the warehouse: first the address table, then the edge table from it."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.operators.joins import union_all
from ownergraph.operators.numbering import (
    assign_row_ids,
    assign_staged_row_ids,
    stage_for_numbering,
)
from ownergraph.plans import edges
from ownergraph.plans.addresses import resolve_all_addresses
from ownergraph.plans.gazetteer import Gazetteer
from ownergraph.rules import COMPATIBLE, CORRECTED, Rules
from ownergraph.session import run_concurrently
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.schemas import ADDRESS_INPUTS, ADDRESSES, INPUTS
from ownergraph.sources.scratch import (
    MaterializedTable,
    materialize_and_clean,
    scratch_folder,
    scratch_scope,
)
from ownergraph.sources.tables import StagedWrite, Table

log = logging.getLogger(__name__)


class IntegrityError(RuntimeError):
    """A strict build met repeated vertex keys or texts too long for the edge table."""


@dataclass(frozen=True)
class Graph:
    """The tables that reports read. ``relations`` references the ids in ``addresses``."""

    relations: DataFrame
    addresses: DataFrame
    nodes: DataFrame
    cities: DataFrame
    countries: DataFrame

    @classmethod
    def derive(
        cls,
        inputs: Inputs,
        rules: Rules = CORRECTED,
        with_addresses: bool = True,
        with_texts: bool = True,
    ) -> Graph:
        """Compute the graph for a single report when no persisted warehouse is available.

        The edges stay lazy and have no ``rel_id``, so Spark can prune edge types that the report
        does not read. Address ids are unique but only valid within this graph. Reports that read
        no address edges can disable ``with_addresses`` to skip address matching. Reports that read
        neither ``address`` nor ``city`` can disable ``with_texts`` to materialize less data.
        """
        inputs.check()
        gazetteer = Gazetteer.read(inputs, rules)

        def resolve_addresses() -> DataFrame:
            df = resolve_all_addresses(inputs, gazetteer).drop("match_pass")
            df = df if with_texts else df.drop("address", "city")
            return df.select(F.monotonically_increasing_id().alias("address_id"), "*")

        if with_addresses:
            addresses = materialize_and_clean(inputs.spark, resolve_addresses)
        else:
            addresses = inputs.spark.createDataFrame([], ADDRESSES).limit(0)
        return cls.link(inputs, addresses, gazetteer)

    @classmethod
    def link(cls, inputs: Inputs, addresses: DataFrame, gazetteer: Gazetteer) -> Graph:
        """Build the graph from an existing address table."""
        relations = edges.build_all_edges(inputs, addresses, gazetteer)
        valid_relations = relations.filter(edges.first_oversized_column().isNull())
        return cls(
            valid_relations,
            addresses,
            inputs["nodes"],
            gazetteer.cities,
            gazetteer.countries,
        )


def build_address_table(inputs: Inputs, gazetteer: Gazetteer) -> DataFrame:
    """Resolve all addresses and assign each row an ``address_id``."""
    resolved = resolve_all_addresses(inputs, gazetteer).drop("match_pass")
    return assign_row_ids(resolved, "address_id")[0]


class Warehouse:
    """The warehouse tables persisted in one output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self.addresses = Table(spark, f"{folder}/addresses")
        self.relations = edges.edge_table(spark, f"{folder}/relations")
        self.rejected_relations = Table(spark, f"{folder}/rejected_relations")
        self.vertex_key_violations = Table(spark, f"{folder}/vertex_key_violations")
        self.load_audit = Table(spark, f"{folder}/load_audit")

    def rebuild(
        self,
        inputs: Inputs,
        rules: Rules = COMPATIBLE,
        run_id: str | None = None,
        strict: bool = False,
        addresses_only: bool = False,
    ) -> DataFrame:
        """Overwrite the warehouse tables and return the load audit (row counts per source).

        Args:
            inputs: The input tables, fully validated before anything is written.
            rules: ``COMPATIBLE`` or ``CORRECTED``.
            run_id: The id of an interrupted run to resume; its completed tables are kept.
                By default every call starts a new run.
            strict: Raise ``IntegrityError`` on invalid edges, before any table is overwritten,
                instead of quarantining the violations and continuing.
            addresses_only: Stop after writing the address table.
        """
        run = {
            "id": run_id or uuid.uuid4().hex,
            "rules": rules.name,
            "inputs": inputs.folder,
        }
        log.info(
            "run %s builds the warehouse under the %s rules", run["id"], rules.name
        )
        inputs.check(ADDRESS_INPUTS if addresses_only else INPUTS)
        gazetteer = Gazetteer.read(inputs, rules)

        staged_addresses = None
        if self.addresses.version().properties.get("run") != run:
            with scratch_scope():
                staged_addresses = self.addresses.stage(
                    build_address_table(inputs, gazetteer)
                )
            # Publishing now makes the run resumable, but strict runs must validate the edges first.
            if addresses_only or not strict:
                self.addresses.publish(
                    staged_addresses, run=run, next_id=staged_addresses.count + 1
                )
                staged_addresses = None
        built_tables = {"addresses": self.addresses}

        if not addresses_only:
            lineage = {"run": run, "addresses_version": self.addresses.version().number}
            if (
                staged_addresses
                or not lineage.items() <= self.relations.version().properties.items()
            ):
                with scratch_scope():
                    self._load_relations(
                        inputs, gazetteer, strict, run, staged_addresses
                    )
            built_tables["relations"] = self.relations

        self.load_audit.replace(_count_rows_per_source(built_tables), run=run)
        return self.load_audit.read()

    def graph(self, inputs: Inputs) -> Graph:
        """Read the edges with the address version they were built from, even during a rebuild."""
        version = self.relations.version()
        return Graph(
            self.relations.read(version.number or None),
            self.addresses.read(version.properties["addresses_version"]),
            inputs["nodes"],
            inputs["cities"],
            inputs["countries"],
        )

    def _load_relations(
        self,
        inputs: Inputs,
        gazetteer: Gazetteer,
        strict: bool,
        run: dict,
        staged_addresses: StagedWrite | None,
    ) -> None:
        """Build and validate the edges, then publish them with any ``staged_addresses``."""
        addresses = (
            self.addresses.read_staged(staged_addresses)
            if staged_addresses
            else self.addresses.read()
        )
        vertices = edges.leak_vertices(inputs["nodes"], addresses)

        def stage_edges() -> MaterializedTable:
            all_edges = edges.build_all_edges(inputs, addresses, gazetteer)
            return stage_for_numbering(
                all_edges.withColumn("too_long", edges.first_oversized_column())
            )

        staged_edges, violations = run_concurrently(
            inputs.spark,
            stage_edges,
            lambda: self.vertex_key_violations.stage(
                edges.find_duplicate_vertex_keys(vertices)
            ),
        )
        is_valid = F.col("too_long").isNull()
        (edges_with_ids, next_id), rejects = run_concurrently(
            inputs.spark,
            lambda: assign_staged_row_ids(staged_edges, "rel_id", where=is_valid),
            lambda: self.rejected_relations.stage(staged_edges.rows.filter(~is_valid)),
        )
        if violations.count or rejects.count:
            error_summary = (
                f"{violations.count} repeated vertex keys (see {violations.path}) and "
                f"{rejects.count} over-long edges (see {rejects.path})"
            )
            if strict:
                raise IntegrityError(error_summary)
            log.warning("going on despite %s", error_summary)

        relations = self.relations.stage(edges_with_ids.drop("too_long"))
        lineage = {
            "run": run,
            "addresses_version": self.addresses.version().number
            + bool(staged_addresses),
        }
        changes = [
            (self.vertex_key_violations, violations, lineage),
            (self.rejected_relations, rejects, lineage),
            (self.relations, relations, {"next_id": next_id, **lineage}),
        ]
        if staged_addresses:
            changes.append(
                (
                    self.addresses,
                    staged_addresses,
                    {"run": run, "next_id": staged_addresses.count + 1},
                )
            )
        Table.publish_together(*changes)


def _count_rows_per_source(tables: dict[str, Table]) -> DataFrame:
    sources = union_all(
        table.read().select(F.lit(name).alias("table_name"), "source")
        for name, table in tables.items()
    )
    return sources.groupBy("table_name", "source").agg(F.count("*").alias("row_count"))


def _build_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    rules: Rules,
    addresses_only: bool,
) -> Warehouse:
    warehouse = Warehouse(spark, output_dir or scratch_folder(spark, "warehouse"))
    warehouse.rebuild(Inputs(spark, input_dir), rules, addresses_only=addresses_only)
    return warehouse


def build_addresses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the address table from all three datasets and return the persisted rows."""
    warehouse = _build_warehouse(
        spark, input_dir, output_dir, COMPATIBLE, addresses_only=True
    )
    return cast_ids_to_string(warehouse.addresses.read())


def build_addresses_corrected(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the address table with the corrected rules and return the persisted rows."""
    warehouse = _build_warehouse(
        spark, input_dir, output_dir, CORRECTED, addresses_only=True
    )
    return cast_ids_to_string(warehouse.addresses.read())


def build_relations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the address and edge tables and return the persisted edges."""
    warehouse = _build_warehouse(
        spark, input_dir, output_dir, COMPATIBLE, addresses_only=False
    )
    return cast_ids_to_string(warehouse.relations.read())


def build_relations_corrected(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild both tables with the corrected rules and return the persisted edges."""
    warehouse = _build_warehouse(
        spark, input_dir, output_dir, CORRECTED, addresses_only=False
    )
    return cast_ids_to_string(warehouse.relations.read())


def rebuild_warehouse(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse in two separate steps of one run, and return the load audit.

    The first step stops after writing the addresses. The second resumes the run using only the
    state in the output folder, as a downstream workflow task would, and builds only the edges.
    """
    inputs = Inputs(spark, input_dir)
    run_id = uuid.uuid4().hex
    inputs.check()
    folder = output_dir or scratch_folder(spark, "warehouse")
    Warehouse(spark, folder).rebuild(inputs, run_id=run_id, addresses_only=True)
    return Warehouse(spark, folder).rebuild(inputs, run_id=run_id)
