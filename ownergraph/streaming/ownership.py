"""Streaming jobs for ownership statements."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ownergraph.functions.times import more_than_hours_after, utc_date
from ownergraph.operators.lookup import lookup_by_keys
from ownergraph.plans.edges import (
    EDGE_COLUMNS,
    START,
    TARGET,
    resolve_statement_parties,
    ownership_parties,
)
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize, save, scratch_scope
from ownergraph.sources.tables import Table
from ownergraph.streaming.base import StreamJob, micro_batch

LATE_AFTER_HOURS = 30 * 24


class OwnershipEdgeLoader(StreamJob):
    """Appends each statement's edges and quarantines statements with an unknown party."""

    reads = ("ownership_relationships",)

    @cached_property
    def edges(self) -> Table:
        """Table of edges from companies to their holders."""
        return Table(self.spark, f"{self.folder}/edges")

    @cached_property
    def quarantine(self) -> Table:
        """Table of statements that produced no edge, each with a rejection ``reason``."""
        return Table(self.spark, f"{self.folder}/quarantine")

    def writer(self, statements: DataFrame) -> DataStreamWriter:
        # Materialize a sorted copy once per start, so small batches read only the parties needed.
        parties = materialize(
            ownership_parties(self.inputs["nodes"]), sorted_by=["source_id"]
        )
        party_id = F.explode(F.array("subject_statement_id", "interest_statement_id"))
        reason = F.when(F.col(START.id).isNull(), "unknown company")
        reason = reason.when(F.col(TARGET.id).isNull(), "unknown holder")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                lookup_keys = save(
                    batch_df.select(party_id.alias("source_id")).distinct()
                )
                batch_parties = lookup_by_keys(
                    parties, lookup_keys.rows, lookup_keys.count
                )
                resolved_df = resolve_statement_parties(batch_df, batch_parties, "left")
                resolved_df = materialize(resolved_df.withColumn("reason", reason))
                is_valid = F.col("reason").isNull()
                batch = micro_batch(batch_id)
                self.edges.append(
                    resolved_df.filter(is_valid).select(*EDGE_COLUMNS), batch
                )
                self.quarantine.append(
                    resolved_df.filter(~is_valid).select(*batch_df.columns, "reason"),
                    batch,
                )

        return statements.writeStream.foreachBatch(process_batch)

    def read(self) -> DataFrame:
        return self.edges.read()


class StatementCounter(StreamJob):
    """Counts statements by UTC filing date, keeping one state row per day."""

    reads = ("ownership_relationships",)

    @cached_property
    def counts(self) -> Table:
        """Table of daily counts, fully overwritten after each micro-batch."""
        return Table(self.spark, f"{self.folder}/daily_counts")

    def writer(self, statements: DataFrame) -> DataStreamWriter:
        is_late = more_than_hours_after("loaded_at", "stated_at", LATE_AFTER_HOURS)
        daily_counts = statements.groupBy(
            utc_date("stated_at").alias("stated_day")
        ).agg(
            F.count("*").alias("statements"),
            F.count_if(F.col("share_pct") == 0).alias("ended"),
            F.count_if(is_late).alias("late"),
        )
        stream_writer = daily_counts.writeStream.outputMode("complete")
        return stream_writer.foreachBatch(
            lambda batch_df, _: self.counts.replace(batch_df)
        )

    def read(self) -> DataFrame:
        return self.counts.read()


def stream_ownership_edges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append ownership edges as statements arrive and return the stored edges."""
    return OwnershipEdgeLoader(Inputs(spark, input_dir), output_dir).backfill()


def stream_statement_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count ownership statements, ended holdings and late arrivals by filing date."""
    return StatementCounter(Inputs(spark, input_dir), output_dir).backfill()
