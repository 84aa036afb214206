"""Streaming jobs for leak addresses and relationships."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ownergraph.plans.address_updates import AddressStore
from ownergraph.plans.addresses import LeakAddressFeed
from ownergraph.plans.gazetteer import Gazetteer
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.schemas import INPUTS
from ownergraph.streaming.base import StreamJob, deduplicate_stream, micro_batch


class AddressResolver(StreamJob):
    """Resolves the records affected by each micro-batch and upserts their addresses."""

    reads = ("leak_addresses",)

    @cached_property
    def store(self) -> AddressStore:
        """Store for the ingested rows and their resolved addresses."""
        return AddressStore(self.spark, self.folder)

    def writer(self, addresses: DataFrame) -> DataStreamWriter:
        gazetteer = Gazetteer.read(self.inputs)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.store.deliver(
                LeakAddressFeed(batch_df, gazetteer), micro_batch(batch_id)
            )

        return addresses.writeStream.foreachBatch(process_batch)

    def read(self) -> DataFrame:
        return self.store.resolved.read().drop("address_id")


class RelationshipDeduplicator(StreamJob):
    """Appends each relationship once. The deduplication key excludes ``loaded_at``."""

    reads = ("leak_relationships",)
    identity = (
        "sourceid",
        "node_id_start",
        "node_id_end",
        "rel_type",
        "start_date",
        "end_date",
    )

    def writer(self, relationships: DataFrame) -> DataStreamWriter:
        distinct = deduplicate_stream(relationships.select(*self.identity))
        return distinct.writeStream.format("parquet").option(
            "path", f"{self.folder}/relationships"
        )

    def read(self) -> DataFrame:
        schema = StructType(
            [INPUTS["leak_relationships"][name] for name in self.identity]
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/relationships")


def stream_resolve_addresses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve leak addresses as they arrive and return the stored address table."""
    return AddressResolver(Inputs(spark, input_dir), output_dir).backfill()


def stream_distinct_relationships(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate a stream of leak relationships, no matter how late duplicates arrive."""
    return RelationshipDeduplicator(Inputs(spark, input_dir), output_dir).backfill()
