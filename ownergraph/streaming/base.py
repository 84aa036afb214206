"""Shared sources, checkpointing and state store configuration for the streaming jobs."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any, ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.session import is_local
from ownergraph.sources import files
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.schemas import INPUTS
from ownergraph.sources.scratch import scratch_folder
from ownergraph.sources.tables import Batch

# Jobs keep late rows, so there is no watermark and state is unbounded. RocksDB keeps it off-heap.
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_DEFAULTS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
REPLAY_FILE_BYTES = 4 << 20

# A query copies the session config on startup, so queries must start one at a time.
_query_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession,
    table_name: str,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of an input table."""
    reader = spark.readStream.schema(INPUTS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    inputs: Inputs, table_name: str, folder: str, min_batches: int = 3
) -> DataFrame:
    """Replay a stored input table as a stream of at least ``min_batches`` micro-batches.

    A table with enough files is streamed in place, and new data must arrive as new files. Otherwise
    it is copied to files under ``folder``. Later runs append only the rows missing from the copy,
    so a restarted stream still finds its existing files and picks up every new row.
    """
    spark = inputs.spark
    df = inputs[table_name]
    location = inputs.path(table_name)
    copy_exists = files.exists(spark, folder)
    if len(paths := df.inputFiles()) < min_batches or copy_exists:
        num_partitions = min_batches * (
            1 + files.total_size(spark, paths) // (min_batches * REPLAY_FILE_BYTES)
        )
        read_copy = partial(spark.read.schema(df.schema).parquet, folder)
        missing_df = df.exceptAll(read_copy()) if copy_exists else df
        if not (copy_exists and missing_df.isEmpty()):
            missing_df.repartition(num_partitions).write.mode("append").parquet(folder)
        paths, location = read_copy().inputFiles(), folder
    return read_stream(spark, table_name, location, max(1, len(paths) // min_batches))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, no matter how late they arrive.

    Spark shuffles every row to its state partition before deduplicating, which would send all
    duplicates of a hot key to one task. To limit that skew, each Arrow batch is deduplicated
    map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def micro_batch(batch_id: int) -> Batch:
    """Return the idempotency key that a table records for a micro-batch."""
    return Batch("stream", batch_id)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder.

    When restarted on the same folder, a job resumes from its checkpoint with exactly-once
    semantics.
    """

    # Input tables whose streams are passed to ``start``, in argument order.
    reads: ClassVar[tuple[str, ...]]

    def __init__(self, inputs: Inputs, folder: str | None = None):
        self.inputs = inputs
        self.spark = inputs.spark
        self.folder = folder or scratch_folder(inputs.spark, "stream")

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the job. Without a ``trigger``, it processes all available data and then stops."""
        writer = self.writer(*streams).trigger(**(trigger or {"availableNow": True}))
        with _query_start_lock, _state_defaults(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def backfill(self) -> DataFrame:
        """Replay the stored input tables through the job and return its output."""
        streams = [
            replay_as_stream(self.inputs, name, f"{self.folder}/replay/{name}")
            for name in self.reads
        ]
        self.start(*streams).awaitTermination()
        return cast_ids_to_string(self.read())


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STATE_DEFAULTS``, unless the session sets a state store provider."""
    defaults = STATE_DEFAULTS if spark.conf.get(STATE_PROVIDER, None) is None else {}
    if is_local(spark):
        # Stateful partitions are never coalesced, and 200 state stores would overload one machine.
        cores = spark.sparkContext.defaultParallelism
        defaults = {**defaults, "spark.sql.shuffle.partitions": str(cores)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
