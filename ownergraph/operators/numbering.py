"""Assign deterministic, consecutive ids in parallel.

Rows are numbered in content hash order, so ids are independent of input order and partitioning.
The hash space is split into equal ranges, one per task. Each task sorts its range and offsets its
ids by the row count of the preceding ranges. A task's rows and their order depend only on row
content, so a retried task assigns the same ids.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownergraph.operators.joins import estimate_row_bytes
from ownergraph.sources.scratch import MaterializedTable, materialize, save

ROW_HASH = "_row_hash"
# A task sorts its range in memory, so wide rows get more ranges than narrow ones.
ROWS_PER_RANGE = 4_000_000
BYTES_PER_RANGE = 96 << 20
# A shuffle map task buffers all the staged rows it reads, regardless of how well they compressed.
# By default Spark gives a task at most 32 files, so capping rows per file bounds that buffer.
ROWS_PER_FILE = ROWS_PER_RANGE // 32
# Maximum number of duplicates of one row that a single task assigns ids to.
COPIES_PER_TASK = 100_000


def assign_row_ids(
    df: DataFrame, id_column: str, first_id: int = 1
) -> tuple[DataFrame, int]:
    """Prepend consecutive ids starting at ``first_id``. Return the rows and the next unused id."""
    return assign_staged_row_ids(stage_for_numbering(df), id_column, first_id)


def stage_for_numbering(df: DataFrame) -> MaterializedTable:
    """Materialize the rows and estimate their size (step 1 of ``assign_row_ids``)."""
    return save(df, rows_per_file=ROWS_PER_FILE, size=F.sum(estimate_row_bytes(df)))


def assign_staged_row_ids(
    staged: MaterializedTable,
    id_column: str,
    first_id: int = 1,
    where: Column | None = None,
) -> tuple[DataFrame, int]:
    """Number the staged rows, optionally filtered by ``where`` (step 2 of ``assign_row_ids``)."""
    rows = staged.rows if where is None else staged.rows.filter(where)
    columns = rows.columns
    # Hashes do not compress, so they are computed where they are needed, not stored or shuffled.
    row_hash = F.xxhash64(*columns)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_ranges = max(
        staged.count / ROWS_PER_RANGE, (staged.metrics["size"] or 0) / BYTES_PER_RANGE
    )
    num_ranges = max(cores, math.ceil(min_ranges))
    unsigned_hash = F.shiftright(row_hash, 32) + (1 << 31)
    rows = rows.withColumn(
        "_part", F.shiftright(unsigned_hash * num_ranges, 32).cast("int")
    )

    row_counts = _count_rows_per_partition(rows)
    total_rows = sum(row_counts.values())
    offset = _partition_offset(row_counts, first_id)
    # Hashes are uniformly distributed, so only heavily duplicated rows can cause significant skew.
    skew_threshold = 1.25 * total_rows / num_ranges + COPIES_PER_TASK
    skewed_partitions = [
        partition for partition, count in row_counts.items() if count > skew_threshold
    ]
    is_skewed = F.col("_part").isin(skewed_partitions)

    numbered = (
        rows.filter(~is_skewed)
        .repartitionById(num_ranges, "_part")
        .withColumn(ROW_HASH, row_hash)
        .sortWithinPartitions(ROW_HASH, *columns)
        .select((offset + _row_index_in_partition()).alias(id_column), *columns)
    )
    if skewed_partitions:
        duplicate_counts = (
            rows.filter(is_skewed)
            .groupBy(*rows.columns)
            .agg(F.count("*").alias("_copies"))
        )
        running_count = F.sum("_copies").over(
            Window.partitionBy("_part").orderBy(row_hash, *columns)
        )
        expanded = _expand_copies(
            duplicate_counts, offset + running_count - 1, id_column, num_ranges
        )
        numbered = numbered.unionByName(expanded.select(id_column, *columns))
    return numbered, first_id + total_rows


def with_global_position(
    df: DataFrame, order: Sequence[str], position_column: str
) -> DataFrame:
    """Add a zero-based global row index using a distributed sort. ``order`` must have no ties."""
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_part": F.spark_partition_id(),
                position_column: _row_index_in_partition(),
            }
        )
    )
    offset = _partition_offset(_count_rows_per_partition(sorted_df), 0)
    return sorted_df.withColumn(position_column, offset + F.col(position_column)).drop(
        "_part"
    )


def _row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition: the low 33 bits of Spark's row id."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def _count_rows_per_partition(rows: DataFrame) -> dict[int, int]:
    """Count the rows in each ``_part``. Collects at most one count per task in the stage."""
    return dict(rows.groupBy("_part").count().collect())


def _partition_offset(row_counts: Mapping[int, int], start: int) -> Column:
    last_partition = max(row_counts, default=0)
    offsets = accumulate(
        (row_counts.get(partition, 0) for partition in range(last_partition)),
        initial=start,
    )
    return F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col("_part")
    ]


def _expand_copies(
    duplicate_counts: DataFrame, last_id: Column, id_column: str, num_partitions: int
) -> DataFrame:
    """Expand each aggregated row into ``_copies`` rows with consecutive ids ending at ``last_id``.

    Duplicates are shuffled as a count, and their id range is distributed across tasks in chunks.
    """
    range_end = F.col("_last")
    chunk_start = F.col("_chunk")
    chunk_starts = F.sequence(
        range_end - F.col("_copies") + 1, range_end, F.lit(COPIES_PER_TASK).cast("long")
    )
    ids = F.sequence(chunk_start, F.least(chunk_start + COPIES_PER_TASK - 1, range_end))
    return (
        duplicate_counts.withColumn("_last", last_id)
        .withColumn("_chunk", F.explode(chunk_starts))
        .repartition(num_partitions, "_chunk")
        .withColumn(id_column, F.explode(ids))
    )
