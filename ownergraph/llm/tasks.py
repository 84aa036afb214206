"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ownergraph.llm.arrays import sizes_to_bounds, run_bounds
from ownergraph.session import add_library_to_worker_path

# Process text in chunks of this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Columns = Sequence[pa.Array | np.ndarray | list]
Batches = Iterable[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and make the library importable on workers."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    add_library_to_worker_path(spark)


def slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield row slices whose ``sizes``, excluding the last row, sum to at most ``chunk_size``."""
    for start, end in pairwise(
        run_bounds(sizes_to_bounds(sizes)[:-1] // chunk_size).tolist()
    ):
        yield slice(start, end)


def iter_chunks(
    batches: Batches, column: str | int, chunk_size: int = CHUNK_BYTES
) -> Batches:
    """Yield chunks of whole rows with about ``chunk_size`` bytes or elements in ``column``."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for row_slice in slices(length_fn(values).fill_null(0).to_numpy(), chunk_size):
            yield batch[row_slice]


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow arrays, NumPy arrays or lists to a record batch with the given schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields lists of columns."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def add_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the columns in ``schema``, computed by applying ``func`` to chunks of ``input_col``.

    Preserves every row and does not shuffle. Existing columns with the same names are replaced.
    """
    positional_df, kept_indices, output_schema, output_names = (
        _prepare_positional_columns(df, schema)
    )
    input_index = _column_index(df, input_col)

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, input_index, chunk_size):
            yield [*map(chunk.column, kept_indices), *func(chunk.column(input_index))]

    return map_batches(positional_df, process_partition, output_schema).toDF(
        *output_names
    )


def add_columns_by_group(
    df: DataFrame,
    input_col: str,
    other_df: DataFrame,
    key: str,
    func: Callable[[pa.Array, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``add_columns``, but cogroup with ``other_df`` on ``key`` and call ``func`` per group.

    The caller must ensure that both sides of each group fit in a single task.
    """
    prepare_workers(df.sparkSession)
    positional_df, kept_indices, output_schema, output_names = (
        _prepare_positional_columns(df, schema)
    )
    input_index = _column_index(df, input_col)
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(rows: pa.Table, other_rows: pa.Table) -> pa.Table:
        columns = [column.combine_chunks() for column in rows.columns]
        new_columns = func(columns[input_index], other_rows)
        return pa.table(
            to_record_batch(
                [*(columns[i] for i in kept_indices), *new_columns], arrow_schema
            )
        )

    cogrouped = positional_df.groupBy(f"_{_column_index(df, key)}").cogroup(
        other_df.groupBy(key)
    )
    return cogrouped.applyInArrow(process_group, output_schema).toDF(*output_names)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def select_matching_columns(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select the columns of ``reference_df`` from ``df``, in the same order."""
    return df.select(
        [F.col("`" + name.replace("`", "``") + "`") for name in reference_df.columns]
    )


def _column_index(df: DataFrame, column: str) -> int:
    return [name.lower() for name in df.columns].index(column.lower())


def _prepare_positional_columns(
    df: DataFrame, schema: str
) -> tuple[DataFrame, list[int], StructType, list[str]]:
    """Return ``df`` with positional names, the column indices to keep, and the output schema and names.

    Columns are passed to Python by position to support duplicate names and names containing dots.
    """
    new_fields = StructType.fromDDL(schema)
    kept_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in new_fields.names
    ]
    positional_df = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    output_schema = StructType(
        [*(positional_df.schema[i] for i in kept_indices), *new_fields]
    )
    return (
        positional_df,
        kept_indices,
        output_schema,
        [*(df.columns[i] for i in kept_indices), *new_fields.names],
    )
