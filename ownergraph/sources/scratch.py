"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the
planner accurate size statistics for downstream joins.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ownergraph.session import is_local
from ownergraph.sources.files import ManagedFolder

# The data is mostly ids and short strings, which compress poorly with the default codec.
_PARQUET_CODEC = "zstd"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}
_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ownergraph-"))
    return context.getCheckpointDir()


def _new_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(spark, scratch_root(spark), f"ownergraph-{label}")
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return the path of a new folder in the shared scratch space."""
    return _new_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track scratch folders created inside the block and delete them on exit."""
    scope_folders: list[ManagedFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()


@dataclass(frozen=True)
class MaterializedTable:
    """A scratch table and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: ManagedFolder

    def discard(self) -> None:
        """Delete the table's files. ``rows`` cannot be read afterwards."""
        self.folder.remove()


def write_observed(
    df: DataFrame,
    path: str,
    sorted_by: Sequence[str] = (),
    folders_by: Sequence[str] = (),
    file_format: str = "parquet",
    rows_per_file: int | None = None,
    **metrics: Column,
) -> dict[str, Any]:
    """Write ``df`` and return ``count`` and the given aggregates, in a single pass.

    With ``sorted_by``, files use small Parquet pages so selective key lookups skip most of them.
    """
    observation = Observation()
    metric_exprs = [
        expr.alias(name) for name, expr in {"count": F.count("*"), **metrics}.items()
    ]
    if sorted_by:
        df = df.sortWithinPartitions(*folders_by, *sorted_by)
    writer = df.observe(observation, *metric_exprs).write.options(
        **(_SMALL_PAGE_OPTIONS if sorted_by else {})
    )
    if file_format == "parquet":
        writer = writer.option("compression", _PARQUET_CODEC)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.save(
        path, file_format, partitionBy=list(folders_by) or None, ignoreNullFields=False
    )
    return observation.get


def save(
    df: DataFrame,
    sorted_by: Sequence[str] = (),
    rows_per_file: int | None = None,
    **metrics: Column,
) -> MaterializedTable:
    """Write ``df`` to scratch space, computing its row count and ``metrics`` in the same pass."""
    spark = df.sparkSession
    folder = _new_folder(spark, "step")
    observed = write_observed(
        df, folder.path, sorted_by, rows_per_file=rows_per_file, **metrics
    )
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    return MaterializedTable(materialized_df, observed["count"], observed, folder)


def materialize(df: DataFrame, sorted_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so downstream steps do not recompute it."""
    return save(df, sorted_by).rows


def materialize_and_clean(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    path = scratch_folder(spark, "step")
    with scratch_scope():
        result = build()
        result.write.parquet(path, compression=_PARQUET_CODEC)
    return spark.read.schema(result.schema).parquet(path)


def read_scratch_tables(tables: Sequence[MaterializedTable]) -> DataFrame:
    """Read the union of scratch tables that share a schema, using a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *[t.folder.path for t in tables]
    )
