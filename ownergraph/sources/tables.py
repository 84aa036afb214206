"""Versioned output tables with atomic commits.

Each write goes to a new folder under ``data/``. It is committed when a numbered manifest under
``versions/`` references that folder, so a job that fails midway leaves the table unchanged. Files
are never overwritten or deleted, and earlier versions stay readable. Each table supports only one
writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ownergraph.operators.joins import skew_join
from ownergraph.operators.lookup import lookup_by_keys
from ownergraph.sources import files
from ownergraph.sources.scratch import MaterializedTable, write_observed

MERGE_AT_PATHS = 24
_PARTITION_COLUMN = "table_part"


class Batch(NamedTuple):
    """Idempotency key for a write, so that replaying it after a restart is a no-op.

    Each delivery has its own ``origin``. A stream uses one origin with an increasing ``number``.
    """

    origin: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """Manifest of a table version. ``paths`` are relative to the table's ``data`` folder.

    If ``awaits`` names a commit marker, the version is not visible until that marker exists in the
    table's folder or its parent.
    """

    number: int = 0
    schema: dict[str, Any] | None = None
    paths: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)
    awaits: str | None = None


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed."""

    paths: list[str]
    path: str
    schema: StructType
    count: int


class Table:
    """A versioned table that supports full overwrite, append and overwrite by predicate.

    ``sorted_by`` is an optional lookup key to sort the files by. ``part`` is an optional
    low-cardinality string expression to partition the data by, with one folder per value.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sorted_by: Sequence[str] = (),
        part: Column | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._sorted_by = sorted_by
        self._part = part
        self._format = file_format
        self._seen: Version | None = None

    def version(self, number: int | None = None) -> Version:
        """Return the given version or the current one, which is 0 before the first commit."""
        version = self._last_written() if number is None else self._written(number)
        markers = [
            f"{folder}/{version.awaits}" for folder in (self.folder, self._parent)
        ]
        if version.awaits and not any(
            files.exists(self.spark, marker) for marker in markers
        ):
            previous = (
                self.version(version.number - 1) if version.number > 1 else Version()
            )
            return replace(previous, number=version.number)
        return version

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().schema is not None

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        return (
            batch is not None
            and self.version().batches.get(batch.origin, -1) >= batch.number
        )

    def read(self, number: int | None = None) -> DataFrame:
        """Read the given version, or the current one by default."""
        version = self.version(number)
        return self._scan(version, version.paths)

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Write ``rows`` without committing, so that they can be validated first."""
        write_id = uuid.uuid4().hex
        path = f"{self.folder}/data/{write_id}"
        if self._part is None:
            count = write_observed(rows, path, self._sorted_by, [], self._format)[
                "count"
            ]
            return StagedWrite([write_id], path, rows.schema, count)
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, self._part)
        count = write_observed(
            partitioned_df, path, self._sorted_by, [_PARTITION_COLUMN], self._format
        )["count"]
        partitions = [
            name
            for name in files.list_names(self.spark, path)
            if name.startswith(_PARTITION_COLUMN)
        ]
        return StagedWrite(
            [f"{write_id}/{name}" for name in partitions], path, rows.schema, count
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read the rows of a staged write without publishing it."""
        return self._scan(Version(schema=staged.schema.jsonValue()), staged.paths)

    def publish(self, staged: StagedWrite, **properties: Any) -> None:
        """Commit a staged write as a full overwrite of the table."""
        self._commit(self.version(), [], staged, None, properties)

    @staticmethod
    def publish_together(*changes: tuple[Table, StagedWrite, dict[str, Any]]) -> None:
        """Atomically publish staged writes and properties to tables that share a parent folder."""
        first_table = changes[0][0]
        marker = f"commits/{uuid.uuid4().hex}"
        for table, staged, properties in changes:
            table._commit(table.version(), [], staged, None, properties, awaits=marker)
        # The parent marker commits all tables. Per-table markers let each be copied independently.
        for folder in (first_table._parent, *(table.folder for table, _, _ in changes)):
            files.create_text(first_table.spark, f"{folder}/{marker}", "")

    def replace(self, rows: DataFrame, **properties: Any) -> None:
        """Overwrite the table with ``rows``."""
        self.publish(self.stage(rows), **properties)

    def append(
        self, rows: DataFrame, batch: Batch | None = None, **properties: Any
    ) -> None:
        """Append ``rows`` unless ``batch`` was already applied. Compact small appends as needed."""
        if self.has_applied(batch):
            return
        base = self.version()
        retained_paths = base.paths[: self.paths_worth_keeping()]
        if paths_to_compact := base.paths[len(retained_paths) :]:
            rows = self._scan(base, paths_to_compact).unionByName(rows)
        self._commit(base, retained_paths, self.stage(rows), batch, properties)

    def paths_worth_keeping(self) -> int:
        """Return how many of the oldest paths the next append excludes from compaction.

        Below ``MERGE_AT_PATHS``, nothing is compacted. Otherwise compaction starts at the first
        path no larger than all later paths combined, so a row is rewritten only when the data
        stored with it has doubled.
        """
        locations = self.locations()
        if len(locations) < MERGE_AT_PATHS:
            return len(locations)
        sizes = [files.size(self.spark, location) for location in locations]
        return next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )

    def replace_where(
        self,
        predicate: Column,
        rows: DataFrame,
        skip_partitions: Collection[str] = (),
        **properties: Any,
    ) -> None:
        """Delete the rows matching ``predicate`` and insert ``rows`` in a single commit.

        Rows where the predicate is null are retained. ``skip_partitions`` are neither read nor
        rewritten, so they must not contain matching rows.
        """
        base = self.version()
        skip_suffixes = tuple(
            f"/{_PARTITION_COLUMN}={value}" for value in skip_partitions
        )
        retained_paths = [path for path in base.paths if path.endswith(skip_suffixes)]
        paths_to_rewrite = [
            path for path in base.paths if not path.endswith(skip_suffixes)
        ]
        if paths_to_rewrite:
            retained_df = self._scan(base, paths_to_rewrite).filter(
                ~predicate.eqNullSafe(True)
            )
            rows = retained_df.unionByName(rows)
        self._commit(base, retained_paths, self.stage(rows), None, properties)

    def locations(self) -> list[str]:
        """Return the data folders of the current version, for external readers."""
        return [f"{self.folder}/data/{path}" for path in self.version().paths]

    def unused_folders(self) -> list[str]:
        """Return data folders the current version does not reference, for retention cleanup."""
        referenced = {path.split("/")[0] for path in self.version().paths}
        names = files.list_names(self.spark, f"{self.folder}/data")
        return [
            f"{self.folder}/data/{name}" for name in names if name not in referenced
        ]

    @property
    def _parent(self) -> str:
        return self.folder.rpartition("/")[0]

    def _last_written(self) -> Version:
        if self._seen is None:
            names = files.list_names(self.spark, f"{self.folder}/versions")
            numbers = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
            self._seen = self._written(max(numbers)) if numbers else Version()
        while files.exists(self.spark, self._version_path(self._seen.number + 1)):
            self._seen = self._written(self._seen.number + 1)
        return self._seen

    def _written(self, number: int) -> Version:
        return Version(
            **json.loads(files.read_text(self.spark, self._version_path(number)))
        )

    def _version_path(self, number: int) -> str:
        return f"{self.folder}/versions/{number:010d}.json"

    def _scan(self, version: Version, paths: Sequence[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.load(
            [f"{self.folder}/data/{path}" for path in paths], self._format
        )

    def _commit(
        self,
        base: Version,
        kept: Sequence[str],
        staged: StagedWrite,
        batch: Batch | None,
        properties: dict[str, Any],
        awaits: str | None = None,
    ) -> None:
        if kept and _column_types(StructType.fromJson(base.schema)) != _column_types(
            staged.schema
        ):
            raise ValueError(f"the new rows do not have the columns of {self.folder}")
        version = Version(
            number=base.number + 1,
            schema=base.schema if kept else staged.schema.jsonValue(),
            paths=[*kept, *staged.paths],
            batches={**base.batches, **dict([batch] if batch else [])},
            properties={**base.properties, **properties},
            awaits=awaits,
        )
        manifest_json = json.dumps(asdict(version))
        files.create_text(self.spark, self._version_path(version.number), manifest_json)
        self._seen = version


class KeyedTable:
    """A merge-on-read table where each upsert replaces all rows for a set of non-null keys.

    An upsert writes only its own rows, so its cost is independent of table size; readers filter out
    superseded rows. The table is compacted once the accumulated changes outgrow the base data.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        self.changes = Table(spark, folder, sorted_by=key)
        self.key = list(key)

    def read(self, keys: MaterializedTable | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``keys``.

        ``keys`` must be distinct and may omit trailing key columns.
        """
        version = self.changes.version()
        changelog_df = self.changes.read(version.number or None)
        if keys is not None:
            changelog_df = lookup_by_keys(changelog_df, keys.rows, keys.count)
        rows = changelog_df.filter("_live")
        if len(version.paths) > 1:
            latest_changes_df = (
                changelog_df.filter(
                    F.col("_change") > version.properties["oldest_change"]
                )
                .groupBy(self.key)
                .agg(F.max("_change").alias("_latest"))
            )
            rows = skew_join(rows, latest_changes_df, self.key, "left")
            rows = rows.filter(F.col("_change") == F.coalesce("_latest", "_change"))
        return rows.select(*changelog_df.drop("_live", "_change").columns)

    def replace(self, rows: DataFrame, **properties: Any) -> None:
        """Overwrite the table with ``rows``."""
        change_id = self.changes.version().number + 1
        self.changes.replace(
            _with_change_metadata(rows, change_id, True),
            oldest_change=change_id,
            **properties,
        )

    def upsert(
        self,
        rows: DataFrame,
        cleared: DataFrame | None = None,
        batch: Batch | None = None,
        **properties: Any,
    ) -> None:
        """Replace the stored rows for each key in ``rows``, and delete keys only in ``cleared``."""
        if self.changes.exists() and not self.changes.paths_worth_keeping():
            self.replace(self.read())
        base = self.changes.version()
        changes_df = _with_change_metadata(rows, base.number + 1, True)
        if cleared is not None:
            tombstones_df = _with_change_metadata(
                cleared.select(self.key), base.number + 1, False
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        oldest_change = base.properties.get("oldest_change", base.number + 1)
        self.changes.append(
            changes_df, batch, oldest_change=oldest_change, **properties
        )


def _with_change_metadata(rows: DataFrame, change_id: int, is_live: bool) -> DataFrame:
    return rows.withColumns(
        {"_change": F.lit(change_id).cast("long"), "_live": F.lit(is_live)}
    )


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
