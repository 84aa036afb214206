"""The twelve input tables, validated against their declared schemas on read."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from ownergraph.rules import OWNERSHIP_SOURCE, REGISTER_SOURCE
from ownergraph.session import apply_defaults, run_concurrently
from ownergraph.sources.schemas import ID, INPUTS, OPTIONAL_COLUMNS, SOURCE_ID


class InputError(ValueError):
    """Raised when input tables are missing or do not match their declared schemas."""

    def __init__(self, problems: list[str]):
        super().__init__("unusable input:\n  " + "\n  ".join(problems))
        self.problems = problems


class Inputs:
    """Reader for a folder with one Parquet file or folder, ``<name>.parquet``, per input table.

    ``inputs["nodes"]`` returns the declared columns cast to their declared types; other columns are
    ignored. A missing table, a missing column or a type that cannot be cast losslessly raises
    ``InputError``, because Spark would otherwise silently read nulls or lose precision in ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame | None] = {}

    def __getitem__(self, name: str) -> DataFrame:
        self.check([name])
        df = self._opened[name]
        return df.to(StructType([f for f in INPUTS[name] if f.name in df.columns]))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def check(
        self, names: Iterable[str] = INPUTS, require_optional: bool = False
    ) -> None:
        """Validate the given tables, raising a single ``InputError`` that lists every mismatch."""
        names = list(names)
        unopened = [name for name in names if name not in self._opened]
        tables = run_concurrently(
            self.spark, *[partial(self._open, name) for name in unopened]
        )
        self._opened.update(zip(unopened, tables))
        problems = [p for name in names for p in self._problems(name, require_optional)]
        if problems:
            raise InputError(problems)

    def _open(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _problems(self, name: str, require_optional: bool) -> list[str]:
        df = self._opened[name]
        if df is None:
            return [f"{name}: no table at {self.path(name)}"]
        actual_types = {field.name: field.dataType for field in df.schema}
        problems = []
        for field in INPUTS[name]:
            if field.name not in actual_types:
                if require_optional or field.name not in OPTIONAL_COLUMNS:
                    problems.append(f"{name}.{field.name}: column is missing")
            elif not _is_lossless_cast(actual_types[field.name], field.dataType):
                problems.append(
                    f"{name}.{field.name}: expected {field.dataType.simpleString()}, "
                    f"found {actual_types[field.name].simpleString()}"
                )
        return problems


def source_column(table_name: str) -> Column:
    """Return the warehouse ``source`` expression for a node, address or relationship table."""
    if table_name.startswith("ownership_"):
        return F.lit(OWNERSHIP_SOURCE)
    if table_name.startswith("register_"):
        return F.lit(REGISTER_SOURCE)
    return F.col("sourceid" if table_name.startswith("leak_") else "source")


def _is_lossless_cast(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, IntegralType):
        return expected in (ID, SOURCE_ID)
    if isinstance(actual, DecimalType):
        return (
            expected == SOURCE_ID
            and actual.scale == 0
            and actual.precision <= SOURCE_ID.precision
        )
    return actual == expected
