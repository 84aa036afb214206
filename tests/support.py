"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import io
import math
import os
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ownergraph.plans.warehouse import Graph
from ownergraph.sources.schemas import ADDRESSES, INPUTS, RELATIONS


def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls and parsing ISO date/time strings."""
    arrow_schema = to_arrow_schema(schema)

    def coerce_value(value, arrow_type):
        if value is not None and pa.types.is_decimal(arrow_type):
            return Decimal(value)
        if isinstance(value, str) and pa.types.is_temporal(arrow_type):
            timestamp = datetime.fromisoformat(value)
            return timestamp.date() if pa.types.is_date(arrow_type) else timestamp
        return value

    records = [
        {f.name: coerce_value(value, f.type) for f, value in zip(arrow_schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a StructType, input table name or DDL string."""
    if isinstance(schema, str):
        schema = INPUTS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_graph(
    spark, nodes, links, addresses=(), address_links=(), jurisdiction_links=()
) -> Graph:
    """Build a graph whose source ids equal its warehouse ids.

    ``nodes`` are (id, source, type, name), ``links`` (node, node, label), ``addresses`` (id, text,
    country id), ``address_links`` (node, address) and ``jurisdiction_links`` (node, country id).
    """
    nodes_by_id = {node[0]: node for node in nodes}

    def make_edge(start, target, label, target_type):
        _, source, start_type, _ = nodes_by_id[start]
        return (
            None,
            start,
            target,
            label,
            source,
            start,
            target,
            start_type,
            target_type,
        )

    edges = [
        make_edge(start, target, label, nodes_by_id[target][2])
        for start, target, label in links
    ]
    edges += [make_edge(*pair, "address", "address") for pair in address_links]
    edges += [
        make_edge(*pair, "jurisdiction", "country") for pair in jurisdiction_links
    ]
    return Graph(
        make_df(spark, RELATIONS, edges),
        make_df(
            spark,
            ADDRESSES,
            [(n, text, "a", n, None, None, c) for n, text, c in addresses],
        ),
        make_df(
            spark,
            "nodes",
            [(n, source, n, node_type, name) for n, source, node_type, name in nodes],
        ),
        make_df(spark, "cities", []),
        make_df(spark, "countries", []),
    )


def write_inputs(input_dir: Path, **tables) -> str:
    """Write each input table's rows as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUTS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def run_sql(input_dir: str, sql: str, tables: Iterable[str] = INPUTS) -> pa.Table:
    """Run a DuckDB query over the Parquet ``tables`` in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue().split("== Initial Plan ==")[0]


def plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Run the query and sum ``metric`` over plan nodes whose class name contains ``node_name``."""

    def sum_metric(plan) -> int:
        class_name = plan.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            return sum_metric(plan.executedPlan())
        if class_name.endswith("QueryStageExec"):
            return sum_metric(plan.plan())
        children = plan.children()
        node_value = (
            plan.metrics().apply(metric).value() if node_name in class_name else 0
        )
        return node_value + sum(
            sum_metric(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def without_address_ids(edges: pa.Table) -> pa.Table:
    """Return the edges with the ids of address endpoints set to null."""
    for endpoint in ("source", "target"):
        id_column = f"rel_{endpoint}_id"
        is_address = pc.equal(edges[f"rel_{endpoint}_type"], "address").fill_null(False)
        ids = pc.if_else(is_address, None, edges[id_column])
        edges = edges.set_column(edges.column_names.index(id_column), id_column, ids)
    return edges


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting decimals (ids) to ints and timestamps to naive UTC."""

    def normalize_value(value):
        if isinstance(value, datetime):
            return (
                value.replace(tzinfo=None) - value.utcoffset()
                if value.tzinfo
                else value
            )
        return int(value) if isinstance(value, Decimal) else value

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(map(normalize_value, column.to_pylist()) for column in table.columns))
    )


def row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(collect_rows(result))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and row multisets, tolerating float error from summation order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    def non_float_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    assert get_dtypes(actual) == get_dtypes(expected), (
        get_dtypes(actual),
        get_dtypes(expected),
    )
    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    unexpected = sorted(
        (actual_rows - expected_rows).elements(), key=non_float_sort_key
    )
    missing = sorted((expected_rows - actual_rows).elements(), key=non_float_sort_key)
    message = f"{len(unexpected)} surplus rows {unexpected[:3]}, {len(missing)} missing {missing[:3]}"
    assert len(unexpected) == len(missing), message
    for left, right in zip(unexpected, missing):
        assert all(map(values_match, left, right)), (left, right)
