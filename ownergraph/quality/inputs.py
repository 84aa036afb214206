"""Data quality checks to run on the input tables before a load."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.operators.joins import union_all
from ownergraph.plans.edge_slices import build_leak_vertices_without_address_ids
from ownergraph.plans.edges import find_duplicate_vertex_keys
from ownergraph.sources.inputs import Inputs, source_column
from ownergraph.sources.schemas import INPUTS, TIME

NODE_ROLES = ("entity", "officer", "other node")
# Maps each foreign key column to the record types it may reference within the same source.
FOREIGN_KEYS = {
    ("leak_relationships", "node_id_start"): (*NODE_ROLES, "leak address"),
    ("leak_relationships", "node_id_end"): (*NODE_ROLES, "leak address"),
    ("ownership_relationships", "subject_statement_id"): NODE_ROLES,
    ("ownership_relationships", "interest_statement_id"): NODE_ROLES,
    ("register_persons", "registration_no"): ("entity",),
    ("register_persons", "person_id"): ("officer",),
    ("register_organisations", "registration_no"): ("entity",),
    ("register_organisations", "address_seq_no"): ("register address",),
}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null, distinct value and duplicate row counts for every column.

    Each table is scanned once. Identical rows are aggregated before the columns are unpivoted.
    """

    def cast_to_string(field: StructField) -> Column:
        value = (
            F.unix_micros(field.name) if field.dataType == TIME else F.col(field.name)
        )
        return value.cast("string")

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        stack_args = [
            arg
            for field in df.schema
            for arg in (F.lit(field.name), cast_to_string(field))
        ]
        return (
            df.groupBy(*df.columns)
            .agg(F.count("*").alias("_copies"))
            .select(
                F.lit(name).alias("table_name"),
                F.stack(F.lit(len(df.columns)), *stack_args).alias(
                    "column_name", "value"
                ),
                F.col("_copies").alias("rows"),
            )
        )

    key_cols = ["table_name", "column_name"]
    profile = (
        union_all(unpivot_table(name, df) for name, df in tables.items())
        .groupBy(*key_cols, "value")
        .agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") - 1).alias("repeats"))
        .groupBy(key_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.sum("repeats").alias("repeated_rows"),
        )
    )
    key_rows = [
        dict(zip(key_cols, (name, c)))
        for name, df in tables.items()
        for c in df.columns
    ]
    all_columns = profile.sparkSession.createDataFrame(pa.Table.from_pylist(key_rows))
    return all_columns.join(profile, key_cols, "left").fillna(0)


def validate_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate every input table against its schema, then profile its nulls and duplicates."""
    inputs = Inputs(spark, input_dir)
    inputs.check(require_optional=True)
    return profile_tables({name: inputs[name] for name in INPUTS})


def vertex_key_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ids shared by multiple nodes or addresses in a leak, which would fan out edge joins."""
    return cast_ids_to_string(
        find_duplicate_vertex_keys(
            build_leak_vertices_without_address_ids(Inputs(spark, input_dir))
        )
    )


def dangling_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count references to each foreign key value that has no matching record in its source.

    References and definitions of an id are evaluated in a single aggregation to avoid a join.
    """
    inputs = Inputs(spark, input_dir)
    node_role = F.when(F.col("node_type").isin("entity", "officer"), F.col("node_type"))
    roles = {
        ("nodes", "source_node_id"): node_role.otherwise("other node"),
        ("leak_addresses", "node_id"): F.lit("leak address"),
        ("register_addresses", "address_seq_no"): F.lit("register address"),
        **{
            (table, column): F.lit(f"{table}.{column}")
            for table, column in FOREIGN_KEYS
        },
    }

    def check_foreign_key(table: str, column: str) -> Column:
        role = F.col("role")
        is_defined = F.col("source").isNotNull() & F.bool_or(
            role.isin(*FOREIGN_KEYS[table, column])
        )
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.when(~is_defined, F.count_if(role == f"{table}.{column}")).alias(
                "mentions"
            ),
        )

    return cast_ids_to_string(
        _get_id_occurrences(inputs, roles)
        .groupBy(F.col("source_id").alias("missing_id"), "source")
        .agg(
            F.array(*[check_foreign_key(*key) for key in FOREIGN_KEYS]).alias(
                "findings"
            )
        )
        .select("source", "missing_id", F.inline("findings"))
        .filter(F.col("mentions") > 0)
        .select("table_name", "column_name", "source", "missing_id", "mentions")
    )


def cross_source_id_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ids used by multiple sources, where joining on id alone would link unrelated records."""
    inputs = Inputs(spark, input_dir)
    is_node = {
        ("nodes", "source_node_id"): F.lit(True),
        ("leak_addresses", "node_id"): F.lit(False),
        ("ownership_addresses", "statementid"): F.lit(False),
        ("register_addresses", "address_seq_no"): F.lit(False),
    }
    counts_by_source = (
        _get_id_occurrences(inputs, is_node)
        .withColumnRenamed("role", "is_node")
        .dropna()
        .groupBy("source_id", "source")
        .agg(
            F.count_if("is_node").alias("nodes"),
            F.count_if(~F.col("is_node")).alias("addresses"),
        )
    )
    return cast_ids_to_string(
        counts_by_source.groupBy("source_id")
        .agg(
            F.count("*").alias("source_count"),
            F.array_join(F.sort_array(F.collect_list("source")), "|").alias("sources"),
            F.sum("nodes").alias("node_rows"),
            F.sum("addresses").alias("address_rows"),
        )
        .filter(F.col("source_count") > 1)
    )


def _get_id_occurrences(
    inputs: Inputs, roles: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Return each non-null ``source_id`` in the given columns with its ``source`` and ``role``."""
    occurrences = [
        inputs[table]
        .select(column, source_column(table), role)
        .toDF("source_id", "source", "role")
        for (table, column), role in roles.items()
    ]
    return union_all(occurrences).dropna(subset="source_id")
