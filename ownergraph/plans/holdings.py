"""Derive current and historical company holdings from the ownership statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.operators.periods import build_validity_periods
from ownergraph.operators.ranking import first_per_group
from ownergraph.sources.deliveries import iter_yearly_batches
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize, save, scratch_folder, scratch_scope
from ownergraph.sources.tables import Batch, KeyedTable, Table

HOLDING_KEY = ["company_id", "holder_id"]


def _has_both_parties() -> Column:
    return (
        F.col("subject_statement_id").isNotNull()
        & F.col("interest_statement_id").isNotNull()
    )


def _select_holding_statements(relationships: DataFrame) -> DataFrame:
    return relationships.filter(_has_both_parties()).withColumnsRenamed(
        {"subject_statement_id": "company_id", "interest_statement_id": "holder_id"}
    )


def _get_latest_statements(statements: DataFrame, keys: list[str]) -> DataFrame:
    order_by = [
        F.desc_nulls_last(name) for name in ("stated_at", "loaded_at", "share_pct")
    ]
    return first_per_group(statements, keys, order_by)


def _has_ended() -> Column:
    return F.col("share_pct").eqNullSafe(0)


def get_current_holdings(relationships: DataFrame) -> DataFrame:
    """Return the latest statement for each company and holder, unless its share is 0."""
    return (
        _get_latest_statements(_select_holding_statements(relationships), HOLDING_KEY)
        .filter(~_has_ended())
        .drop("loaded_at")
    )


def build_holding_periods(relationships: DataFrame) -> DataFrame:
    """Build validity periods of constant share per company and holder, including zero shares."""
    deduplicated = _get_latest_statements(
        _select_holding_statements(relationships).dropna(subset="stated_at"),
        [*HOLDING_KEY, "stated_at"],
    )
    return build_validity_periods(deduplicated, HOLDING_KEY, "stated_at", "share_pct")


class HoldingStore:
    """An incrementally updated ``get_current_holdings`` table that handles out-of-order statements.

    ``latest_statements`` retains ended holdings as tombstones, so that a late-arriving older
    statement cannot reinsert them.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.holdings = KeyedTable(spark, f"{base_dir}/holdings", HOLDING_KEY)
        self.latest_statements = KeyedTable(
            spark, f"{base_dir}/latest_statements", HOLDING_KEY
        )
        self.quarantine = Table(spark, f"{base_dir}/quarantine")

    def merge(self, relationships: DataFrame, batch: Batch) -> None:
        """Insert, update and delete holdings. Retry the batch to complete an interrupted merge."""
        if self.latest_statements.changes.has_applied(batch):
            return
        missing_party = F.when(
            F.col("subject_statement_id").isNull(), "company"
        ).otherwise("holder")
        self.quarantine.append(
            relationships.filter(~_has_both_parties()).withColumn(
                "reason", F.format_string("no %s id", missing_party)
            ),
            batch,
        )

        statements = _select_holding_statements(relationships)
        with scratch_scope():
            if self.latest_statements.changes.exists():
                affected_keys = save(statements.select(HOLDING_KEY).distinct())
                statements = statements.unionByName(
                    self.latest_statements.read(affected_keys)
                )
            latest = materialize(_get_latest_statements(statements, HOLDING_KEY))
            active_holdings = latest.filter(~_has_ended()).drop("loaded_at")
            self.holdings.upsert(
                active_holdings, cleared=latest.filter(_has_ended()), batch=batch
            )
            self.latest_statements.upsert(latest, batch=batch)


def merge_current_ownership(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the ownership statements in yearly batches and return the stored holdings.

    Reruns with the same output directory merge only the statements added since the last run.
    """
    base_dir = output_dir or scratch_folder(spark, "holdings")
    store = HoldingStore(spark, base_dir)
    statements = Inputs(spark, input_dir)["ownership_relationships"]
    for batch_df, batch in iter_yearly_batches(statements, f"{base_dir}/deliveries"):
        store.merge(batch_df, batch)
    return cast_ids_to_string(store.holdings.read())


def ownership_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the validity periods of all holdings for point-in-time ownership queries."""
    return cast_ids_to_string(
        build_holding_periods(Inputs(spark, input_dir)["ownership_relationships"])
    )
