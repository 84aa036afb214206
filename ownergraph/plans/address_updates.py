"""Incrementally update the resolved addresses of one dataset."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.operators.differences import multiset_diff
from ownergraph.operators.joins import skew_join
from ownergraph.operators.lookup import lookup_by_keys
from ownergraph.operators.numbering import assign_row_ids
from ownergraph.plans.addresses import OwnershipAddressFeed
from ownergraph.plans.cascade import RECORD_ID, AddressFeed, resolve
from ownergraph.plans.gazetteer import AliasMatcher, Gazetteer
from ownergraph.sources.deliveries import iter_yearly_batches
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize, save, scratch_folder, scratch_scope
from ownergraph.sources.tables import Batch, KeyedTable, Table


class AddressStore:
    """Storage for one dataset's raw rows and the addresses resolved from them.

    An update re-resolves only the affected records and assigns their rows new ``address_id``
    values. All other stored rows are left unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.received = Table(spark, f"{folder}/received", sorted_by=[RECORD_ID])
        self.resolved = KeyedTable(spark, f"{folder}/resolved", [RECORD_ID])

    def deliver(self, feed: AddressFeed, batch: Batch) -> None:
        """Ingest the new rows in ``feed.raw``. Replaying a batch is a no-op.

        A record is resolved from all its rows, so a new row can replace the previous best match.
        """
        if self.resolved.changes.has_applied(batch):
            return
        metadata_columns = {
            RECORD_ID: F.col(feed.id_column),
            "delivery": F.lit(batch.origin),
        }
        self.received.append(feed.raw.withColumns(metadata_columns), batch)
        with scratch_scope():
            affected_ids = save(
                feed.raw.select(metadata_columns[RECORD_ID].alias(RECORD_ID)).distinct()
            )
            history = lookup_by_keys(
                self.received.read(), affected_ids.rows, affected_ids.count
            )
            resolved = resolve(
                replace(feed, raw=materialize(history.drop(*metadata_columns)))
            )
            self._store(resolved, affected_ids.rows, batch)

    def rematch(self, feed: AddressFeed, previous_aliases: DataFrame) -> DataFrame:
        """Re-resolve addresses after an alias update and return the records whose city changed.

        ``feed`` holds all received rows and the new gazetteer. Only records whose text contains an
        added or removed alias can change, so only those are reprocessed.
        """
        aliases = feed.gazetteer.aliases
        changed_aliases = multiset_diff(previous_aliases, aliases).select(
            *aliases.columns
        )
        matcher = AliasMatcher(changed_aliases, feed.gazetteer.rules)
        text_column = feed.text_column
        matches = matcher.substrings(feed.raw, text_column).unionByName(
            matcher.parts(feed.raw, text_column)
        )
        affected_ids = save(
            matches.select(F.col(feed.id_column).alias(RECORD_ID)).distinct()
        )

        raw = feed.raw.join(
            affected_ids.rows.toDF(feed.id_column), feed.id_column, "left_semi"
        )
        after = materialize(resolve(replace(feed, raw=materialize(raw))))
        before = self.resolved.read(affected_ids).drop("address_id")
        changed_ids = materialize(
            multiset_diff(before, after).select(RECORD_ID).distinct()
        )
        self._store(after.join(changed_ids, RECORD_ID, "left_semi"), changed_ids, None)
        return _find_city_changes(before, after)

    def deliveries_per_record(self) -> DataFrame:
        """Count the distinct batch origins (such as years) per record, as ``batches``."""
        by_record = self.received.read().groupBy(RECORD_ID)
        return by_record.agg(F.count_distinct("delivery").cast("int").alias("batches"))

    def _store(self, df: DataFrame, record_ids: DataFrame, batch: Batch | None) -> None:
        first_id = self.resolved.changes.version().properties.get("next_id", 1)
        numbered, next_id = assign_row_ids(df, "address_id", first_id)
        self.resolved.upsert(numbered, cleared=record_ids, batch=batch, next_id=next_id)


def _find_city_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    def select_city_ids(df: DataFrame, city_column: str) -> DataFrame:
        return df.select(RECORD_ID, F.col("city_id").alias(city_column)).dropna()

    old = F.col("old_city_id")
    new = F.col("new_city_id")
    change_kind = (
        F.when(old.isNull(), "gained").when(new.isNull(), "lost").otherwise("moved")
    )
    joined = select_city_ids(before, "old_city_id").join(
        select_city_ids(after, "new_city_id"), RECORD_ID, "full"
    )
    return joined.filter(~old.eqNullSafe(new)).withColumn("change_kind", change_kind)


def upsert_ownership_addresses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the ownership addresses into a stored table in yearly batches and return the table.

    Rerunning with the same output folder processes only the rows added since the last run.
    """
    inputs = Inputs(spark, input_dir)
    gazetteer = Gazetteer.read(inputs)
    folder = output_dir or scratch_folder(spark, "addresses")
    store = AddressStore(spark, folder)
    for batch_df, batch in iter_yearly_batches(
        inputs["ownership_addresses"], f"{folder}/deliveries"
    ):
        store.deliver(
            OwnershipAddressFeed(batch_df, gazetteer, inputs["leak_addresses"]), batch
        )
    resolved = store.resolved.read().drop("address_id")
    with_batch_counts = skew_join(resolved, store.deliveries_per_record(), RECORD_ID)
    return cast_ids_to_string(with_batch_counts.select(*resolved.columns, "batches"))
