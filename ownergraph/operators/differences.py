"""Compare two tables as multisets of rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.operators.joins import skew_join
from ownergraph.operators.key_filter import split_by_keys
from ownergraph.operators.numbering import (
    COPIES_PER_TASK,
    with_global_position,
    assign_row_ids,
)
from ownergraph.sources.scratch import materialize, save


class ReconciliationResult(NamedTuple):
    """Reconciled rows with ids and ``change``, the total inserts and deletes, and the next id."""

    rows: DataFrame
    changed: int
    next_id: int


def multiset_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ, with ``old_count`` and ``new_count``.

    The comparison is null-safe. A single aggregation covers both directions without a join.
    """
    combined = old.withColumn("_is_new", F.lit(False))
    combined = combined.unionByName(new.withColumn("_is_new", F.lit(True)))
    return (
        combined.groupBy(*old.columns)
        .agg(
            F.count_if(~F.col("_is_new")).alias("old_count"),
            F.count_if("_is_new").alias("new_count"),
        )
        .filter(F.col("old_count") != F.col("new_count"))
    )


def reconcile(
    stored: DataFrame, new: DataFrame, id_column: str, next_id: int
) -> ReconciliationResult:
    """Mark each stored row as ``kept`` or ``deleted``, and add ``inserted`` rows with new ids.

    Rows are compared as multisets on all columns of ``new``. Among duplicates, the lowest ids are
    kept. After the diff, rows unaffected by deletes are read from ``stored`` with no extra shuffle.
    """
    content = F.struct(*new.columns).alias("content")
    old = stored.select(id_column, *new.columns)
    delta = F.col("new_count") - F.col("old_count")
    diff = multiset_diff(old.drop(id_column), new).select(
        content, "old_count", "new_count"
    )
    counts = save(diff, changed=F.sum(F.abs(delta)), losses=F.count_if(delta < 0))
    deletions = counts.rows.filter(delta < 0)
    delete_candidates, unchanged = split_by_keys(
        old, deletions.select("content.*"), counts.metrics["losses"]
    )
    with_counts = materialize(
        skew_join(
            delete_candidates.select(id_column, content), deletions, "content", "left"
        )
    )

    # Duplicates only need ranking when some are kept and others are deleted.
    is_partial_delete = F.col("new_count") > 0
    ordered = with_global_position(
        with_counts.filter(is_partial_delete), ["content", id_column], "place"
    )
    group_offsets = ordered.groupBy("content").agg(F.min("place").alias("first"))
    rank = F.col("place") - F.col("first")
    ranked = (
        skew_join(ordered, group_offsets, "content")
        .withColumn("place", rank)
        .drop("first")
    )
    unranked = with_counts.filter(~is_partial_delete.eqNullSafe(True)).withColumn(
        "place", F.lit(0)
    )
    change = F.when(F.col("place") >= F.col("new_count"), "deleted").otherwise("kept")
    marked = unranked.unionByName(ranked).select(
        id_column, "content.*", change.alias("change")
    )

    chunks = F.explode(F.sequence(delta, F.lit(1), F.lit(-COPIES_PER_TASK)))
    copies = F.array_repeat(
        "content", F.least("left", F.lit(COPIES_PER_TASK)).cast("int")
    )
    added = (
        counts.rows.filter(delta > 0)
        .withColumn("left", chunks)
        .select(F.inline(copies))
    )
    inserted, next_id = assign_row_ids(added, id_column, next_id)
    rows = materialize(
        marked.unionByName(inserted.withColumn("change", F.lit("inserted")))
    )
    rows = unchanged.withColumn("change", F.lit("kept")).unionByName(rows)
    return ReconciliationResult(rows, counts.metrics["changed"] or 0, next_id)
