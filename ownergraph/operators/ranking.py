"""Top-N selection and ranking per group, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownergraph.operators.joins import skew_join


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    For limits up to 1,000, Spark applies the group limit both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def rank_descending(
    df: DataFrame, keys: Sequence[str], count_column: str, rank_column: str
) -> DataFrame:
    """Rank rows within each group by descending ``count_column``, with SQL ``RANK`` semantics.

    Only each group's histogram is sorted. Counts that sum to n have at most about sqrt(2n) distinct
    values, so the histogram stays small even for large groups. Keys must not be null.
    """
    histogram = df.groupBy(*keys, count_column).agg(F.count("*").alias("_rows"))
    running_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(F.desc(count_column))
    )
    ranks = histogram.select(
        *keys, count_column, (running_count - F.col("_rows") + 1).alias(rank_column)
    )
    return skew_join(df, ranks, [*keys, count_column]).select(*df.columns, rank_column)
