"""Tokenize text columns into comma-separated parts and words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownergraph.functions.text import split_on_commas, spaces_to_commas


def explode_parts(
    df: DataFrame, text: Column, echo_single_part: bool = False
) -> DataFrame:
    """Split on commas and explode into trimmed ``token`` rows. Null text yields one null token."""
    parts = df.withColumn(
        "token", F.explode_outer(split_on_commas(text, echo_single_part))
    )
    return parts.withColumn("token", F.trim("token"))


def explode_words(
    df: DataFrame, text: Column, echo_single_part: bool = False
) -> DataFrame:
    """Split on spaces and commas into ``token`` rows. Null text yields one null token."""
    return explode_parts(df, spaces_to_commas(text), echo_single_part)


def with_word_key(
    df: DataFrame, key_column: str, words: Column, fewest: int
) -> DataFrame:
    """Add ``key_column`` containing the sorted, distinct ``words`` joined by spaces.

    Rows with fewer than ``fewest`` distinct words are dropped. Filtering on the output of a
    generator prevents Spark from re-evaluating the words for the filter.
    """
    distinct_words = F.sort_array(F.array_distinct(words))
    return (
        df.withColumn(key_column, F.explode(F.array(distinct_words)))
        .filter(F.array_size(key_column) >= fewest)
        .withColumn(key_column, F.array_join(key_column, " "))
    )
