"""Look up rows by key in a large table, at a cost that scales with the number of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.operators.joins import skew_join

# Above this many keys, a pushed-down filter would read most Parquet pages anyway.
MAX_PUSHDOWN_KEYS = 500


def lookup_by_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Semi-join ``df`` with ``key_count`` distinct ``keys`` on all key columns.

    Small key sets are also pushed down to the scan. If the files are sorted by the first key
    column, Parquet's page index then skips pages with no matching key. The result is unaffected.
    """
    if key_count <= MAX_PUSHDOWN_KEYS:
        first_column = keys.columns[0]
        df = df.filter(
            F.col(first_column).isin(
                list({key[0] for key in keys.select(first_column).collect()})
            )
        )
    return skew_join(df, keys, keys.columns, "left_semi").select(*df.columns)
