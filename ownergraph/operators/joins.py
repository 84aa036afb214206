"""Helpers for skew-tolerant joins, broadcasts and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

BROADCAST_LIMIT_BYTES = 128 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a broadcast hash table, assuming a flat schema."""
    varlen_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (StringType, BinaryType))
    ]
    fixed_bytes = F.lit(32 + 16 * len(df.columns))
    return sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in varlen_columns),
        fixed_bytes,
    )


def fits_broadcast(size_bytes: int | None) -> bool:
    """Return whether the measured table size is within the broadcast limit."""
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame, size_bytes: int | None) -> DataFrame:
    """Broadcast ``df`` if its measured size allows; otherwise fall back to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(size_bytes) else df


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, with a ``lookup`` that has few rows per key.

    Adaptive query execution splits a hot key across tasks, even when its rows are exact duplicates,
    but only if both sides come directly from a shuffle. A lookup just aggregated by the join key
    does not, so one task would process the entire key. Wrapping the lookup's key in
    ``greatest(key, key)`` preserves its value and forces a new shuffle on that side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(lookup.withColumns({k: F.greatest(k, k) for k in keys}), keys, how)
