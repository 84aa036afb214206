"""Helpers for reading corpus tables and filtering rows while avoiding shuffles of document text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.llm.tasks import unique_column_name
from ownergraph.operators.joins import fits_broadcast
from ownergraph.operators.key_filter import KeyBloomFilter
from ownergraph.operators.partitions import repartition_small_input
from ownergraph.session import apply_defaults
from ownergraph.sources.scratch import MaterializedTable

# Approximate size of one row key in a broadcast hash table.
ROW_KEY_BYTES = 128


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, repartitioning a few small files across all cores."""
    df = apply_defaults(spark).read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
    has_few_files = len(df.inputFiles()) < spark.sparkContext.defaultParallelism
    return repartition_small_input(df) if has_few_files else df


def row_key(id_column: str, text_column: str) -> Column:
    """Build a compact, non-null key that distinguishes rows with the same id but different text."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def filter_by_keys(
    docs: DataFrame, key: Column, keys: MaterializedTable, how: str
) -> DataFrame:
    """Semi- or anti-join ``docs`` with a single-column table of keys.

    A small key set is broadcast, avoiding a shuffle. For a larger one, a Bloom filter is broadcast
    and only the rows that pass it are shuffled. If the filter is too large as well, all rows are
    shuffled. All three strategies return the same result.
    """
    key_column = unique_column_name(docs, "key")
    hash_column = unique_column_name(docs, "key_hash")
    lookup = keys.rows.toDF(key_column)
    join_condition = key == F.col(key_column)
    if fits_broadcast(keys.count * ROW_KEY_BYTES):
        return docs.join(F.broadcast(lookup), join_condition, how)
    if not KeyBloomFilter.fits(keys.count):
        return docs.join(lookup, join_condition, how)
    bloom_filter = KeyBloomFilter(lookup.select(F.xxhash64(key_column)), keys.count)
    candidates, unmatched = bloom_filter.split(
        docs.withColumn(hash_column, F.xxhash64(key)), hash_column
    )
    joined = candidates.join(lookup, join_condition, how)
    return (joined if how == "left_semi" else unmatched.union(joined)).drop(hash_column)


def in_fold(id_column: str, fold: int, num_folds: int) -> Column:
    """Check ``crc32(id) % num_folds == fold``, with the id cast to a string (empty if null)."""
    id_string = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(id_string.cast("binary")) % num_folds == fold
