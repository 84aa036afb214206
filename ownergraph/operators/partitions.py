"""Repartitioning helpers to parallelize compute-heavy steps and avoid small output files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ownergraph.sources import files

# Inputs with at least this many bytes per core have enough row groups to keep all cores busy.
BYTES_PER_CORE = 32 << 20


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores; leave larger inputs unchanged.

    A Parquet row group is always read by one task, regardless of the downstream cost per row.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    paths = df.inputFiles()
    if (
        0 < len(paths) < 4 * cores
        and files.total_size(spark, paths) < cores * BYTES_PER_CORE
    ):
        return df.repartition(cores)
    return df


def coalesce_output(df: DataFrame) -> DataFrame:
    """Avoid writing many small files for each narrow intermediate result of an iterative job.

    Adaptive query execution normally handles this. With its coalescing disabled, every shuffle
    partition would write a file, so the output is repartitioned to one partition per core.
    """
    spark = df.sparkSession
    if (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)
