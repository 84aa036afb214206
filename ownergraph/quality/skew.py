"""Low-cost estimates of cardinality and data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.text import spaces_to_commas
from ownergraph.operators.joins import union_all
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import save

# 2 ** 14 registers give a standard error of about 0.8% at 16 KB per sketch.
HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000


def estimate_endpoints(relationships: DataFrame) -> DataFrame:
    """Estimate distinct start and end ids per leak and label, plus leak totals with a null label.

    Totals merge the per-label HLL sketches, so the table is scanned once and no ids are shuffled.
    """
    endpoint_cols = {"start_ids": "node_id_start", "end_ids": "node_id_end"}

    def build_sketch(column: str) -> Column:
        return F.hll_sketch_agg(F.col(column).cast("string"), HLL_LOG_REGISTERS)

    return (
        relationships.dropna(subset=["sourceid", "rel_type"])
        .groupBy("sourceid", "rel_type")
        .agg(
            F.count("*").alias("edges"),
            *[build_sketch(c).alias(name) for name, c in endpoint_cols.items()],
        )
        .groupingSets([["sourceid", "rel_type"], ["sourceid"]], "sourceid", "rel_type")
        .agg(
            F.sum("edges").alias("edges"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in endpoint_cols
            ],
        )
    )


def estimate_degree_quantiles(
    relationships: DataFrame, per_milles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of vertex degree (in-degree plus out-degree) for each leak."""
    quantiles = F.percentile_approx(
        "count", [p / 1000 for p in per_milles], QUANTILE_ACCURACY
    )
    endpoints = F.explode(F.array("node_id_start", "node_id_end"))
    quantile_map = F.map_from_arrays(F.lit(list(per_milles)), "degrees")
    return (
        relationships.select("sourceid", endpoints.alias("id"))
        .dropna()
        .groupBy("sourceid", "id")
        .count()
        .groupBy("sourceid")
        .agg(F.count("*").alias("records"), quantiles.alias("degrees"))
        .select(
            "sourceid", "records", F.explode(quantile_map).alias("per_mille", "degree")
        )
        .select("sourceid", "per_mille", "records", "degree")
    )


def find_frequent_words(df: DataFrame, share: float = 0.002) -> DataFrame:
    """Find words whose relative frequency in the ``text`` column is at least ``share``.

    Counts are exact. With map-side aggregation, each task shuffles only one row per word.
    """
    words = df.select(
        F.explode(F.split(spaces_to_commas(F.col("text")), ",")).alias("word")
    )
    counts = save(
        words.filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.count("*").alias("occurrences")),
        total=F.sum("occurrences"),
    )
    total = F.lit(counts.metrics["total"]).cast("long")
    return counts.rows.filter(F.col("occurrences") / total >= share).withColumn(
        "total_words", total
    )


def approx_distinct_endpoints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct endpoints for each leak and label."""
    return estimate_endpoints(Inputs(spark, input_dir)["leak_relationships"])


def approx_degree_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the degree distribution of each leak, to help choose a threshold for hubs."""
    return estimate_degree_quantiles(Inputs(spark, input_dir)["leak_relationships"])


def frequent_address_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the most frequent address words, which cause false matches and skewed joins."""
    inputs = Inputs(spark, input_dir)
    address_dfs = [
        inputs["leak_addresses"].select("address"),
        inputs["ownership_addresses"].select("address"),
        inputs["register_addresses"].select("territory"),
    ]
    return find_frequent_words(union_all(df.toDF("text") for df in address_dfs))
