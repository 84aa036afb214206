"""Address matching and near-duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.text import tokenize_upper
from ownergraph.operators.joins import union_all
from ownergraph.operators.minhash import find_similar_pairs
from ownergraph.operators.partitions import repartition_small_input
from ownergraph.operators.tokens import with_word_key
from ownergraph.sources.inputs import Inputs

# Text with fewer words identifies a town or a street rather than a full address.
MIN_ADDRESS_WORDS = 3


def find_near_duplicates(addresses: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find near-duplicate ownership address pairs within each country by trigram similarity.

    Addresses are first deduplicated case-insensitively, keeping the smallest ``address_id``.
    """
    by_text = addresses.groupBy(
        F.col("country").alias("block"), F.upper("address").alias("text")
    )
    deduplicated = by_text.agg(F.min("address_id").alias("id"))
    return find_similar_pairs(deduplicated, threshold).toDF(
        "address_id_a", "address_id_b", "similarity"
    )


def shared_addresses_across_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find addresses present in multiple datasets, ignoring case, punctuation and word order."""
    inputs = Inputs(spark, input_dir)
    datasets = {
        "leak_ids": inputs["leak_addresses"].select("node_id", "address"),
        "statement_ids": inputs["ownership_addresses"].select("statementid", "address"),
        "register_ids": inputs["register_addresses"].select(
            "address_seq_no", F.concat_ws(" ", "territory", "street", "building")
        ),
    }
    addresses = union_all(
        df.toDF("id", "text").withColumn("dataset", F.lit(name))
        for name, df in datasets.items()
    )
    tokens = tokenize_upper(F.col("text"))
    return (
        with_word_key(
            repartition_small_input(addresses), "address_key", tokens, MIN_ADDRESS_WORDS
        )
        .select("address_key", "dataset", "id")
        .distinct()
        .groupBy("address_key")
        .agg(*[F.count_if(F.col("dataset") == name).alias(name) for name in datasets])
        .filter(sum(F.signum(name) for name in datasets) > 1)
    )


def near_duplicate_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ownership addresses that differ in spelling but probably refer to the same place."""
    return find_near_duplicates(Inputs(spark, input_dir)["ownership_addresses"])
