"""Exact and fuzzy matching of party names across sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.labels import is_leak
from ownergraph.functions.text import tokenize_upper
from ownergraph.operators.edit_distance import edit_distance_join
from ownergraph.operators.joins import skew_join
from ownergraph.operators.partitions import repartition_small_input
from ownergraph.operators.tokens import with_word_key
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize, save

MIN_NAME_WORDS = 2
# Shorter names produce too many false matches at an edit distance of two.
MIN_SCREENED_NAME_LENGTH = 8


def group_shared_names(nodes: DataFrame) -> DataFrame:
    """Return nodes whose type and name token set also occur in another source, with their group."""
    valid_nodes = repartition_small_input(nodes).dropna(subset=["source", "node_type"])
    group_cols = ["name_key", "node_type"]
    keyed = with_word_key(
        valid_nodes, "name_key", tokenize_upper(F.col("node_name")), MIN_NAME_WORDS
    )
    keyed = materialize(keyed.select("node_id", "source", *group_cols))
    groups = (
        keyed.groupBy(group_cols)
        .agg(
            F.min("node_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.count_distinct("source").alias("source_count"),
        )
        .filter(F.col("source_count") > 1)
    )
    return skew_join(keyed, groups, group_cols).select(
        "node_id", *groups.drop("node_type").columns
    )


def screen_names(nodes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return all upper-cased public and leaked officer name pairs within ``max_distance`` edits."""
    names = save(
        nodes.filter(F.col("node_type") == "officer")
        .filter(F.length("node_name") >= MIN_SCREENED_NAME_LENGTH)
        .select(
            is_leak(F.col("source")).alias("leaked"), F.upper("node_name").alias("name")
        )
        .distinct()
    )
    public_names = repartition_small_input(
        names.rows.filter("not leaked").select(F.col("name").alias("public_name"))
    )
    leak_names = repartition_small_input(
        names.rows.filter("leaked").select(F.col("name").alias("leak_name"))
    )
    # With more names, each blocking key must retain more of the name to stay selective.
    num_segments = round(math.log10(names.count + 1))
    return edit_distance_join(
        public_names,
        "public_name",
        leak_names,
        "leak_name",
        max_distance,
        segments=num_segments,
    )


def shared_names_across_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find companies and officers that appear under the same name in multiple sources."""
    return group_shared_names(Inputs(spark, input_dir)["nodes"])


def screen_officer_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Screen officers in the public datasets against leaked names, allowing up to two edits."""
    return screen_names(Inputs(spark, input_dir)["nodes"])
