"""Expose the tokens and candidates of each matching pass, for debugging and tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.operators.joins import union_all
from ownergraph.operators.tokens import explode_parts, explode_words
from ownergraph.plans.gazetteer import AliasMatcher, alias_preference_order
from ownergraph.rules import COMPATIBLE
from ownergraph.sources.inputs import Inputs


def rank_candidates(matches: DataFrame, key: str) -> DataFrame:
    """Rank the distinct aliases matched by each record in order of preference.

    Matches are deduplicated first, so the window processes at most one row per record and alias.
    """
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(*alias_preference_order())
    )
    candidates = matches.select(key, "city_id", "alt_city_name").distinct()
    return candidates.withColumn("candidate_rank", rank)


def split_address_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenize ownership addresses into the comma-separated parts and words used to match cities."""
    addresses = Inputs(spark, input_dir)["ownership_addresses"]
    return union_all(
        tokenize(addresses, F.col("address"), COMPATIBLE.echo_single_part).select(
            "address_id", F.lit(unit).alias("unit"), "token"
        )
        for unit, tokenize in (("part", explode_parts), ("word", explode_words))
    )


def match_substring_in_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the city names contained in each leak address, restricted to its stated country."""
    inputs = Inputs(spark, input_dir)
    matches = AliasMatcher(inputs["cities_alt_names"]).substrings(
        inputs["leak_addresses"], "address", within={"country_codes": "country_code3"}
    )
    return cast_ids_to_string(rank_candidates(matches, "node_id"))


def match_substring_any_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the city names contained in each register territory, across all countries."""
    inputs = Inputs(spark, input_dir)
    matches = AliasMatcher(inputs["cities_alt_names"]).substrings(
        inputs["register_addresses"], "territory"
    )
    return cast_ids_to_string(rank_candidates(matches, "address_seq_no"))


def match_first_word(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match single- and multi-word city names that are not comma-delimited in ownership addresses."""
    inputs = Inputs(spark, input_dir)
    matches = AliasMatcher(inputs["cities_alt_names"]).first_words(
        inputs["ownership_addresses"], "statementid", "address", "country"
    )
    columns = ["statementid", "address", "city_id", "alt_city_name", "country_code"]
    return cast_ids_to_string(matches.select(columns).distinct())
