"""Normalized and fuzzy city matching that tolerates case, accents, punctuation and typos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.functions.text import distinct_comma_parts, folded_words
from ownergraph.operators.edit_distance import edit_distance_join
from ownergraph.operators.joins import skew_join
from ownergraph.operators.partitions import repartition_small_input
from ownergraph.operators.ranking import first_per_group
from ownergraph.operators.substring import SubstringIndex
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize

# Shorter names produce too many false positives at edit distance 1.
MIN_FUZZY_NAME_LENGTH = 5


def match_by_normalized_words(
    addresses: DataFrame, aliases: DataFrame, cities: DataFrame
) -> DataFrame:
    """Match each leak address by normalized words to the longest alias in its listed countries."""
    normalized_aliases = materialize(
        repartition_small_input(aliases)
        .join(cities, "city_id", "left_semi")
        .select(
            "city_id",
            "country_code3",
            _normalize_and_pad_words("alt_city_name").alias("spaced_alias"),
        )
        .groupBy("country_code3", "spaced_alias")
        .agg(F.min("city_id").alias("city_id"))
    ).filter(F.trim("spaced_alias") != "")
    normalized_addresses = repartition_small_input(addresses).select(
        "node_id",
        _normalize_and_pad_words("address").alias("text"),
        F.explode(F.array_distinct(F.split("country_codes", ";"))).alias("stated"),
    )
    matches = SubstringIndex(normalized_aliases, "spaced_alias").join(
        normalized_addresses, "text", {"stated": "country_code3"}
    )
    return first_per_group(
        matches.select(
            "node_id", "city_id", F.trim("spaced_alias").alias("folded_alias")
        ),
        ["node_id"],
        [F.length("folded_alias").desc(), "city_id", "folded_alias"],
    )


def _normalize_and_pad_words(text_col: str) -> Column:
    """Normalize words and pad them with spaces so substring matches respect word boundaries."""
    return F.concat_ws(" ", F.lit(""), folded_words(F.col(text_col)), F.lit(""))


def explode_address_parts(addresses: DataFrame) -> DataFrame:
    """Return ``address_id``, ``country`` and ``piece`` for each distinct comma-separated part."""
    part = F.explode(distinct_comma_parts(F.col("address")))
    return addresses.select("address_id", "country", part.alias("piece"))


def find_unmatched_address_parts(addresses: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the parts of addresses that have a country but no exact alias match within it."""
    addresses = addresses.dropna(subset=["address", "country"])
    join_conditions = [
        F.col("piece") == F.col("alt_city_name"),
        F.col("country") == F.col("country_code"),
    ]
    matched_parts = explode_address_parts(addresses).join(
        aliases, join_conditions, "left_semi"
    )
    return explode_address_parts(
        addresses.join(matched_parts, "address_id", "left_anti")
    )


def suggest_misspelt_cities(addresses: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each unmatched ownership address, return the best alias within one edit of any part."""
    aliases = aliases.filter(F.col("city_id").isNotNull())
    unmatched_parts = materialize(
        find_unmatched_address_parts(addresses, aliases).filter(
            F.length("piece") >= MIN_FUZZY_NAME_LENGTH
        )
    )
    candidate_aliases = (
        aliases.filter(F.length("alt_city_name") >= MIN_FUZZY_NAME_LENGTH)
        .groupBy(F.col("country_code").alias("country"), "alt_city_name")
        .agg(F.min("city_id").alias("city_id"))
    )
    distinct_parts = unmatched_parts.select("country", "piece").distinct()
    fuzzy_matches = edit_distance_join(
        distinct_parts,
        "piece",
        candidate_aliases,
        "alt_city_name",
        max_distance=1,
        on=["country"],
        segments=3,
    )
    ranking_cols = ["city_id", "alt_city_name", "piece"]
    suggestions = skew_join(
        unmatched_parts,
        first_per_group(fuzzy_matches, ["country", "piece"], ranking_cols),
        ["country", "piece"],
    )
    return first_per_group(
        suggestions.select("address_id", *ranking_cols), ["address_id"], ranking_cols
    )


def match_folded_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match leak addresses to cities by whole words, ignoring case, accents and punctuation."""
    inputs = Inputs(spark, input_dir)
    aliases = inputs["cities_alt_names"]
    cities = inputs["cities"]
    return cast_ids_to_string(
        match_by_normalized_words(inputs["leak_addresses"], aliases, cities)
    )


def match_misspelt_cities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest a city for ownership addresses whose city name has a single typo."""
    inputs = Inputs(spark, input_dir)
    return suggest_misspelt_cities(
        inputs["ownership_addresses"], inputs["cities_alt_names"]
    )
