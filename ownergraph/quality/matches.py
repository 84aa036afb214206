"""Reports on address match quality and gaps in gazetteer coverage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.operators.joins import union_all
from ownergraph.operators.ranking import top_per_group
from ownergraph.plans.addresses import (
    LeakAddressFeed,
    build_address_feeds,
    resolve_all_addresses,
)
from ownergraph.plans.cascade import (
    FALLBACK_PASS,
    RECORD_ID,
    AddressFeed,
    select_best_candidates,
    resolve,
)
from ownergraph.plans.gazetteer import Gazetteer
from ownergraph.plans.tolerant_matching import (
    explode_address_parts,
    find_unmatched_address_parts,
)
from ownergraph.session import run_concurrently
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize


def count_by_pass(resolved: DataFrame) -> DataFrame:
    """Count each source's addresses by match outcome and compute its city match rate."""
    match_pass = F.col("match_pass")
    has_country = F.col("country_id").isNotNull()
    is_fallback = match_pass == FALLBACK_PASS
    return resolved.groupBy("source").agg(
        F.count("*").alias("addresses"),
        F.count_if(match_pass == 1).alias("pass1_rows"),
        F.count_if(match_pass == 2).alias("pass2_rows"),
        F.count_if(is_fallback & has_country).alias("country_only"),
        F.count_if(is_fallback & ~has_country).alias("unplaced"),
        (F.count_if(~is_fallback) / F.count("*")).alias("city_rate"),
    )


def sample_matches(resolved: DataFrame, size: int = 50) -> DataFrame:
    """Sample up to ``size`` city matches per source and pass, with each stratum's row count.

    Rows are ordered by a hash of the source id, so the sample is deterministic across rebuilds.
    """
    matches = resolved.filter(F.col("match_pass") != FALLBACK_PASS).select(
        F.struct("source", "match_pass").alias("stratum"),
        RECORD_ID,
        "address",
        "city_id",
    )
    order_by = [
        F.sha2(F.col(RECORD_ID).cast("string"), 256),
        "city_id",
        F.asc_nulls_last("address"),
    ]
    stratum_sizes = matches.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))
    return (
        top_per_group(matches, ["stratum"], order_by, size, "draw")
        .join(stratum_sizes, "stratum")
        .select("stratum.*", RECORD_ID, "address", "city_id", "stratum_rows")
    )


def find_country_conflicts(
    resolved: DataFrame, leak_addresses: DataFrame, countries: DataFrame
) -> DataFrame:
    """Find leak addresses whose resolved country is not among their valid stated countries."""
    country_code = F.explode(F.split("country_codes", ";"))
    stated_countries = (
        leak_addresses.select(
            F.col("node_id").alias(RECORD_ID), country_code.alias("country_code3")
        )
        .join(countries, "country_code3", "left_semi")
        .groupBy(RECORD_ID)
        .agg(F.sort_array(F.collect_set("country_code3")).alias("stated"))
    )
    return (
        resolved.filter(F.col("city_id").isNotNull())
        .join(stated_countries, RECORD_ID)
        .filter(~F.array_contains("stated", F.col("country_code3")).eqNullSafe(True))
        .select(
            RECORD_ID,
            "city_id",
            F.col("country_code3").alias("resolved_code3"),
            F.array_join("stated", ";").alias("stated_codes"),
        )
    )


def count_unmatched_address_parts(
    addresses: DataFrame, aliases: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each country's ``top_n`` most frequent digit-free parts of unmatched addresses."""
    counts = (
        find_unmatched_address_parts(addresses, aliases)
        .filter((F.col("piece") != "") & ~F.col("piece").rlike("[0-9]"))
        .groupBy("country", "piece")
        .agg(F.count("*").alias("addresses"))
    )
    return top_per_group(
        counts, ["country"], [F.desc("addresses"), "piece"], top_n, "piece_rank"
    )


def measure_ambiguity(addresses: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count the addresses that use each alias shared by multiple cities.

    ``still_ambiguous`` counts addresses that match multiple cities even within their own country.
    """
    aliases = aliases.filter(F.col("alt_city_name") != "")
    city_count = F.count_distinct("city_id").alias("city_count")
    ambiguous_aliases = (
        aliases.groupBy("alt_city_name")
        .agg(city_count, F.min("city_id").alias("lowest_city_id"))
        .filter(F.col("city_count") > 1)
    )
    by_country = aliases.groupBy(
        "alt_city_name", F.col("country_code").alias("country")
    )
    usage = (
        explode_address_parts(addresses)
        .withColumnRenamed("piece", "alt_city_name")
        .join(ambiguous_aliases, "alt_city_name", "left_semi")
        .groupBy("alt_city_name", "country")
        .count()
        .join(by_country.agg(city_count), ["alt_city_name", "country"], "left")
        .groupBy("alt_city_name")
        .agg(
            F.sum("count").alias("addresses"),
            F.sum(F.when(F.col("city_count") > 1, F.col("count"))).alias(
                "still_ambiguous"
            ),
        )
    )
    return ambiguous_aliases.join(usage, "alt_city_name", "left").fillna(0)


def find_blocking_aliases(feeds: Sequence[AddressFeed]) -> DataFrame:
    """Find top-ranked aliases that fail a pass because the gazetteer lacks their city or country.

    A record is counted in ``records`` for the first invalid alias selected for it. It is
    ``recoverable`` if it has no city match but gets one when the full cascade is rerun with all
    invalid aliases removed.
    """
    gazetteer = feeds[0].gazetteer
    aliases = gazetteer.aliases
    valid_aliases = aliases.join(gazetteer.cities, "city_id", "left_semi")
    valid_aliases = valid_aliases.join(gazetteer.countries, "country_code", "left_semi")
    cleaned_gazetteer = replace(gazetteer, aliases=valid_aliases)
    tasks = [
        partial(_find_blocked_records, feed, replace(feed, gazetteer=cleaned_gazetteer))
        for feed in feeds
    ]
    return (
        union_all(run_concurrently(aliases.sparkSession, *tasks))
        .groupBy("alt_city_name", "city_id", "country_code", "fault")
        .agg(F.count("*").alias("records"), F.count("recovered").alias("recoverable"))
    )


def _find_blocked_records(feed: AddressFeed, mended: AddressFeed) -> DataFrame:
    """Return the first invalid top-ranked alias for each blocked record.

    ``mended`` is ``feed`` without invalid aliases. ``recovered`` is set for records that resolve
    to a city only with ``mended``.
    """
    gazetteer = feed.gazetteer
    alias_cols = ["alt_city_name", "city_id", "country_code"]
    failure_reason = F.when(F.col("listed").isNull(), "unlisted city")
    failure_reason = failure_reason.when(
        F.col("country_id").isNull(), "unlisted country"
    )

    def get_best_matches(candidates: DataFrame, match_pass: int) -> DataFrame:
        return materialize(
            select_best_candidates(candidates)
            .join(gazetteer.cities.withColumn("listed", F.lit(True)), "city_id", "left")
            .join(gazetteer.countries, "country_code", "left")
            .select(
                RECORD_ID,
                *alias_cols,
                failure_reason.alias("fault"),
                F.lit(match_pass).alias("match_pass"),
            )
        )

    records = feed.records()
    is_valid = F.col("fault").isNull()
    first_pass_matches = get_best_matches(feed.first_pass(records), 1)
    records = materialize(
        feed.carry_over(
            records.join(first_pass_matches.filter(is_valid), RECORD_ID, "left_anti")
        )
    )
    earliest_match = F.min_by(F.struct(*alias_cols, "fault"), "match_pass")
    blocked = materialize(
        first_pass_matches.unionByName(get_best_matches(feed.second_pass(records), 2))
        .groupBy(RECORD_ID)
        .agg(earliest_match.alias("met"), F.max(is_valid).alias("placed"))
        .select(RECORD_ID, "met.*", "placed")
        .filter(~is_valid)
    )
    unresolved_ids = blocked.filter("not placed").select(
        F.col(RECORD_ID).alias(feed.id_column)
    )
    retried = resolve(
        replace(mended, raw=feed.raw.join(unresolved_ids, feed.id_column, "left_semi"))
    )
    recovered = retried.filter(F.col("match_pass") < FALLBACK_PASS)
    return blocked.join(
        recovered.select(RECORD_ID, F.lit(1).alias("recovered")), RECORD_ID, "left"
    )


def blocking_aliases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report invalid gazetteer aliases that rank first and prevent addresses from resolving."""
    inputs = Inputs(spark, input_dir)
    return find_blocking_aliases(build_address_feeds(inputs, Gazetteer.read(inputs)))


def address_counts_by_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each source's address count and the number resolved by each matching pass."""
    inputs = Inputs(spark, input_dir)
    return count_by_pass(resolve_all_addresses(inputs, Gazetteer.read(inputs)))


def match_review_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a deterministic sample of city matches per source and pass for manual review."""
    inputs = Inputs(spark, input_dir)
    return cast_ids_to_string(
        sample_matches(resolve_all_addresses(inputs, Gazetteer.read(inputs)))
    )


def address_country_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report leak addresses resolved to a city outside the countries stated by their source."""
    inputs = Inputs(spark, input_dir)
    raw = inputs["leak_addresses"]
    resolved = resolve(LeakAddressFeed(raw, Gazetteer.read(inputs)))
    return cast_ids_to_string(
        find_country_conflicts(resolved, raw, inputs["countries"])
    )


def unresolved_address_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each country's most frequent unmatched address parts as gazetteer candidates."""
    inputs = Inputs(spark, input_dir)
    return count_unmatched_address_parts(
        inputs["ownership_addresses"], inputs["cities_alt_names"]
    )


def ambiguous_alias_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many ownership addresses use each alias shared by multiple cities."""
    inputs = Inputs(spark, input_dir)
    return measure_ambiguity(inputs["ownership_addresses"], inputs["cities_alt_names"])
