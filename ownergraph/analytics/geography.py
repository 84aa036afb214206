"""Geographic reports on company addresses, jurisdictions and officers' countries of residence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.analytics.views import (
    get_address_edges,
    get_company_jurisdictions,
    get_party_addresses,
    get_officer_company_pairs,
)
from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.operators.joins import skew_join
from ownergraph.plans.warehouse import Graph
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize


def find_crowded_addresses(graph: Graph, min_companies: int = 10) -> DataFrame:
    """Find addresses shared by at least ``min_companies`` companies.

    Each row has the address's company count, jurisdiction count and share of its source.
    """
    address_keys = ["source", "source_address_id"]
    company_addresses = materialize(
        get_address_edges(graph, "entity")
        .select(*address_keys, F.col("party").alias("company"))
        .distinct()
    )
    source_totals = company_addresses.groupBy("source").agg(
        F.count_distinct("company").alias("total")
    )
    shared_addresses = (
        skew_join(
            company_addresses, get_company_jurisdictions(graph), "company", "left"
        )
        .groupBy(address_keys)
        .agg(
            F.count_distinct("company").alias("companies"),
            F.count_distinct("jurisdiction").alias("jurisdictions"),
        )
        .filter(F.col("companies") >= min_companies)
    )
    share = (F.col("companies") / F.col("total")).alias("share_of_source")
    return skew_join(shared_addresses, source_totals, "source").select(
        *shared_addresses.columns, share
    )


def count_country_flows(graph: Graph) -> DataFrame:
    """Count board seats, officers and companies by officer country and company jurisdiction."""
    officer_countries = (
        get_party_addresses(graph, "officer")
        .select("party", "country_code")
        .dropna()
        .distinct()
    )
    country_codes = graph.countries.select("country_id", "country_code")
    company_jurisdictions = get_company_jurisdictions(graph).join(
        country_codes.toDF("jurisdiction", "jurisdiction_code"), "jurisdiction"
    )
    flows = skew_join(
        get_officer_company_pairs(graph),
        officer_countries.toDF("officer", "home_code"),
        "officer",
    )
    return (
        skew_join(flows, company_jurisdictions, "company")
        .groupBy("home_code", "jurisdiction_code")
        .agg(
            F.count("*").alias("seats"),
            F.count_distinct("officer").alias("officers"),
            F.count_distinct("company").alias("companies"),
        )
    )


def measure_offshore_share(graph: Graph) -> DataFrame:
    """Compute the share of each jurisdiction's companies that have only foreign addresses.

    Companies with no known address country are excluded from the denominator.
    """
    # collect_set is safe here: each set is bounded by the number of countries.
    company_countries = (
        get_party_addresses(graph)
        .dropna(subset="country_id")
        .groupBy(F.col("party").alias("company"))
        .agg(F.collect_set("country_id").alias("located_in"))
    )
    is_abroad = ~F.array_contains("located_in", F.col("jurisdiction"))
    return (
        get_company_jurisdictions(graph)
        .join(company_countries, "company", "left")
        .join(graph.countries, F.col("jurisdiction") == F.col("country_id"))
        .groupBy("country_code")
        .agg(
            F.count("*").alias("companies"),
            F.count("located_in").alias("located"),
            F.count_if(is_abroad).alias("abroad"),
        )
        .withColumn("abroad_share", F.try_divide("abroad", "located"))
    )


def roll_up_geography(graph: Graph) -> DataFrame:
    """Count distinct companies and officers by city, by country and overall."""
    group_keys = ["geo_level", "country_code", "city_id"]
    null_col = F.lit(None)
    levels = F.stack(
        F.lit(3),
        *(F.lit("city"), "country_code", "city_id"),
        *(F.lit("country"), "country_code", null_col),
        *(F.lit("all"), null_col, null_col),
    )
    # Ensure the grand total row exists even when no party has an address.
    grand_total_row = graph.nodes.sparkSession.range(1).select(
        F.lit("all").alias("geo_level")
    )
    return (
        get_party_addresses(graph, "entity", "officer")
        .select("party", "party_type", levels.alias(*group_keys))
        .distinct()
        .unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            F.count_if(F.col("party_type") == "entity").alias("companies"),
            F.count_if(F.col("party_type") == "officer").alias("officers"),
        )
    )


def mass_registration_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the addresses in each source at which ten or more companies are registered."""
    return cast_ids_to_string(
        find_crowded_addresses(Graph.derive(Inputs(spark, input_dir)))
    )


def owner_country_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count officer-company links by officer country and company jurisdiction."""
    return count_country_flows(Graph.derive(Inputs(spark, input_dir)))


def offshore_share_by_jurisdiction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of each jurisdiction's companies that have only foreign addresses."""
    return measure_offshore_share(Graph.derive(Inputs(spark, input_dir)))


def company_geography_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count companies and officers by city, by country and overall, for maps and drill-downs."""
    return roll_up_geography(Graph.derive(Inputs(spark, input_dir)))
