"""Compute anomaly scores that flag potential shell companies for investigators.

Each signal is a numeric feature that is high for shell companies. Its value is scored by surprisal:
the negative log of the fraction of companies from the same source with a value at least as high.
Surprisals are summed, so no weights need tuning, and a signal missing from a source does not bias
its scores (compare Li et al., "ECOD", TKDE 2022). A high score is a lead, not a finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownergraph.analytics.ownership import count_ownership_layers
from ownergraph.analytics.views import (
    get_company_jurisdictions,
    get_party_addresses,
    get_officer_company_pairs,
    materialize_node_edges,
)
from ownergraph.operators.joins import broadcast_if_small, estimate_row_bytes, skew_join
from ownergraph.plans.holdings import get_current_holdings
from ownergraph.plans.warehouse import Graph
from ownergraph.rules import OWNERSHIP_SOURCE
from ownergraph.session import run_concurrently
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize, save

ADDRESS_KEY = ["source_address_id", "source"]
SIGNALS = (
    "officer_other_seats",  # Maximum number of other companies sharing one of its officers.
    "address_other_tenants",  # Maximum number of other companies sharing one of its addresses.
    "foreign_officer_pct",  # Of officers with a known country, % with no address in its jurisdiction.
    "jurisdiction_offshore_pct",  # If it has no local address, its jurisdiction's % of such companies.
    "holding_layers",  # Number of companies between it and its nearest ultimate owner.
    "ownerless",  # 1 if all of its ownership chains end in cycles.
)


def collect_signals(graph: Graph, holdings: DataFrame) -> DataFrame:
    """Compute the ``SIGNALS`` for every company, defaulting missing values to 0."""
    graph = materialize_node_edges(graph)
    addresses, officers, jurisdictions, chain_signals = run_concurrently(
        graph.nodes.sparkSession,
        lambda: materialize(
            get_party_addresses(graph, "entity", "officer")
            .select("party", "party_type", *ADDRESS_KEY, "country_id")
            .distinct()
        ),
        lambda: materialize(get_officer_company_pairs(graph)),
        lambda: materialize(get_company_jurisdictions(graph)),
        lambda: _chain_signals(graph, holdings),
    )
    company_addresses = addresses.filter(F.col("party_type") == "entity")
    address_links = materialize(
        company_addresses.select("party", *ADDRESS_KEY).distinct()
    )
    # The collected set is bounded by the total number of countries.
    by_party = addresses.dropna(subset="country_id").groupBy("party")
    countries = materialize(
        by_party.agg(F.collect_set("country_id").alias("countries"))
    )
    signal_dfs = [
        _max_shared_count(officers, ["officer"], "officer_other_seats"),
        _max_shared_count(
            address_links.toDF("company", *ADDRESS_KEY),
            ADDRESS_KEY,
            "address_other_tenants",
        ),
        _foreign_officer_pct(officers, jurisdictions, countries),
        _jurisdiction_offshore_pct(jurisdictions, countries),
        chain_signals,
    ]
    companies = graph.nodes.filter(F.col("node_type") == "entity")
    for df in signal_dfs:
        companies = companies.join(
            df.withColumnRenamed("company", "node_id"), "node_id", "left"
        )
    signals = [F.zeroifnull(name).cast("long").alias(name) for name in SIGNALS]
    return companies.select("node_id", "source", "node_name", *signals)


def score_signals(companies: DataFrame) -> DataFrame:
    """Add ``score`` and its largest contributor, ``main_signal`` (null if the score is 0)."""
    columns = companies.drop("node_id").columns
    group_keys = ["peers", "signal"]
    companies = materialize(companies).withColumn(
        "peers", F.coalesce("source", F.lit(""))
    )
    values = companies.unpivot("peers", list(SIGNALS), "signal", "value")
    # The windows run over aggregated value counts rather than individual company rows.
    peer_window = Window.partitionBy(group_keys)
    tail_count = F.sum("count").over(peer_window.orderBy(F.desc("value")))
    surprisal = F.log(F.sum("count").over(peer_window) / tail_count).cast(
        "decimal(9,6)"
    )
    surprisals = (
        values.groupBy(*group_keys, "value").count().withColumn("surprise", surprisal)
    )
    surprisals = save(
        surprisals.filter(F.col("value") > 0),
        size=F.sum(estimate_row_bytes(surprisals)),
    )

    contributions = []
    for signal in SIGNALS:
        name = f"{signal}_surprise"
        lookup = surprisals.rows.filter(F.col("signal") == signal).select(
            "peers", "value", "surprise"
        )
        lookup = broadcast_if_small(
            lookup.toDF("peers", signal, name), surprisals.metrics["size"]
        )
        companies = companies.join(lookup, ["peers", signal], "left")
        entry = F.struct(F.col(name).alias("surprise"), F.lit(signal).alias("signal"))
        contributions.append(F.when(F.col(name) > 0, entry))
    score = (
        sum(F.zeroifnull(entry["surprise"]) for entry in contributions)
        .cast("double")
        .alias("score")
    )
    main_signal = F.greatest(*contributions)["signal"].alias("main_signal")
    return companies.select("node_id", *columns, score, main_signal)


def _max_shared_count(
    links: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Return, per company, the maximum number of other companies sharing one value of ``keys``."""
    with_counts = skew_join(links, links.groupBy(keys).count(), keys)
    return with_counts.groupBy("company").agg((F.max("count") - 1).alias(output_column))


def _foreign_officer_pct(
    officers: DataFrame, jurisdictions: DataFrame, countries: DataFrame
) -> DataFrame:
    jurisdiction_sets = jurisdictions.groupBy("company").agg(
        F.collect_set("jurisdiction").alias("in")
    )
    officer_countries = skew_join(
        officers, countries.withColumnRenamed("party", "officer"), "officer"
    )
    is_foreign = ~F.arrays_overlap("countries", "in")
    by_company = skew_join(officer_countries, jurisdiction_sets, "company").groupBy(
        "company"
    )
    return by_company.agg(_percent(is_foreign).alias("foreign_officer_pct"))


def _jurisdiction_offshore_pct(
    jurisdictions: DataFrame, countries: DataFrame
) -> DataFrame:
    company_countries = jurisdictions.join(
        countries.withColumnRenamed("party", "company"), "company"
    )
    is_offshore = ~F.array_contains("countries", F.col("jurisdiction"))
    offshore_rates = company_countries.groupBy("jurisdiction").agg(
        _percent(is_offshore).alias("habit")
    )
    by_company = skew_join(
        company_countries.filter(is_offshore), offshore_rates, "jurisdiction"
    ).groupBy("company")
    return by_company.agg(F.max("habit").alias("jurisdiction_offshore_pct"))


def _percent(condition: Column) -> Column:
    return F.floor(100 * F.count_if(condition) / F.count("*"))


def _chain_signals(graph: Graph, holdings: DataFrame) -> DataFrame:
    parties = graph.nodes.filter(F.col("source") == OWNERSHIP_SOURCE)
    with_layers = parties.join(
        count_ownership_layers(holdings), F.col("source_node_id") == F.col("company_id")
    )
    return with_layers.select(
        "node_id",
        (F.col("layers") - 1).alias("holding_layers"),
        F.col("layers").isNull().cast("int").alias("ownerless"),
    )


def shell_company_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score companies by how unusual their officers, addresses, jurisdictions and owners are."""
    inputs = Inputs(spark, input_dir)
    holdings = get_current_holdings(inputs["ownership_relationships"])
    return score_signals(
        collect_signals(Graph.derive(inputs, with_texts=False), holdings)
    )
