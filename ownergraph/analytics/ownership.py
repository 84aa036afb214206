"""Traverse ownership chains to determine ultimate owners, control and exposure.

Functions that take ``holdings`` expect the output of ``plans.holdings.get_current_holdings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.graph.centrality import estimate_reach, page_rank
from ownergraph.graph.cycles import find_cyclic_components
from ownergraph.graph.timelines import (
    DUSK,
    resolve_roots_over_time,
    select_preferred_edges,
    find_change_points,
)
from ownergraph.graph.traversal import (
    add_reverse_edges,
    breadth_first_search,
    resolve_roots,
    reverse_edges,
    propagate_by_threshold,
    reconstruct_paths,
    propagate_weights,
)
from ownergraph.operators.joins import skew_join
from ownergraph.operators.ranking import first_per_group
from ownergraph.plans.holdings import get_current_holdings, build_holding_periods
from ownergraph.rules import REGISTER_COUNTRY
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize


def _to_holder_edges(
    holdings: DataFrame, with_self_holdings: bool = False
) -> DataFrame:
    """Convert holdings to directed edges from company to holder."""
    edges = holdings.select("company_id", "holder_id", "share_pct").toDF(
        "src", "dst", "share_pct"
    )
    return edges if with_self_holdings else edges.filter(F.col("src") != F.col("dst"))


def _with_valid_share(holdings: DataFrame, above: float = 0) -> DataFrame:
    return _to_holder_edges(holdings).filter(
        (F.col("share_pct") > above) & (F.col("share_pct") <= 100)
    )


def _find_root_holders(edges: DataFrame) -> DataFrame:
    """Return the holders with no incoming edge, given holder-to-company ``edges``."""
    by_party = add_reverse_edges(edges).groupBy(F.col("src").alias("id"))
    return by_party.agg(F.bool_and("forward").alias("top")).filter("top").select("id")


def trace_ultimate_owners(holdings: DataFrame) -> DataFrame:
    """Return each company's ultimate owners (root holders) and the minimum hop count to each.

    The search starts from the owners, so it never generates pairs with intermediate holders.
    """
    edges = materialize(reverse_edges(_to_holder_edges(holdings).drop("share_pct")))
    reached = breadth_first_search(_find_root_holders(edges), edges).filter(
        F.col("hops") > 0
    )
    return reached.withColumnsRenamed({"id": "company_id", "origin": "owner_id"})


def trace_ownership_chains(holdings: DataFrame) -> DataFrame:
    """Return the holdings along one shortest path from each company to each ultimate owner.

    Ties are broken by the smaller holder id at the first step where the paths differ.
    """
    edges = materialize(reverse_edges(_to_holder_edges(holdings).drop("share_pct")))
    reached = breadth_first_search(_find_root_holders(edges), edges).withColumnRenamed(
        "id", "src"
    )
    nearest = F.min(F.struct("hops", "src"))
    next_hops = (
        skew_join(edges, reached, "src")
        .groupBy(F.col("dst").alias("company_id"), F.col("origin").alias("goal"))
        .agg(nearest["src"].alias("holder_id"), (nearest["hops"] + 1).alias("hops"))
    )
    enriched_hops = skew_join(next_hops, holdings, ["company_id", "holder_id"])
    chains = reconstruct_paths(
        enriched_hops.withColumnsRenamed({"company_id": "src", "holder_id": "dst"})
    )
    column_mapping = {
        "start": "company_id",
        "goal": "owner_id",
        "src": "held_id",
        "dst": "holder_id",
    }
    columns = ["start", "goal", "hops", "step", "src", "dst", "share_pct", "stated_at"]
    return chains.select(columns).withColumnsRenamed(column_mapping)


def count_ownership_layers(holdings: DataFrame) -> DataFrame:
    """Count the ``layers`` from each held company to its nearest ultimate owner; null if none."""
    edges = materialize(reverse_edges(_to_holder_edges(holdings).drop("share_pct")))
    reached = breadth_first_search(_find_root_holders(edges), edges, nearest_only=True)
    held_companies = edges.select(F.col("dst").alias("id")).distinct()
    return (
        held_companies.join(reached, "id", "left")
        .select("id", "hops")
        .toDF("company_id", "layers")
    )


def compute_effective_ownership(holdings: DataFrame, max_hops: int = 20) -> DataFrame:
    """Sum each ultimate owner's share of a company over all chains of up to ``max_hops``.

    Shares outside (0, 100] percent are excluded. Shares are not normalised, so a company's total
    can exceed 100 percent if its filed shares do.
    """
    factor = (F.col("share_pct") / 100).alias("factor")
    edges = materialize(
        reverse_edges(_with_valid_share(holdings)).select("src", "dst", factor)
    )
    owners = _find_root_holders(edges).withColumns(
        {"owner_id": F.col("id"), "weight": F.lit(1.0)}
    )
    return (
        propagate_weights(owners, edges, max_hops, apart=["owner_id"])
        .groupBy(F.col("id").alias("company_id"), "owner_id")
        .agg(F.sum("weight").alias("effective_share"))
    )


def find_group_heads(holdings: DataFrame) -> DataFrame:
    """Return the direct controller and ultimate parent of each majority-owned company."""
    majority_edges = _with_valid_share(holdings, above=50)
    controllers = materialize(
        first_per_group(majority_edges, ["src"], [F.desc("share_pct"), "dst"]).select(
            "src", "dst"
        )
    )
    ultimate_parents = resolve_roots(controllers).toDF(
        "company_id", "top_parent_id", "depth"
    )
    return controllers.toDF("company_id", "controller_id").join(
        ultimate_parents, "company_id"
    )


def find_control_changes(periods: DataFrame) -> DataFrame:
    """Return every change of a company's ultimate parent, caused at any level of its chain.

    ``periods`` is the output of ``plans.holdings.build_holding_periods``. Control is defined as in
    ``find_group_heads``. The old or new parent id is null when there is no ultimate parent.
    """
    majority_periods = periods.filter(
        "share_pct > 50 and share_pct <= 100 and company_id != holder_id"
    )
    edges = majority_periods.select(
        F.col("company_id").alias("src"),
        F.col("holder_id").alias("dst"),
        F.unix_micros("valid_from").alias("since"),
        F.coalesce(F.unix_micros("valid_to"), F.lit(DUSK)).alias("until"),
        (-F.col("share_pct")).alias("rank"),
    )
    changes = find_change_points(resolve_roots_over_time(select_preferred_edges(edges)))
    changes = changes.withColumn("time", F.timestamp_micros("time"))
    return changes.toDF("company_id", "changed_at", "old_head_id", "new_head_id")


def summarise_groups(
    holdings: DataFrame, jurisdictions: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the company count, maximum depth and jurisdiction count for each ultimate parent.

    As in the edge table, a jurisdiction counts only if it exactly matches a known country code.
    """
    statement_jurisdictions = jurisdictions.filter(F.col("feed") == "statement")
    matched_jurisdictions = statement_jurisdictions.join(
        countries, F.col("jurisdiction") == F.col("country_code")
    )
    company_jurisdictions = matched_jurisdictions.select(
        "source_node_id", "country_id"
    ).distinct()
    return (
        find_group_heads(holdings)
        .dropna(subset="top_parent_id")
        .join(
            company_jurisdictions.toDF("company_id", "jurisdiction"),
            "company_id",
            "left",
        )
        .groupBy("top_parent_id")
        .agg(
            F.count_distinct("company_id").alias("companies"),
            F.max("depth").alias("max_depth"),
            F.count_distinct("jurisdiction").alias("jurisdictions"),
        )
    )


def find_joint_majorities(holdings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find companies jointly majority-owned by ``watchlist`` ids and the companies already found.

    This models how restrictions on listed parties extend to what they own: two holders of 30
    percent form a majority although neither has control alone. ``step`` is 1 if the listed parties'
    direct holdings are sufficient.
    """
    weight = F.col("share_pct").cast("decimal(9,6)").alias("weight")
    edges = reverse_edges(_with_valid_share(holdings)).select("src", "dst", weight)
    reached = propagate_by_threshold(
        watchlist.toDF("id").distinct(), edges, threshold=50
    )
    return reached.filter(F.col("step") > 0).withColumnRenamed("id", "company_id")


def find_circular_ownership(holdings: DataFrame) -> DataFrame:
    """Find parties that own themselves directly or indirectly, by strongly connected component."""
    components = find_cyclic_components(
        _to_holder_edges(holdings, with_self_holdings=True)
    )
    return components.withColumnsRenamed(
        {"id": "party_id", "ring": "ring_id", "size": "ring_size"}
    )


def compute_control_scores(holdings: DataFrame) -> DataFrame:
    """Compute each party's PageRank over company-to-holder edges."""
    return page_rank(_to_holder_edges(holdings)).withColumnRenamed("id", "party_id")


def measure_exposure(
    holdings: DataFrame, watchlist: DataFrame, max_hops: int = 6
) -> DataFrame:
    """Find parties within ``max_hops`` of a ``watchlist`` id, treating holdings as undirected."""
    edges = add_reverse_edges(materialize(_to_holder_edges(holdings).drop("share_pct")))
    seeds = watchlist.toDF("id").distinct()
    reached = breadth_first_search(seeds, edges, nearest_only=True, max_hops=max_hops)
    return reached.select("id", "hops", "origin").toDF("party_id", "hops", "nearest_id")


def estimate_portfolio_sizes(holdings: DataFrame) -> DataFrame:
    """Count each holder's direct holdings and estimate its total including indirect ones."""
    edges = materialize(
        _to_holder_edges(holdings, with_self_holdings=True).drop("share_pct")
    )
    direct_counts = edges.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("direct_companies")
    )
    return direct_counts.join(estimate_reach(edges), "id").select(
        F.col("id").alias("holder_id"),
        "direct_companies",
        F.greatest("reach", "direct_companies").alias("reach"),
    )


def _read_holdings(spark: SparkSession, input_dir: str) -> DataFrame:
    return get_current_holdings(Inputs(spark, input_dir)["ownership_relationships"])


def _read_companies_by_country(
    spark: SparkSession, input_dir: str, country_code: str
) -> DataFrame:
    statement_jurisdictions = Inputs(spark, input_dir)["entity_jurisdictions"].filter(
        F.col("feed") == "statement"
    )
    return statement_jurisdictions.filter(F.col("jurisdiction") == country_code).select(
        "source_node_id"
    )


def ultimate_owners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the ultimate owners of each company."""
    return cast_ids_to_string(trace_ultimate_owners(_read_holdings(spark, input_dir)))


def ownership_chain_evidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one shortest ownership chain from each company to each ultimate owner, as evidence."""
    return cast_ids_to_string(
        trace_ownership_chains(materialize(_read_holdings(spark, input_dir)))
    )


def control_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every takeover and loss of control over time, including those of parent companies."""
    periods = build_holding_periods(Inputs(spark, input_dir)["ownership_relationships"])
    return cast_ids_to_string(find_control_changes(periods))


def effective_ownership(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each ultimate owner's effective share by multiplying shares along each chain."""
    return cast_ids_to_string(
        compute_effective_ownership(_read_holdings(spark, input_dir))
    )


def controlling_parents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the ultimate parent of each majority-owned company."""
    return cast_ids_to_string(find_group_heads(_read_holdings(spark, input_dir)))


def corporate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the size, depth and jurisdiction count of each corporate group."""
    inputs = Inputs(spark, input_dir)
    holdings = get_current_holdings(inputs["ownership_relationships"])
    groups = summarise_groups(
        holdings, inputs["entity_jurisdictions"], inputs["countries"]
    )
    return cast_ids_to_string(groups)


def ownership_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find cycles of companies that own themselves, directly or through each other."""
    return cast_ids_to_string(find_circular_ownership(_read_holdings(spark, input_dir)))


def control_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score parties by their PageRank in the ownership graph."""
    return cast_ids_to_string(compute_control_scores(_read_holdings(spark, input_dir)))


def exposure_to_jurisdiction(
    spark: SparkSession, input_dir: str, country_code: str = REGISTER_COUNTRY
) -> DataFrame:
    """Count the hops from each party to the nearest company in the given jurisdiction."""
    watchlist = _read_companies_by_country(spark, input_dir, country_code)
    return cast_ids_to_string(
        measure_exposure(_read_holdings(spark, input_dir), watchlist)
    )


def majority_held_from_jurisdiction(
    spark: SparkSession, input_dir: str, country_code: str = REGISTER_COUNTRY
) -> DataFrame:
    """Find companies jointly majority-owned from the given jurisdiction, directly or indirectly."""
    watchlist = _read_companies_by_country(spark, input_dir, country_code)
    return cast_ids_to_string(
        find_joint_majorities(_read_holdings(spark, input_dir), watchlist)
    )


def approx_holdings_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many companies each holder holds, directly or through other companies."""
    return cast_ids_to_string(
        estimate_portfolio_sizes(_read_holdings(spark, input_dir))
    )
