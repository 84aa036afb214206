"""Registry of the jobs and reports available from the CLI, keyed by name."""

from __future__ import annotations

from ownergraph.analytics.geography import (
    company_geography_rollup,
    count_country_flows,
    find_crowded_addresses,
    mass_registration_addresses,
    measure_offshore_share,
    offshore_share_by_jurisdiction,
    owner_country_flows,
    roll_up_geography,
)
from ownergraph.analytics.leaks import (
    active_links_by_year,
    intermediary_portfolios,
    officers_at_company_address,
)
from ownergraph.analytics.networks import (
    broker_ranking,
    network_components,
    split_into_networks,
)
from ownergraph.analytics.officers import (
    co_officer_pairs,
    identical_boards,
    network_communities,
    nominee_network_core,
    nominee_officers,
    rank_nominees,
)
from ownergraph.analytics.ownership import (
    approx_holdings_reach,
    control_changes,
    control_rank,
    controlling_parents,
    corporate_groups,
    effective_ownership,
    exposure_to_jurisdiction,
    majority_held_from_jurisdiction,
    ownership_chain_evidence,
    ownership_cycles,
    ultimate_owners,
)
from ownergraph.linkage.addresses import (
    near_duplicate_addresses,
    shared_addresses_across_sources,
)
from ownergraph.linkage.identities import identity_clusters, merge_identities_in_edges
from ownergraph.linkage.names import screen_officer_names, shared_names_across_sources
from ownergraph.linkage.parties import link_parties, link_records_across_sources
from ownergraph.models.address_country import predict_address_country
from ownergraph.models.officer_segments import cluster_officer_profiles
from ownergraph.models.party_names import predict_node_type, predict_same_identity
from ownergraph.models.roles import find_similar_parties, similar_parties_by_network
from ownergraph.models.shell_scores import shell_company_scores
from ownergraph.plans.address_updates import upsert_ownership_addresses
from ownergraph.plans.addresses import (
    resolve_leak_addresses,
    resolve_ownership_addresses,
    resolve_register_addresses,
)
from ownergraph.plans.candidates import (
    match_first_word,
    match_substring_any_country,
    match_substring_in_country,
    split_address_parts,
)
from ownergraph.plans.edge_slices import (
    address_place_edges,
    leak_jurisdiction_edges,
    leak_relationship_edges,
    ownership_edges,
    register_edges,
    replace_edge_slices,
)
from ownergraph.plans.export import export_graph_vertices
from ownergraph.plans.holdings import merge_current_ownership, ownership_history
from ownergraph.plans.profiles import company_profiles, publish_company_profiles
from ownergraph.plans.tolerant_matching import match_folded_names, match_misspelt_cities
from ownergraph.plans.warehouse import (
    build_addresses,
    build_addresses_corrected,
    build_relations,
    build_relations_corrected,
    rebuild_warehouse,
)
from ownergraph.quality.holdings import impossible_share_totals
from ownergraph.quality.inputs import (
    cross_source_id_collisions,
    dangling_references,
    validate_inputs,
    vertex_key_violations,
)
from ownergraph.quality.matches import (
    address_country_conflicts,
    address_counts_by_source,
    ambiguous_alias_usage,
    blocking_aliases,
    match_review_sample,
    unresolved_address_parts,
)
from ownergraph.quality.relations import (
    over_long_edges,
    relation_type_summary,
    relations_rebuild_diff,
    summarise_relations,
)
from ownergraph.quality.skew import (
    approx_degree_quantiles,
    approx_distinct_endpoints,
    frequent_address_words,
)
from ownergraph.streaming.leaks import (
    stream_distinct_relationships,
    stream_resolve_addresses,
)
from ownergraph.streaming.ownership import (
    stream_ownership_edges,
    stream_statement_counts,
)
from ownergraph.streaming.register import (
    stream_address_alerts,
    stream_appointment_bursts,
    stream_founding_officers,
)

# Each job takes a SparkSession and the input directory, and computes its own dependencies.
JOBS = {
    job.__name__: job
    for job in (
        rebuild_warehouse,
        build_addresses,
        build_relations,
        resolve_leak_addresses,
        resolve_ownership_addresses,
        resolve_register_addresses,
        leak_relationship_edges,
        address_place_edges,
        leak_jurisdiction_edges,
        ownership_edges,
        register_edges,
        replace_edge_slices,
        build_addresses_corrected,
        build_relations_corrected,
        upsert_ownership_addresses,
        merge_current_ownership,
        ownership_history,
        export_graph_vertices,
        publish_company_profiles,
        split_address_parts,
        match_substring_in_country,
        match_substring_any_country,
        match_first_word,
        match_folded_names,
        match_misspelt_cities,
        relations_rebuild_diff,
        unresolved_address_parts,
        ambiguous_alias_usage,
        address_country_conflicts,
        validate_inputs,
        vertex_key_violations,
        address_counts_by_source,
        relation_type_summary,
        dangling_references,
        cross_source_id_collisions,
        match_review_sample,
        approx_distinct_endpoints,
        approx_degree_quantiles,
        frequent_address_words,
        impossible_share_totals,
        blocking_aliases,
        over_long_edges,
        mass_registration_addresses,
        nominee_officers,
        owner_country_flows,
        offshore_share_by_jurisdiction,
        company_geography_rollup,
        co_officer_pairs,
        identical_boards,
        officers_at_company_address,
        intermediary_portfolios,
        active_links_by_year,
        ultimate_owners,
        ownership_chain_evidence,
        effective_ownership,
        controlling_parents,
        control_changes,
        ownership_cycles,
        control_rank,
        exposure_to_jurisdiction,
        network_components,
        nominee_network_core,
        network_communities,
        broker_ranking,
        approx_holdings_reach,
        corporate_groups,
        majority_held_from_jurisdiction,
        shared_addresses_across_sources,
        shared_names_across_sources,
        identity_clusters,
        merge_identities_in_edges,
        near_duplicate_addresses,
        screen_officer_names,
        link_records_across_sources,
        predict_address_country,
        predict_node_type,
        predict_same_identity,
        cluster_officer_profiles,
        shell_company_scores,
        similar_parties_by_network,
        stream_resolve_addresses,
        stream_ownership_edges,
        stream_distinct_relationships,
        stream_statement_counts,
        stream_founding_officers,
        stream_address_alerts,
        stream_appointment_bursts,
    )
}

# Each report takes the ``Graph`` of a stored warehouse.
REPORTS = {
    "relation_type_summary": summarise_relations,
    "mass_registration_addresses": find_crowded_addresses,
    "nominee_officers": rank_nominees,
    "owner_country_flows": count_country_flows,
    "offshore_share_by_jurisdiction": measure_offshore_share,
    "company_geography_rollup": roll_up_geography,
    "company_profiles": company_profiles,
    "network_components": split_into_networks,
    "link_records_across_sources": link_parties,
    "similar_parties_by_network": find_similar_parties,
}
