"""Tests for each report on small synthetic datasets with hand-computed expected results."""

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from ownergraph.analytics import geography
from ownergraph.analytics.ownership import (
    find_control_changes,
    find_joint_majorities,
    summarise_groups,
    trace_ownership_chains,
)
from ownergraph.jobs import JOBS
from ownergraph.quality.holdings import find_impossible_shares
from ownergraph.quality.relations import (
    compare_relations,
    find_oversized_texts,
    summarise_relations,
)
from ownergraph.quality.skew import find_frequent_words
from ownergraph.sources.schemas import RELATIONS
from tests.datasets import BIG_ID, GAZETTEER, WORKED_EXAMPLE
from tests.support import row_multiset, make_df, collect_rows, make_graph, write_inputs

HOLDINGS = "company_id decimal(20,0), holder_id decimal(20,0), share_pct double"
GB, CY = 1, 3


@pytest.fixture
def graph(spark):
    """Graph with companies 1 and 2 in London, 3 in London and Limassol, and 4 with no address.

    Company 1 has jurisdiction GB; the others have CY. Officer 5 is in York and 6 in Limassol.
    """
    nodes = [(n, "a", "entity" if n < 5 else "officer", None) for n in range(1, 7)]
    role_edges = [
        (5, 1, "officer"),
        (5, 2, "officer"),
        (5, 2, "officer"),
        (3, 5, "owner"),
        (6, 3, "officer"),
    ]
    address_edges = [(1, 1), (2, 1), (3, 1), (3, 3), (5, 2), (6, 3)]
    base_graph = make_graph(
        spark,
        nodes,
        role_edges,
        [],
        address_edges,
        [(1, GB), (2, CY), (3, CY), (4, CY)],
    )
    address_rows = [(1, 10, GB, "GB"), (2, 11, GB, "GB"), (3, 30, CY, "CY")]
    return replace(
        base_graph,
        addresses=make_df(
            spark,
            "address_id long, city_id long, country_id long, country_code string",
            address_rows,
        ),
        countries=make_df(spark, "countries", GAZETTEER["countries"]),
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the worked example with optional table overrides."""
    return lambda job, **overrides: row_multiset(
        JOBS[job](spark, write_inputs(tmp_path, **WORKED_EXAMPLE | overrides))
    )


def test_crowded_addresses(graph):
    assert row_multiset(geography.find_crowded_addresses(graph, 2)) == Counter(
        [("a", 1, 3, 2, 1.0)]
    )


def test_country_flows(graph):
    expected = [("GB", "GB", 1, 1, 1), ("GB", "CY", 2, 1, 2), ("CY", "CY", 1, 1, 1)]
    assert row_multiset(geography.count_country_flows(graph)) == Counter(expected)


def test_offshore_share(graph):
    expected = [("GB", 1, 1, 0, 0.0), ("CY", 3, 2, 1, 0.5)]
    assert row_multiset(geography.measure_offshore_share(graph)) == Counter(expected)


def test_geography_rollup(graph):
    city_rows = [
        ("city", "GB", 10, 3, 0),
        ("city", "GB", 11, 0, 1),
        ("city", "CY", 30, 1, 1),
    ]
    rollup_rows = [
        ("country", "GB", None, 3, 1),
        ("country", "CY", None, 1, 1),
        ("all", None, None, 3, 2),
    ]
    assert row_multiset(geography.roll_up_geography(graph)) == Counter(
        city_rows + rollup_rows
    )


def test_relation_type_summary_and_rebuild_diff(graph):
    assert row_multiset(summarise_relations(graph)) == Counter(
        [
            ("a", "officer", "officer", "entity", 4, 3, 0),
            ("a", "owner", "entity", "officer", 1, 1, 0),
            ("a", "address", "entity", "address", 4, 4, 0),
            ("a", "address", "officer", "address", 2, 2, 0),
            ("a", "jurisdiction", "entity", "country", 4, 4, 0),
        ]
    )
    diff_df = compare_relations(graph.relations, graph.relations.distinct())
    assert row_multiset(diff_df) == Counter(
        [("a", "officer", 5, 2, "officer", "entity", 2, 1)]
    )


def test_all_oversized_edge_values_are_reported(spark):
    label, source = "l" * 51, "s" * 61
    rows = [
        (1, 1, 2, label, source),
        (2, 1, 2, label, "s" * 60),
        (3, 1, 2, "l" * 50, None),
    ]
    oversized_df = find_oversized_texts(make_df(spark, RELATIONS, rows))
    assert row_multiset(oversized_df) == Counter(
        [("rel_type", label, 2), ("source", source, 1)]
    )


def test_share_totals_over_100_percent_are_flagged_unless_within_tolerance(spark):
    rows = [
        (1, 7, 60.0),
        (1, 8, 40.5),
        (2, 7, 33.4),
        (2, 8, 66.6),
        (3, 7, -1.0),
        (3, 8, None),
    ]
    holdings = make_df(spark, HOLDINGS, rows)
    assert row_multiset(find_impossible_shares(holdings)) == Counter(
        [(1, 2, 0, 100.5), (3, 2, 1, 0.0)]
    )
    assert row_multiset(find_impossible_shares(holdings, tolerance_pct=0.5)) == Counter(
        [(3, 2, 1, 0.0)]
    )


def test_group_summary_counts_only_known_jurisdictions(spark):
    holdings = make_df(
        spark, HOLDINGS, [(1, 9, 60.0), (2, 1, 51.0), (3, 9, 100.0), (4, 9, 50.0)]
    )
    codes = [(1, "US"), (2, "us"), (2, ""), (3, "US"), (3, "CY"), (4, "GB")]
    jurisdictions = make_df(
        spark, "entity_jurisdictions", [(n, "statement", None, c) for n, c in codes]
    )
    groups = summarise_groups(
        holdings, jurisdictions, make_df(spark, "countries", GAZETTEER["countries"])
    )
    assert row_multiset(groups) == Counter([(9, 3, 2, 2)])


def test_joint_majority_control_is_transitive_and_requires_over_50_percent(spark):
    rows = [(3, 1, 30.0), (3, 2, 30.0), (4, 3, 26.0), (4, 1, 25.0), (5, 4, 50.0)]
    controlled_df = find_joint_majorities(
        make_df(spark, HOLDINGS, rows),
        make_df(spark, HOLDINGS, [(1,), (2,)]).select("company_id"),
    )
    assert row_multiset(controlled_df) == Counter([(3, 1), (4, 2)])


def test_ownership_chain_uses_shortest_path_and_breaks_ties_by_lowest_holder_id(spark):
    edges = [(1, 10), (1, 9), (10, 2), (9, 30), (2, 99), (30, 99), (30, 1), (1, 1)]
    chains = trace_ownership_chains(
        make_df(spark, HOLDINGS + ", stated_at timestamp", edges)
    )
    company_chain = chains.filter("company_id = 1").select(
        "owner_id", "hops", "step", "held_id", "holder_id"
    )
    assert sorted(collect_rows(company_chain)) == [
        (99, 3, 1, 1, 9),
        (99, 3, 2, 9, 30),
        (99, 3, 3, 30, 99),
    ]


def test_upstream_takeover_and_cycle_change_ultimate_controller(spark):
    def month_start(month):
        return datetime(2023, month, 1)

    periods = [
        (1, 2, 60.0, month_start(1)),
        (2, 3, 51.0, month_start(2), month_start(6)),
        (2, 4, 90.0, month_start(3), month_start(4)),
    ]
    periods += [(3, 1, 70.0, month_start(5)), (1, 5, 50.0, month_start(1))]
    changes = find_control_changes(
        make_df(spark, HOLDINGS + ", valid_from timestamp, valid_to timestamp", periods)
    )
    controllers = [None, 2, 3, 4, 3, None, 2]
    expected = [
        (1, month_start(n), controllers[n - 1], controllers[n]) for n in range(1, 7)
    ]
    assert sorted(collect_rows(changes.filter("company_id = 1"))) == expected


def test_blocked_record_is_recoverable_only_if_currently_unresolved(run):
    addresses = [
        (
            1,
            "Ghost Lane London",
            "GBR",
        ),  # Blocked in pass 1; would otherwise match London.
        (
            2,
            "Ghost Lane, London",
            "GBR",
        ),  # Also blocked in pass 1, but resolved in pass 2.
        (3, "Ghost, York", "CYP"),  # Blocked in pass 2; would otherwise match York.
        (4, "Ghost", "GBR"),  # Blocked in both passes, with no other match.
        (5, "London", "GBR"),
    ]
    actual = run("blocking_aliases", leak_addresses=addresses)
    assert actual == Counter([("Ghost", 5, "GB", "unlisted city", 4, 2)])


def test_address_counts_by_source_and_match_pass(run):
    assert run("address_counts_by_source") == Counter(
        [
            ("leak_a", 7, 2, 2, 2, 1, 4 / 7),
            ("openownership", 4, 1, 1, 2, 0, 2 / 4),
            ("cyprus", 3, 1, 1, 1, 0, 2 / 3),
        ]
    )


def test_small_stratum_is_fully_sampled(run):
    sample = run("match_review_sample", leak_addresses=[], register_addresses=[])
    assert sample == Counter(
        [
            ("openownership", 1, str(BIG_ID), "6 Low St, London", 10, 1),
            ("openownership", 2, "202", "7 Broadway New York", 60, 1),
        ]
    )


def test_address_resolved_outside_declared_countries_is_flagged(run):
    assert run("address_country_conflicts") == Counter([("103", 10, "GBR", "CAN;USA")])


def test_unresolved_address_parts_and_ambiguous_aliases(run):
    assert run("unresolved_address_parts") == Counter(
        [("US", "Dock", 1, 1), ("GB", "Nowhere", 1, 1)]
    )
    assert run("ambiguous_alias_usage") == Counter([("London", 2, 10, 1, 0)])


def test_dangling_references_and_id_collisions(run):
    assert run("dangling_references") == Counter(
        [
            ("leak_relationships", "node_id_end", "leak_a", "999", 1),
            (
                "ownership_relationships",
                "interest_statement_id",
                "openownership",
                "999",
                1,
            ),
        ]
    )
    assert run("cross_source_id_collisions") == Counter(
        [
            ("1", 2, "cyprus|leak_a", 2, 0),
            ("101", 2, "leak_a|openownership", 0, 2),
            ("202", 2, "cyprus|openownership", 1, 2),
        ]
    )
    nodes = [(1, "leak_a", 101), (2, "leak_b", 102), (3, "cyprus", 5), (4, "cyprus", 5)]
    assert run("vertex_key_violations", nodes=nodes) == Counter(
        [("leak_a", "101", 1, 1)]
    )


def test_frequent_words(spark):
    texts = make_df(
        spark, "text string", zip(["1 Mill Lane,York", "Mill  Lane", "Lane", None])
    )
    assert row_multiset(find_frequent_words(texts, share=0.25)) == Counter(
        [("Lane", 3, 7), ("Mill", 2, 7)]
    )
