"""Tests that approximate aggregates and fuzzy matches stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ownergraph.sql import load_sql
from tests.brute_force import (
    descendants,
    edit_distance,
    successors,
    trigram_similarity,
)
from tests.support import collect_rows

pytestmark = pytest.mark.parametrize("tables", ["messy", "sample"])


@pytest.mark.parametrize("job", ["approx_distinct_endpoints"])
def test_distinct_endpoints(result, query):
    exact_counts = query(
        """SELECT sourceid, rel_type, count(*), count(DISTINCT node_id_start),
                  count(DISTINCT node_id_end)
           FROM leak_relationships WHERE sourceid IS NOT NULL AND rel_type IS NOT NULL
           GROUP BY sourceid, ROLLUP (rel_type)"""
    )
    estimates = {row[:3]: row[3:] for row in collect_rows(result)}
    assert result.num_rows == len(exact_counts)
    for row in exact_counts:
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


@pytest.mark.parametrize("job", ["approx_degree_quantiles"])
def test_degree_quantiles(result, query):
    endpoints = query(
        "SELECT sourceid, unnest([node_id_start, node_id_end]) FROM leak_relationships"
    )
    degrees = defaultdict(list)
    for (source, _), degree in Counter(
        endpoint for endpoint in endpoints if None not in endpoint
    ).items():
        degrees[source].append(degree)

    assert result.num_rows == 4 * len(degrees)
    for source, per_mille, node_count, degree in collect_rows(result):
        assert node_count == len(degrees[source])
        min_rank = math.floor((per_mille - 0.5) * node_count / 1000)
        max_rank = math.ceil((per_mille + 0.5) * node_count / 1000)
        assert degree in sorted(degrees[source])[max(min_rank - 1, 0) : max_rank]


@pytest.mark.parametrize("job", ["approx_holdings_reach"])
def test_holdings_reach(result, query):
    holdings = successors((row[1], row[0]) for row in query(load_sql("holdings")))
    assert result.num_rows == len(holdings)
    for holder, direct_count, reach in collect_rows(result):
        assert direct_count == len(holdings[int(holder)])
        assert reach == pytest.approx(len(descendants(holdings, int(holder))), rel=0.1)


@pytest.mark.parametrize("job", ["near_duplicate_addresses"])
def test_near_duplicate_addresses(result, query):
    addresses_by_country = defaultdict(dict)
    for address_id, country, address in query(
        """SELECT address_id, country, address FROM ownership_addresses
           WHERE country IS NOT NULL AND length(address) >= 3 ORDER BY address_id"""
    ):
        addresses_by_country[country].setdefault(address.upper(), address_id)
    expected = {
        (id_by_address[a], id_by_address[b], similarity)
        for id_by_address in addresses_by_country.values()
        for a, b in combinations(id_by_address, 2)
        if (similarity := trigram_similarity(a, b)) >= 0.8
    }
    actual = set(collect_rows(result))
    assert actual <= expected
    assert result.num_rows == len(actual) >= 0.98 * len(expected) > 0


@pytest.mark.parametrize("job", ["screen_officer_names"])
def test_name_screening_matches_brute_force(result, query):
    public_names, leaked_names = set(), set()
    for source, name in query(
        """SELECT source, node_name FROM nodes
           WHERE node_type = 'officer' AND source IS NOT NULL AND length(node_name) >= 8"""
    ):
        (public_names if source in ("cyprus", "openownership") else leaked_names).add(
            name.upper()
        )

    def build_char_histogram(name):
        return np.bincount([ord(char) % 64 for char in name], minlength=64)

    # Prefilter: two edits change a name's character histogram by an L1 distance of at most 4.
    candidates = np.array(sorted(leaked_names), dtype=object)
    histograms = np.array([build_char_histogram(name) for name in candidates])
    expected = [
        (name, candidate, distance)
        for name in sorted(public_names)
        for candidate in candidates[
            np.abs(histograms - build_char_histogram(name)).sum(axis=1) <= 4
        ]
        if (distance := edit_distance(name, candidate, 2)) <= 2
    ]
    assert sorted(collect_rows(result)) == expected != []
