"""Test model accuracy on held-out rows and on synthetic graphs with known ground truth."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ownergraph.linkage.parties import link_parties
from ownergraph.models.address_country import predict_countries
from ownergraph.models.officer_segments import segment_profiles
from ownergraph.models.party_names import predict_types, score_same_identity
from ownergraph.models.roles import find_similar_parties
from ownergraph.models.shell_scores import SIGNALS, collect_signals, score_signals
from ownergraph.plans.warehouse import Graph
from ownergraph.sources.inputs import Inputs
from tests.datasets import GAZETTEER
from tests.support import row_multiset, make_df, collect_rows, sample_dir, make_graph


def accuracy_over_baseline(rows, labels):
    """Return test accuracy minus that of always predicting the most frequent training label."""
    (majority_label, _), *_ = Counter(
        labels[key] for key, split, _ in rows if split == "train"
    ).most_common()
    test_pairs = [
        (labels[key], predicted) for key, split, predicted in rows if split == "test"
    ]
    return np.mean(
        [
            (label == predicted) - (label == majority_label)
            for label, predicted in test_pairs
        ]
    )


@pytest.mark.parametrize("job", ["predict_address_country"])
def test_country_prediction_beats_baseline_on_held_out_addresses(result, query):
    sql = (
        "SELECT address_id, country FROM ownership_addresses WHERE address IS NOT NULL"
    )
    labels = dict(query(sql))
    assert result.num_rows == len(labels) and result["predicted_code"].null_count == 0
    assert accuracy_over_baseline(collect_rows(result), labels) >= 0.35


@pytest.mark.parametrize("job", ["predict_node_type"])
def test_type_prediction_beats_baseline_on_held_out_nodes(result, query):
    labels = dict(query("SELECT node_id, node_type FROM nodes"))
    assert (
        accuracy_over_baseline(
            collect_rows(result.drop_columns("entity_probability")), labels
        )
        >= 0.2
    )


@pytest.mark.parametrize("job", ["predict_same_identity"])
def test_held_out_matches_score_higher_than_non_matches(result):
    test_pdf = result.to_pandas().query("split == 'test'")
    match_scores = test_pdf.score[test_pdf.is_same].values
    non_match_scores = test_pdf.score[~test_pdf.is_same].values
    assert np.mean(match_scores[:, None] > non_match_scores) >= 0.9


@pytest.mark.parametrize("job", ["cluster_officer_profiles"])
def test_officer_clusters_are_compact_and_converged(result, query):
    profiles = query("""SELECT person_id::VARCHAR, count(DISTINCT registration_no),
                  count(DISTINCT address_seq_no),
                  count(DISTINCT make_timestamp(epoch_us(appointed_at))::DATE)
           FROM register_persons LEFT JOIN register_organisations USING (registration_no)
           WHERE person_id IS NOT NULL AND registration_no IS NOT NULL GROUP BY ALL""")
    assert row_multiset(result.drop_columns("segment")) == Counter(profiles)

    points = np.log1p([row[1:4] for row in collect_rows(result)])
    segments = result["segment"].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.99
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * len(
        points
    ) * points.var(axis=0).sum()


@pytest.mark.parametrize("tables", ["messy"])
@pytest.mark.parametrize("job", ["link_records_across_sources"])
def test_each_node_belongs_to_one_party_keyed_by_min_node_id(result, query):
    records = result.to_pandas()
    assert sorted(zip(records.node_id)) == query(
        "SELECT node_id FROM nodes ORDER BY ALL"
    )
    by_party = records.groupby("party_id").node_id
    assert (records.party_id == by_party.transform("min")).all()
    assert (records.party_records == by_party.transform("size")).all()


@pytest.mark.parametrize("tables", ["messy"])
@pytest.mark.parametrize("job", ["shell_company_scores"])
def test_shell_score_sums_negative_log_tail_probabilities_within_source(result, query):
    companies = result.to_pylist()
    assert [(len(companies),)] == query(
        "SELECT count(*) FROM nodes WHERE node_type = 'entity'"
    )
    for company in companies:
        peers = [other for other in companies if other["source"] == company["source"]]
        tail_probs = [
            np.mean([peer[name] >= company[name] for peer in peers]) for name in SIGNALS
        ]
        assert company["score"] == pytest.approx(-np.log(tail_probs).sum(), abs=1e-5)


@pytest.mark.parametrize("tables", ["messy"])
@pytest.mark.parametrize("job", ["similar_parties_by_network"])
def test_similar_parties_exclude_self_share_type_and_rank_by_distance(result, query):
    node_types = dict(query("SELECT node_id, node_type FROM nodes"))
    neighbours_by_party = defaultdict(list)
    for party, neighbour, distance, rank in collect_rows(result):
        assert party != neighbour and node_types[party] == node_types[neighbour]
        neighbours_by_party[party].append((distance, rank))
    assert neighbours_by_party
    for entries in neighbours_by_party.values():
        assert [rank for _, rank in sorted(entries)] == list(range(1, len(entries) + 1))


def test_linkage_recovers_held_out_identity_edges(spark):
    graph = Graph.derive(Inputs(spark, sample_dir()))
    is_identity_edge = F.col("rel_type").eqNullSafe("same")
    held_out_df = (
        graph.relations.where(is_identity_edge)
        .select("rel_source_id", "rel_target_id")
        .dropna()
    )

    linked_df = link_parties(
        replace(graph, relations=graph.relations.where(~is_identity_edge))
    )

    party_by_node = dict(collect_rows(linked_df.select("node_id", "party_id")))
    assert (
        np.mean(
            [party_by_node[a] == party_by_node[b] for a, b in collect_rows(held_out_df)]
        )
        > 0.7
    )
    assert len(set(party_by_node.values())) > 0.85 * len(party_by_node)


def test_held_out_country_labels_do_not_leak_into_predictions(spark):
    countries_df = make_df(spark, "countries", GAZETTEER["countries"])

    def get_predictions(held_out_code):
        rows = [
            (1, 1, "1 High St, York", "GB"),
            (2, 2, "2 Low St, York", "GB"),
            (3, 3, "3 High St, Limassol", "CY"),
            (4, 5, "9 LIMASSOL", held_out_code),
            (5, 6, "???", "gb"),
            (6, 7, None, "GB"),
        ]
        addresses_df = make_df(spark, "ownership_addresses", rows)
        return sorted(collect_rows(predict_countries(addresses_df, countries_df)))

    predictions = get_predictions("US")
    assert predictions[3:] == [(4, "test", "CY"), (5, "unlabelled", "GB")]
    assert get_predictions("CA") == predictions


def test_type_prediction_falls_back_to_base_rate_with_one_training_class(spark):
    nodes = [
        (1, "a", 1, "entity", "Acme Ltd"),
        (2, "a", 2, None, ""),
        (5, "a", 5, "officer", "Jo"),
    ]
    assert sorted(collect_rows(predict_types(make_df(spark, "nodes", nodes)))) == [
        (1, "train", 1.0, "entity"),
        (2, "unlabelled", 1.0, "entity"),
        (5, "test", 1.0, "entity"),
    ]


def test_identity_score_is_symmetric(spark):
    # The names are made up for the test.
    pairs = [
        (1, 100, "Anna Berg", "BERG, ANNA", True),
        (2, 100, "Anna Berg", "Omar Said", False),
        (5, 100, "José Lima", "Jose Limo", True),
        (10, 100, "Jose Limo", "José Lima", False),
        (15, 100, "", "Jose Limo", False),
    ]
    schema = "node_id_a bigint, node_id_b bigint, name_a string, name_b string, is_same boolean"
    scored_df = score_same_identity(make_df(spark, schema, pairs))
    scores = dict(collect_rows(scored_df.select("node_id_a", "score")))
    assert scores[5] == scores[10] > scores[15]


def test_five_distinct_profiles_produce_five_segments(spark):
    rows = [(n, 1, 1, 1) for n in range(500)] + [(-n, n + 1, n, 1) for n in range(1, 5)]
    schema = "person_id int, companies bigint, addresses bigint, active_days bigint"
    segment_sizes = row_multiset(
        segment_profiles(make_df(spark, schema, rows)).select("segment")
    )
    assert segment_sizes == {(0,): 500, (1,): 1, (2,): 1, (3,): 1, (4,): 1}


def test_records_link_only_when_chance_match_is_unlikely(spark):
    # The names are made up for the test. Background nodes make "John" and "Smith" frequent tokens.
    background_nodes = [(n, "a", "officer", f"John Family{n}") for n in range(100, 200)]
    background_nodes += [
        (n, "a", "officer", f"Given{n} Smith") for n in range(200, 300)
    ]
    background_nodes += [
        (n, "a", "officer", f"Given{n} Family{n}") for n in range(300, 3000)
    ]
    nodes = [
        (1, "a", "officer", "Zoë Quillfeather"),
        (2, "b", "officer", "QUILLFEATHER, ZOE"),
        (3, "b", "entity", "Zoe Quillfeather"),
        (4, "a", "officer", "John Smith"),
        (5, "b", "officer", "John Smith"),
        (6, "c", "officer", "John Smith"),
        (7, "c", "officer", "John Smitt"),
        (8, "c", "officer", None),
        (9, "a", "entity", "Harbour Fund 1"),
        (10, "b", "entity", "Harbour Fund 2"),
        *[(n, "ab"[n % 2], "officer", "The Bearer") for n in range(20, 40)],
    ]
    addresses = [
        (1, "4 Mill Lane, York", 1),
        (2, "YORK MILL LANE 4", 1),
        (3, "1 Dock Road", 1),
    ]
    address_edges = [(4, 1), (5, 2), (7, 2), (9, 3), (10, 3), (20, 3), (21, 3)]
    graph = make_graph(
        spark, nodes + background_nodes, [(7, 8, "same")], addresses, address_edges
    )

    linked_df = link_parties(graph)

    assert linked_df.count() == len(nodes + background_nodes)
    merged_df = linked_df.where("party_records > 1").select(
        "node_id", "party_id", "party_sources"
    )
    expected = [(1, 1, 2), (2, 1, 2), (4, 4, 3), (5, 4, 3), (7, 4, 3), (8, 4, 3)]
    assert sorted(collect_rows(merged_df)) == expected


@pytest.mark.parametrize("others", [3_000, 9_000])
def test_rare_name_duplicates_link_regardless_of_population_size(spark, others):
    # The names are made up for the test.
    nodes = [(n, "ab"[n % 2], "officer", "Zoe Quillfeather") for n in range(10)]
    nodes += [
        (n, "ab"[n % 2], "officer", "The Bearer") for n in range(10, 10 + others // 100)
    ]
    nodes += [
        (n, "a", "officer", f"Given{n} Family{n}") for n in range(1000, 1000 + others)
    ]
    addresses = [(1, "4 Mill Lane, York", 1), (2, "1 Dock Road, Hull", 1)]
    address_edges = [(n, 1) for n in range(10)] + [(10, 2), (11, 2)]
    linked_df = link_parties(make_graph(spark, nodes, [], addresses, address_edges))
    merged_df = linked_df.where("party_records > 1").select("node_id", "party_id")
    assert sorted(collect_rows(merged_df)) == [(n, 0) for n in range(10)]


@pytest.mark.parametrize("copies", [50, 3_100])
def test_party_is_not_split_regardless_of_record_count(spark, copies):
    # The names, their misspellings and the addresses are made up for the test.
    full_name_ids = range(10_000, 10_000 + copies)
    mononym_ids = range(20_000, 20_000 + copies)
    nodes = [
        (n, "ab"[n % 2], "officer", "Zoe Quillfeather") for n in [1, *full_name_ids]
    ]
    nodes += [(n, "ab"[n % 2], "officer", "Thistlewhistle") for n in mononym_ids]
    nodes += [
        (2, "c", "officer", "Zoe Quillfeathar"),
        (3, "c", "officer", "Thistlewhistla"),
    ]
    nodes += [(4, "a", "entity", "Harbour Fund")]
    nodes += [(n, "a", "officer", "Ivo Marrowgate") for n in range(100, 200)]
    nodes += [(n, "a", "officer", "The Bearer") for n in range(200, 300)]
    nodes += [(n, "a", "officer", f"Given{n} Family{n}") for n in range(1_000, 3_800)]
    addresses = [(1, "4 Mill Lane, York", 1), (2, "1 Dock Road, Hull", 1)]
    address_edges = [(n, 1) for n in [2, *full_name_ids]] + [
        (n, 2) for n in [3, *mononym_ids]
    ]
    edges = [(n, 4, "officer") for n in range(100, 200)]

    linked_df = link_parties(make_graph(spark, nodes, edges, addresses, address_edges))

    parties = [[1, 2, *full_name_ids], [3, *mononym_ids], range(100, 200)]
    merged_df = linked_df.where("party_records > 1").select("node_id", "party_id")
    assert dict(collect_rows(merged_df)) == {
        n: party[0] for party in parties for n in party
    }


def test_linkage_precision_and_recall_with_name_collisions(spark):
    # The people are made up. Their names follow Zipf's law, and one in fifty has a placeholder.
    rng = random.Random(8)
    nodes = []
    address_edges = []
    person_by_node = {}
    given, family = (
        rng.choices(range(n), [1 / (k + 5) for k in range(n)], k=4_000)
        for n in (200, 2_000)
    )
    for person in range(4_000):
        name = (
            f"Given{given[person]} Family{family[person]}x"
            if person % 50
            else "The Bearer"
        )
        address_id = rng.randrange(1_500) if person % 10 else 0
        for source in "abc"[: rng.choice([1, 1, 2, 3])]:
            node = len(nodes)
            nodes.append((node, source, "officer", rng.choice([name, name.upper()])))
            address_edges.append((node, address_id))
            person_by_node[node] = person
    addresses = [(n, f"{n} Mill Lane York", 1) for n in range(1_500)]

    linked_df = link_parties(make_graph(spark, nodes, [], addresses, address_edges))

    def count_pairs(labels):
        return sum(size * (size - 1) for size in Counter(labels).values())

    party_by_node = dict(collect_rows(linked_df.select("node_id", "party_id")))
    true_positives = count_pairs(
        (person_by_node[node], party) for node, party in party_by_node.items()
    )
    assert true_positives > 0.98 * count_pairs(
        party_by_node.values()
    ) and true_positives > 0.85 * count_pairs(person_by_node.values())


def test_shelf_companies_and_ownership_cycles_outscore_ordinary_companies(spark):
    ordinary_ids = range(1, 61)
    shelf_ids = range(61, 71)
    cycle_ids = (71, 72)
    nodes = [(n, "openownership", "entity", None) for n in range(1, 73)]
    nodes += [(n, "openownership", "officer", None) for n in range(100, 161)]
    edges = [(n, 100 + n, "own/control") for n in ordinary_ids]
    edges += [(n, 100, "own/control") for n in shelf_ids]
    address_edges = (
        [(n, n) for n in ordinary_ids]
        + [(n, 61) for n in shelf_ids]
        + [(100, 61), (101, 1)]
    )
    addresses = [(n, None, 1) for n in range(1, 62)]
    incorporation_edges = [(n, 1) for n in ordinary_ids] + [(n, 3) for n in shelf_ids]
    graph = make_graph(
        spark, nodes, edges, addresses, address_edges, incorporation_edges
    )
    schema = "company_id decimal(20,0), holder_id decimal(20,0), share_pct double"
    holdings_df = make_df(
        spark, schema, [*(edge[:2] for edge in edges), cycle_ids, cycle_ids[::-1]]
    )

    scored = {
        row.node_id: row
        for row in score_signals(collect_signals(graph, holdings_df)).collect()
    }

    assert len(scored) == 72
    assert {(scored[n].score, scored[n].main_signal) for n in ordinary_ids} == {
        (0.0, None)
    }
    assert {scored[n].main_signal for n in cycle_ids} == {"ownerless"}
    assert (scored[61].officer_other_seats, scored[61].address_other_tenants) == (9, 9)
    assert [scored[n].score for n in shelf_ids] == pytest.approx(
        [4 * np.log(72 / 10)] * 10, abs=1e-5
    )


def test_parties_in_separate_components_are_matched_by_structural_role(spark):
    portfolio_sizes = {1: 40, 2: 42, 3: 6, 4: 7, **dict.fromkeys(range(10, 30), 1)}
    nodes = [(99, "a", "officer", "without edges")]
    edges = []
    for officer, size in portfolio_sizes.items():
        companies = range(1000 * officer, 1000 * officer + size)
        nodes += [
            (officer, "a", "officer", None),
            *[(n, "a", "entity", None) for n in companies],
        ]
        edges += [(officer, company, "officer") for company in companies]

    neighbours_by_party = defaultdict(list)
    result = collect_rows(find_similar_parties(make_graph(spark, nodes, edges), top=3))
    for party, neighbour, _, _ in sorted(result, key=lambda row: row[3]):
        neighbours_by_party[party].append(neighbour)

    assert len(neighbours_by_party) == len(nodes) - 1 and {
        len(neighbours) for neighbours in neighbours_by_party.values()
    } == {3}
    assert [neighbours_by_party[officer][0] for officer in (1, 2, 3, 4)] == [2, 1, 4, 3]
    assert (neighbours_by_party[10], neighbours_by_party[29]) == (
        [11, 12, 13],
        [10, 11, 12],
    )
