"""Entity resolution: assign one id to all records of a real-world party, across all sources.

Two records of the same type are linked when they are unlikely to match by chance. The probability
of a name is the product of its word frequencies, or the frequency of the name among all other
records if that is higher. The probability of a clue (supporting evidence: a city, an address or a
neighbour's name) is the fraction of parties that have it. A rare name is therefore enough to link,
a common name needs a rare clue, and a very frequent placeholder is no evidence. No name is
blocklisted. Links declared in the leaks are accepted as is, and names within edit distance 1 are
linked if they share an address. Each connected component of the links is a party.

A party's own duplicates are discounted from these frequencies. Records with the same name and clue
count once if no other name has that clue, and otherwise at most as many times as the clue has
distinct names, since only a widely shared clue can cover many parties with the same name. For
name-only matching, records already linked by a clue count once. Many records that share only a name
or a frequent clue are indistinguishable from a placeholder.

Matching records are linked to the minimum node id of their group rather than pairwise, so the cost
is linear in the group size. Names and addresses are encoded as numeric ids once, so the many
evidence rows carry ids instead of strings.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.analytics.views import (
    get_party_edges,
    get_party_addresses,
    materialize_node_edges,
)
from ownergraph.functions.text import folded_words
from ownergraph.graph.components import connected_components
from ownergraph.graph.traversal import add_reverse_edges
from ownergraph.linkage.addresses import MIN_ADDRESS_WORDS
from ownergraph.linkage.names import MIN_SCREENED_NAME_LENGTH
from ownergraph.operators.edit_distance import edit_distance_join
from ownergraph.operators.joins import skew_join, union_all
from ownergraph.operators.partitions import repartition_small_input
from ownergraph.operators.tokens import with_word_key
from ownergraph.plans.warehouse import Graph
from ownergraph.session import run_concurrently
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize, save

NAME_KEY = ["name", "node_type"]
MATCH_KEY = ["name", "clue", "reason", "node_type"]


def link_parties(graph: Graph, chance_matches: float = 0.01) -> DataFrame:
    """Return each node with its ``party_id``, link reasons, and party record and source counts.

    A match becomes a link if the expected number of random matches per record is at most
    ``chance_matches``. ``party_id`` is the party's minimum node id.
    """
    (names, name_weights), node_edge_graph, addresses = run_concurrently(
        graph.nodes.sparkSession,
        lambda: _compute_name_weights(graph.nodes),
        lambda: materialize_node_edges(graph),
        lambda: _assign_street_ids(graph.addresses),
    )
    party_edges = get_party_edges(node_edge_graph)
    party_addresses = get_party_addresses(
        replace(node_edge_graph, addresses=addresses)
    ).withColumnRenamed("party", "node_id")
    evidence = materialize(_collect_match_evidence(names, party_edges, party_addresses))
    groups = materialize(_compute_group_stats(evidence, name_weights))
    is_name_only = F.col("reason") == "rare name"
    significant_groups = materialize(
        _filter_significant_groups(groups.filter(~is_name_only), chance_matches)
    )
    exact_links = materialize(
        _build_exact_match_links(evidence.filter(~is_name_only), significant_groups)
    )
    rare_name_groups = _filter_significant_groups(
        _discount_linked_duplicates(groups.filter(is_name_only), exact_links),
        chance_matches,
    )
    links = materialize(
        union_all(
            [
                exact_links.drop(*NAME_KEY),
                _build_exact_match_links(
                    evidence.filter(is_name_only), rare_name_groups
                ).drop(*NAME_KEY),
                _build_typo_links(significant_groups),
                _link_to_min_id(
                    graph.nodes, ["source_node_id", "source", "node_type"]
                ).select("src", "dst", F.lit("source id").alias("reason")),
                party_edges.filter(F.col("rel_type") == "same").select(
                    "src", "dst", F.lit("declared").alias("reason")
                ),
            ]
        ).filter(F.col("src") != F.col("dst"))
    )

    components = connected_components(links).withColumnRenamed("id", "node_id")
    reasons = (
        add_reverse_edges(links)
        .groupBy(F.col("src").alias("node_id"))
        .agg(
            F.array_join(F.sort_array(F.collect_set("reason")), ", ").alias("linked_by")
        )
    )
    records = materialize(
        graph.nodes.join(components, "node_id", "left")
        .join(reasons, "node_id", "left")
        .select(
            *("node_id", "source", "node_type", "node_name", "linked_by"),
            F.coalesce("component", "node_id").alias("party_id"),
        )
    )
    party_stats = records.groupBy("party_id").agg(
        F.count("*").alias("party_records"),
        F.count_distinct("source").alias("party_sources"),
    )
    return skew_join(records, party_stats, "party_id").select(
        *records.columns, *party_stats.columns[1:]
    )


def _compute_name_weights(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``name`` id and ``shared`` flag, and a table of name weights.

    The weights hold the normalised name (``spelling``), its record count (``bearers``), its
    ``word_counts``, and the total record count (``population``).
    """
    typed_nodes = repartition_small_input(nodes).dropna(subset="node_type")
    keyed_nodes = with_word_key(
        typed_nodes, "spelling", folded_words(F.col("node_name")), fewest=1
    )
    records = save(keyed_nodes.select("node_id", "node_type", "spelling"))
    spelling_key = ["spelling", "node_type"]
    name_counts = materialize(
        records.rows.groupBy(spelling_key)
        .agg(F.count("*").alias("bearers"))
        .groupBy("spelling")
        .agg(F.collect_list(F.struct("node_type", "bearers")).alias("types"))
        .withColumn("name", F.monotonically_increasing_id())
        .select("spelling", "name", F.inline("types"))
    )
    is_shared = (F.col("bearers") > 1).alias("shared")
    names = skew_join(records.rows, name_counts, spelling_key).select(
        "node_id", *NAME_KEY, is_shared
    )

    words = name_counts.withColumn("word", F.explode(F.split("spelling", " ")))
    word_totals = words.groupBy("word").agg(F.sum("bearers").alias("total"))
    name_weights = (
        skew_join(words, word_totals, "word")
        .groupBy(NAME_KEY)
        .agg(F.sort_array(F.collect_list("total")).alias("word_counts"))
        .join(name_counts, NAME_KEY)
        .withColumn("population", F.lit(max(records.count, 1)))
    )
    return materialize(names), materialize(name_weights)


def _assign_street_ids(addresses: DataFrame) -> DataFrame:
    """Return each address's ``city_id`` and a ``street`` id shared by those with the same words."""
    keyed_addresses = with_word_key(
        addresses, "key", folded_words(F.col("address")), MIN_ADDRESS_WORDS
    )
    keyed_addresses = materialize(keyed_addresses.select("address_id", "key"))
    min_id_links = _link_to_min_id(
        keyed_addresses.toDF("node_id", "key"), ["key"]
    ).select("src", "dst")
    candidate_ids = keyed_addresses.select(
        "address_id", F.col("address_id").alias("street")
    ).union(min_id_links)
    street_ids = candidate_ids.groupBy("address_id").agg(
        F.min("street").alias("street")
    )
    return addresses.select("address_id", "city_id").join(
        street_ids, "address_id", "left"
    )


def _collect_match_evidence(
    names: DataFrame, party_edges: DataFrame, party_addresses: DataFrame
) -> DataFrame:
    """Return ``names`` with their distinct ``clue`` values per ``reason`` (0 for name-only)."""
    named_edges = party_edges
    for endpoint in ("src", "dst"):
        endpoint_names = names.select(
            F.col("node_id").alias(endpoint), F.struct("*").alias("named")
        )
        named_edges = (
            named_edges.join(endpoint_names, endpoint)
            .drop(endpoint)
            .withColumnRenamed("named", endpoint)
        )
    location_evidence = F.stack(
        F.lit(2), F.lit("name and city"), "city_id", F.lit("name and address"), "street"
    )
    evidence_dfs = [
        names.select("*", F.lit("rare name"), F.lit(0)),
        party_addresses.join(names, "node_id").select(
            *names.columns, location_evidence
        ),
        add_reverse_edges(named_edges).select(
            "src.*", F.lit("name and neighbour"), "dst.name"
        ),
    ]
    columns = [*names.columns, "reason", "clue"]
    return (
        union_all(df.toDF(*columns) for df in evidence_dfs)
        .dropna(subset="clue")
        .distinct()
    )


def _compute_group_stats(evidence: DataFrame, name_weights: DataFrame) -> DataFrame:
    """Group records by name and clue, computing each ``size`` and minimum node id (``dst``).

    ``counted`` is the number of parties a group counts as, and ``holders`` is its sum per clue.
    """
    evidence_key = ["clue", "reason"]
    shared_name_groups = materialize(
        evidence.filter("shared")
        .groupBy(MATCH_KEY)
        .agg(F.min("node_id").alias("dst"), F.count("*").alias("size"))
    )
    # A record with a unique name is its own group and needs no aggregation.
    unique_name_groups = evidence.filter("not shared").select(
        *MATCH_KEY, "node_id", F.lit(1)
    )
    groups = shared_name_groups.unionByName(
        unique_name_groups.toDF(*shared_name_groups.columns)
    )
    effective_size = F.least("size", "names")
    size_counts = groups.groupBy(*evidence_key, "size").count()
    name_counts = size_counts.groupBy(evidence_key).agg(F.sum("count").alias("names"))
    # A match involves two records, so even a clue unique to one group counts as two parties.
    party_count = F.greatest(F.sum(effective_size * F.col("count")), F.lit(2)).alias(
        "holders"
    )
    evidence_stats = (
        skew_join(size_counts, name_counts, evidence_key)
        .groupBy(*evidence_key, "names")
        .agg(party_count)
    )
    has_multiple_records = F.col("size") > 1
    is_address_group = F.col("reason") == "name and address"
    candidates = skew_join(
        groups.filter(has_multiple_records | is_address_group),
        evidence_stats,
        evidence_key,
    )
    # A singleton group can only match as a misspelling of another name at the same address.
    candidates = candidates.filter(has_multiple_records | (F.col("names") > 1))
    return skew_join(candidates, name_weights, NAME_KEY).withColumn(
        "counted", effective_size
    )


def _discount_linked_duplicates(
    name_groups: DataFrame, exact_links: DataFrame
) -> DataFrame:
    """Exclude from ``counted`` the records already linked to a lower id with the same name."""
    duplicate_counts = exact_links.groupBy(NAME_KEY).agg(
        F.count_distinct("src").alias("copies")
    )
    effective_size = F.col("size") - F.zeroifnull("copies")
    return name_groups.join(duplicate_counts, NAME_KEY, "left").withColumn(
        "counted", effective_size
    )


def _filter_significant_groups(groups: DataFrame, chance_matches: float) -> DataFrame:
    """Keep the groups whose expected number of random matches is at most ``chance_matches``."""
    duplicate_count = F.col("size") - F.col("counted")
    population = F.col("population")
    word_probability = F.aggregate(
        "word_counts",
        F.lit(1.0),
        lambda acc, count: acc * (count - duplicate_count) / population,
    )
    background_frequency = (F.col("bearers") - F.col("size")) / population
    significant_groups = groups.filter(
        F.greatest(word_probability, background_frequency) * F.col("holders")
        <= chance_matches
    )
    return significant_groups.select(*MATCH_KEY, "spelling", "size", "dst")


def _build_exact_match_links(
    evidence: DataFrame, significant_groups: DataFrame
) -> DataFrame:
    members = skew_join(
        evidence.filter("shared"), significant_groups.filter("size > 1"), MATCH_KEY
    )
    duplicates = members.filter("node_id != dst")
    return duplicates.select(F.col("node_id").alias("src"), "dst", "reason", *NAME_KEY)


def _build_typo_links(significant_groups: DataFrame) -> DataFrame:
    # Digits must match exactly: "Fund 1" and "Fund 2" are sister companies, not a typo.
    digits = F.regexp_replace("spelling", "[^0-9]+", "")
    spellings = (
        significant_groups.filter(F.col("reason") == "name and address")
        .filter(F.length("spelling") >= MIN_SCREENED_NAME_LENGTH)
        .select(F.xxhash64("node_type", "clue", digits), "spelling", "dst")
        .toDF("block", "name", "src")
    )
    multi_name_blocks = spellings.groupBy("block").count().filter(F.col("count") > 1)
    spellings = repartition_small_input(
        materialize(skew_join(spellings, multi_name_blocks, "block", "left_semi"))
    )
    other_spellings = spellings.toDF("block", "other", "dst")
    fuzzy_matches = edit_distance_join(
        spellings, "name", other_spellings, "other", max_distance=1, on=["block"]
    )
    typo_pairs = fuzzy_matches.filter(F.col("src") < F.col("dst"))
    return typo_pairs.select(
        "src", "dst", F.lit("misspelt name and address").alias("reason")
    )


def _link_to_min_id(df: DataFrame, keys: list[str]) -> DataFrame:
    """Link each ``node_id`` (``src``) to the minimum per ``keys`` (``dst``), without self-links."""
    groups = df.groupBy(keys).agg(
        F.min("node_id").alias("dst"), F.count("*").alias("_size")
    )
    links = skew_join(
        df.withColumnRenamed("node_id", "src"), groups.filter("_size > 1"), keys
    )
    return links.filter(F.col("src") != F.col("dst"))


def link_records_across_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign one id to the records of each party, matching on names, locations and neighbours."""
    return link_parties(Graph.derive(Inputs(spark, input_dir)))
