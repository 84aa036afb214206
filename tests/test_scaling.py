"""Tests that bound the storage, shuffle and memory costs of steps that scale with input size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ownergraph.graph import traversal
from ownergraph.linkage.parties import link_parties
from ownergraph.models.shell_scores import SIGNALS, score_signals
from ownergraph.operators import joins, minhash, neighbours, numbering
from ownergraph.operators.differences import reconcile
from ownergraph.plans import warehouse
from ownergraph.plans.edges import build_leak_jurisdiction_edges
from ownergraph.plans.warehouse import Graph
from ownergraph.quality.relations import relations_rebuild_diff
from ownergraph.rules import COMPATIBLE
from ownergraph.sources import files, scratch
from tests import brute_force
from tests.datasets import WORKED_EXAMPLE
from tests.support import (
    row_multiset,
    final_plan,
    make_df,
    plan_metric,
    collect_rows,
    make_graph,
    write_inputs,
)


@pytest.fixture
def written(monkeypatch):
    """Record the column types and row count of each scratch table written during the test."""
    tables = []
    original_write = scratch.write_observed

    def spy_write(df, *args, **metrics):
        observed = original_write(df, *args, **metrics)
        tables.append((dict(df.dtypes), observed["count"]))
        return observed

    monkeypatch.setattr(scratch, "write_observed", spy_write)
    return tables


def test_party_linkage_encodes_names_and_addresses_as_integer_keys(spark, written):
    # The names and address are synthetic.
    nodes = [
        (1, "a", "officer", "Zoe Quillfeather"),
        (2, "b", "officer", "Zoe Quillfeathar"),
    ]
    nodes += [(n, "a", "officer", f"Given{n} Family{n}") for n in range(100, 400)]
    addresses = [(1, "4 Mill Lane, York", 1), (2, "YORK MILL LANE 4", 1)]
    graph = make_graph(spark, nodes, [(1, 100, "officer")], addresses, [(1, 1), (2, 2)])

    merged = (
        link_parties(graph).filter("party_records > 1").select("node_id", "party_id")
    )

    assert dict(collect_rows(merged)) == {1: 1, 2: 1}
    key_types = {
        (dtypes["name"], dtypes["clue"]) for dtypes, _ in written if "clue" in dtypes
    }
    assert key_types == {("bigint", "bigint")}


def test_reconcile_does_not_materialize_unchanged_rows(spark, written):
    existing_df = spark.range(5_000).withColumn("value", F.col("id").cast("int"))
    result = reconcile(
        existing_df, spark.range(3, 5_002).toDF("value"), "id", next_id=5_000
    )
    expected = {("kept",): 4_997, ("deleted",): 3, ("inserted",): 2}
    assert row_multiset(result.rows.select("change")) == expected
    assert sum(row_count for _, row_count in written) < 500


def test_nearest_neighbour_search_prunes_comparisons_within_cell(monkeypatch):
    comparison_counts = []
    original_shortlist = neighbours._shortlist

    def spy_shortlist(points, radii, vectors, k):
        comparison_counts.append(len(points) * len(vectors))
        return original_shortlist(points, radii, vectors, k)

    monkeypatch.setattr(neighbours, "_shortlist", spy_shortlist)
    vectors = np.random.default_rng(1).normal(size=(10_000, 3))
    ids = np.arange(10_000)
    probes = pa.table(
        {"id": ids, "vector": list(vectors), "radius": np.full(len(ids), np.inf)}
    )
    cell = pa.table({"neighbour": ids, "its_vector": list(vectors)})

    actual = (
        neighbours._find_nearest_in_cell(probes, cell, 3)["neighbour"]
        .to_numpy()
        .reshape(-1, 3)
    )

    for point in ids[::50]:
        expected = np.linalg.norm(vectors - vectors[point], axis=1).argsort()[1:4]
        assert list(actual[point]) == list(expected)
    assert sum(comparison_counts) < len(ids) ** 2 / 10


@pytest.mark.parametrize("rows_per_tile", [3, 500])
def test_minhash_finds_all_pairs_without_materializing_buckets(
    spark, monkeypatch, written, rows_per_tile
):
    monkeypatch.setattr(minhash, "ROWS_PER_TILE", rows_per_tile)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    # Synthetic texts: near-duplicate clusters of increasing size.
    rng = np.random.default_rng(2)
    prefixes = ["".join(rng.choice(list("abcdefgh \n𠀀é"), 40)) for _ in range(12)]
    texts = [
        f"{prefix}{suffix}"
        for size, prefix in enumerate(prefixes, 1)
        for suffix in range(size)
    ]
    rows = [(n, "x", text) for n, text in enumerate(texts)]

    result_df = minhash.find_similar_pairs(
        make_df(session, "id bigint, block string, text string", rows), 0.8
    )

    pairs = [(a, b) for b in range(len(texts)) for a in range(b)]
    scored = [
        (a, b, brute_force.trigram_similarity(texts[a], texts[b])) for a, b in pairs
    ]
    assert (
        sorted(collect_rows(result_df))
        == sorted(row for row in scored if row[2] >= 0.8)
        != []
    )
    assert not any(
        "array" in dtype for dtypes, _ in written for dtype in dtypes.values()
    )


def test_wide_rows_use_more_partitions_without_changing_row_ids(spark, monkeypatch):
    df = spark.range(4_000).select(F.lpad("id", 1_000, "x").alias("text"))
    baseline = row_multiset(numbering.assign_row_ids(df, "id")[0])
    monkeypatch.setattr(numbering, "BYTES_PER_RANGE", 100_000)

    numbered, _ = numbering.assign_row_ids(df, "id")

    assert row_multiset(numbered) == baseline
    assert max(row_multiset(numbered.select(F.spark_partition_id())).values()) < 150


def test_bfs_prunes_edges_of_finished_paths_at_checkpoint(spark, monkeypatch):
    edges_per_hop, original_hop = [], traversal.hop

    def spy_hop(frontier, edges, *args):
        edges_per_hop.append(edges)
        return original_hop(frontier, edges, *args)

    monkeypatch.setattr(traversal, "hop", spy_hop)
    edges = [
        *[(n, n + 1) for n in range(9)],
        (9, 7),
        *[(0, n) for n in range(100, 2_000)],
    ]
    seeds = spark.range(1)
    edges_df = make_df(spark, "src bigint, dst bigint", edges)

    actual = sorted(
        collect_rows(
            traversal.breadth_first_search(seeds, edges_df).select("id", "hops")
        )
    )

    assert actual == [
        *[(n, n) for n in range(10)],
        *[(n, 1) for n in range(100, 2_000)],
    ]
    assert edges_per_hop[traversal.HOPS_PER_CHECKPOINT].count() < 20


def test_scoring_does_not_shuffle_companies(spark):
    signals = {name: F.lit(0).cast("long") for name in SIGNALS} | {
        "holding_layers": F.col("id")
    }
    companies = spark.range(2).withColumns({"source": F.lit("a"), **signals})
    scored = score_signals(companies.withColumnRenamed("id", "node_id"))
    actual = sorted(collect_rows(scored.select("node_id", "score", "main_signal")))
    assert actual == [(0, 0.0, None), (1, 0.693147, "holding_layers")]
    assert "hashpartitioning" not in final_plan(scored)


def test_rebuild_diff_does_not_materialize_address_text_columns(
    spark, tmp_path, monkeypatch
):
    text_columns, original_link = [], Graph.link

    def spy_link(inputs, addresses, gazetteer):
        text_columns.append({"address", "city"}.intersection(addresses.columns))
        return original_link(inputs, addresses, gazetteer)

    monkeypatch.setattr(Graph, "link", spy_link)
    assert collect_rows(
        relations_rebuild_diff(spark, write_inputs(tmp_path, **WORKED_EXAMPLE))
    )
    assert text_columns == [set(), set()]


def test_rows_staged_for_numbering_are_stored_compactly(spark):
    staged = numbering.stage_for_numbering(spark.range(200_000))
    assert staged.rows.columns == ["id"]
    assert files.total_size(spark, staged.rows.inputFiles()) < 3 * staged.count


def test_highly_compressible_staged_rows_are_read_in_multiple_partitions(spark):
    session = spark.newSession()
    # Pack files into full splits, as Spark does when a table is large enough to use every core.
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    df = session.range(0, 5_000_000, numPartitions=1).select(
        (F.col("id") % 7).alias("value")
    )

    staged = numbering.stage_for_numbering(df)

    partition_sizes = [
        count
        for _, count in collect_rows(
            staged.rows.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == staged.count == 5_000_000
    assert max(partition_sizes) <= numbering.ROWS_PER_RANGE


def jurisdiction_edges(session, num_entities):
    """Build edges for synthetic entities whose code matches one country and description two."""
    node_types = [("entity", "other")[n % 2] for n in range(num_entities)]
    nodes = [(n, "a", n, node_type, None) for n, node_type in enumerate(node_types)]
    jurisdictions = [
        (n, node_type, "a", "AAA", "Aland and Borea")
        for n, node_type in enumerate(node_types)
    ]
    countries = [(1, "AA", "AAA", "Aland"), (2, "BB", "BBB", "Borea")]
    return build_leak_jurisdiction_edges(
        scratch.materialize(make_df(session, "entity_jurisdictions", jurisdictions)),
        scratch.materialize(make_df(session, "nodes", nodes)),
        make_df(session, "countries", countries),
        COMPATIBLE,
    ).select("rel_source_id", "rel_target_id")


def test_country_matches_are_broadcast(spark):
    edges = jurisdiction_edges(spark, 5_000)
    assert sorted(collect_rows(edges)) == [
        (n, country) for n in range(5_000) for country in (1, 2)
    ]
    # The nodes table is small enough to be broadcast along with the three (text, country) pairs.
    assert plan_metric(edges, "BroadcastExchange", "numOutputRows") == 5_000 + 3


def test_country_matches_over_size_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = jurisdiction_edges(session, 10)
    assert sorted(collect_rows(edges)) == [
        (n, country) for n in range(10) for country in (1, 2)
    ]
    assert "Broadcast" not in final_plan(edges)


def test_resumed_build_does_not_broadcast_jurisdiction_rows(
    spark, tmp_path, monkeypatch
):
    broadcast_row_counts = []
    original_stage = warehouse.stage_for_numbering

    def spy_stage(edges):
        broadcast_row_counts.append(
            plan_metric(edges, "BroadcastExchange", "numOutputRows")
        )
        return original_stage(edges)

    monkeypatch.setattr(warehouse, "stage_for_numbering", spy_stage)
    overrides = {"entity_jurisdictions": WORKED_EXAMPLE["entity_jurisdictions"] * 1_000}

    audit = warehouse.rebuild_warehouse(
        spark, write_inputs(tmp_path, **WORKED_EXAMPLE | overrides)
    )

    assert {row.table_name for row in audit.collect()} == {"addresses", "relations"}
    assert len(broadcast_row_counts) == 1 and broadcast_row_counts[0] < 3_000
