"""Test that each deterministic job matches its reference SQL query."""

import pytest
from ownergraph.sql import load_sql
from tests.support import assert_same_table, run_sql, sample_dir, without_address_ids


@pytest.mark.parametrize("tables", ["messy"])
@pytest.mark.parametrize(
    "job",
    [
        "blocking_aliases",
        "control_changes",
        "over_long_edges",
        "ownership_chain_evidence",
    ],
)
def test_job_matches_sql_on_messy_tables(job, result, input_dirs):
    assert_same_table(result, run_sql(input_dirs["messy"], load_sql(job)))


@pytest.mark.parametrize("job", ["build_addresses", "build_addresses_corrected"])
def test_address_table_matches_sql_with_contiguous_ids_from_one(job, result):
    sql = load_sql("address_table_content", corrected=job.endswith("corrected"))
    assert_same_table(result.drop_columns("address_id"), run_sql(sample_dir(), sql))
    assert sorted(result["address_id"].to_pylist()) == list(
        range(1, result.num_rows + 1)
    )


@pytest.mark.parametrize("job", ["build_relations", "build_relations_corrected"])
def test_edge_table_matches_sql_with_contiguous_ids_from_one(job, result):
    sql = load_sql("edge_table_content", corrected=job.endswith("corrected"))
    content = without_address_ids(result.drop_columns("rel_id"))
    assert_same_table(content, run_sql(sample_dir(), sql))
    assert sorted(result["rel_id"].to_pylist()) == list(range(1, result.num_rows + 1))


@pytest.mark.parametrize("job", ["address_place_edges"])
def test_each_address_has_one_edge_per_place(result):
    expected = run_sql(sample_dir(), load_sql("place_edge_content"))
    assert_same_table(result.drop_columns("rel_source_id"), expected)
    edges = {(row["rel_source_id"], row["rel_type"]) for row in result.to_pylist()}
    assert len(edges) == result.num_rows
    assert all((address, "country") in edges for address, _ in edges)
