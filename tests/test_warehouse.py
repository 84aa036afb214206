"""Tests for warehouse builds: a hand-computed example, messy inputs and interrupted runs."""

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ownergraph.cli import main
from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.plans import edges
from ownergraph.plans.addresses import resolve_register_addresses
from ownergraph.plans.edge_slices import replace_slice, overwrite_edges
from ownergraph.plans.warehouse import IntegrityError, Warehouse
from ownergraph.rules import COMPATIBLE, CORRECTED
from ownergraph.session import run_concurrently
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.schemas import ADDRESSES, RELATIONS
from ownergraph.sources.tables import Table
from ownergraph.sql import load_sql
from tests.datasets import BIG_ID, WORKED_EXAMPLE, make_messy_tables
from tests.support import (
    assert_same_table,
    row_multiset,
    collect_rows,
    run_sql,
    without_address_ids,
    write_inputs,
)

RESOLVED_ADDRESS_COLUMNS = [
    "source",
    "source_address_id",
    "address",
    "city_id",
    "country_code",
]
RESOLVED_UNDER_BOTH_RULES = [
    ("leak_a", 101, "1 Eboracum Road, London", 10, "GB"),
    ("leak_a", 102, "2 King St, London", 20, "CA"),
    ("leak_a", 103, "3 King St, London", 10, "GB"),
    ("leak_a", 105, "Ghost Lane London", None, "GB"),
    ("leak_a", 106, "LONDON", None, "GB"),
    ("leak_a", 107, None, None, None),
    ("openownership", BIG_ID, "6 Low St, London", 10, "GB"),
    ("openownership", 202, "7 Broadway New York", 60, "US"),
    ("cyprus", 301, "Λεμεσός, 3030, Main, A", 30, "CY"),
    ("cyprus", 202, "Unknown, Side, B", None, "CY"),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    datasets = {"example": WORKED_EXAMPLE, "messy": make_messy_tables(1)}
    return {
        name: Inputs(spark, write_inputs(tmp_path_factory.mktemp(name), **tables))
        for name, tables in datasets.items()
    }


@pytest.fixture(scope="module")
def built(spark, inputs, tmp_path_factory):
    warehouses = {
        (name, rules): Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
        for name in inputs
        for rules in (COMPATIBLE, CORRECTED)
    }

    def make_build_task(name, rules):
        return lambda: warehouses[name, rules].rebuild(inputs[name], rules)

    run_concurrently(spark, *[make_build_task(*key) for key in warehouses])
    return warehouses


def test_addresses_under_compatible_rules(built):
    addresses = built["example", COMPATIBLE].addresses.read()
    assert addresses.schema == ADDRESSES
    assert row_multiset(addresses.select(RESOLVED_ADDRESS_COLUMNS)) == Counter(
        [
            *RESOLVED_UNDER_BOTH_RULES,
            ("leak_a", 104, "XYork", 11, "GB"),
            ("openownership", 203, "8,New,Street", None, "US"),
            ("openownership", 203, "Unit,9,,Dock", None, "US"),
            ("cyprus", 302, None, 10, "GB"),
        ]
    )


def test_addresses_under_corrected_rules(built):
    assert row_multiset(
        built["example", CORRECTED].addresses.read().select(RESOLVED_ADDRESS_COLUMNS)
    ) == Counter(
        [
            *RESOLVED_UNDER_BOTH_RULES,
            ("leak_a", 104, "XYork", None, None),
            ("openownership", 101, "Nowhere", None, "GB"),
            ("openownership", 203, "8 New Street", None, "US"),
            ("openownership", 203, "Unit 9, Dock", None, "US"),
            ("cyprus", 302, "Greater London, Main", 10, "GB"),
        ]
    )


def test_edge_counts_under_both_rule_sets(built):
    expected = {
        ("leak_a", "officer"): (1, 1),
        ("leak_a", "registered_address"): (1, 1),
        ("leak_a", "same"): (1, 1),
        ("leak_a", "headfice"): (1, 0),
        ("leak_a", "head_office"): (0, 1),
        ("leak_a", "city"): (4, 3),
        ("leak_a", "country"): (6, 5),
        ("leak_a", "jurisdiction"): (3, 3),
        ("openownership", "city"): (0, 2),
        ("openownership", "country"): (0, 5),
        ("openownership", "own/control"): (1, 1),
        ("openownership", "other"): (1, 1),
        ("openownership", "address"): (4, 3),
        ("openownership", "jurisdiction"): (1, 1),
        ("cyprus", "city"): (2, 2),
        ("cyprus", "country"): (3, 3),
        ("cyprus", "owner/control"): (2, 0),
        ("cyprus", "own/control"): (0, 1),
        ("cyprus", "address"): (2, 1),
        ("cyprus", "jurisdiction"): (2, 1),
    }
    for i, rules in enumerate((COMPATIBLE, CORRECTED)):
        relations = built["example", rules].relations.read()
        assert relations.schema == RELATIONS
        expected_counts = {
            key: counts[i] for key, counts in expected.items() if counts[i]
        }
        assert row_multiset(relations.select("source", "rel_type")) == expected_counts


@pytest.mark.parametrize("rules", [COMPATIBLE, CORRECTED], ids=lambda rules: rules.name)
def test_build_from_messy_inputs_matches_reference_sql(built, inputs, rules):
    def run_reference_sql(name):
        return run_sql(
            inputs["messy"].folder, load_sql(name, corrected=rules is CORRECTED)
        )

    warehouse = built["messy", rules]
    addresses = cast_ids_to_string(warehouse.addresses.read().drop("address_id"))
    relations = cast_ids_to_string(warehouse.relations.read().drop("rel_id")).toArrow()
    violations = cast_ids_to_string(warehouse.vertex_key_violations.read())
    assert_same_table(addresses, run_reference_sql("address_table_content"))
    assert_same_table(
        without_address_ids(relations), run_reference_sql("edge_table_content")
    )
    assert_same_table(violations, run_reference_sql("vertex_key_violations"))
    assert_same_table(
        warehouse.load_audit.read(), run_reference_sql("rebuild_warehouse")
    )


def test_edges_reference_stored_address_ids(built):
    warehouse = built["messy", COMPATIBLE]
    address_keys = set(
        collect_rows(
            warehouse.addresses.read().select("address_id", "source_address_id")
        )
    )
    for endpoint in (edges.START, edges.TARGET):
        address_edges = warehouse.relations.read().filter(
            F.col(endpoint.type) == "address"
        )
        assert (
            set()
            < set(collect_rows(address_edges.select(endpoint.id, endpoint.source_id)))
            <= address_keys
        )


def test_edges_with_oversized_values_are_rejected_without_truncation(built):
    rejects = built["messy", COMPATIBLE].rejected_relations.read().collect()
    assert {(row.too_long, row[row.too_long]) for row in rejects} == {
        ("rel_type", "y" * 51),
        ("source", "x" * 61),
    }


def test_strict_rebuild_fails_before_overwriting_any_table(spark, inputs, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.rebuild(inputs["example"], strict=True)

    with pytest.raises(IntegrityError, match="repeated vertex keys"):
        warehouse.rebuild(inputs["messy"], strict=True)

    tables = [Table(spark, folder) for folder in sorted(tmp_path.glob("*/versions/.."))]
    assert [table.version().number for table in tables] == [1] * 5
    assert (warehouse.addresses.read().count(), warehouse.relations.read().count()) == (
        14,
        35,
    )


def test_interrupted_run_resumes_without_rebuilding_addresses(
    spark, built, inputs, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.rebuild(inputs["example"])

    warehouse.rebuild(inputs["messy"], run_id="second", addresses_only=True)
    interim_graph = warehouse.graph(inputs["example"])
    assert (interim_graph.addresses.count(), interim_graph.relations.count()) == (
        14,
        35,
    )
    version_before_resume = warehouse.addresses.version()

    Warehouse(spark, tmp_path).rebuild(inputs["messy"], run_id="second")

    baseline = built["messy", COMPATIBLE]
    assert warehouse.addresses.version() == version_before_resume
    assert row_multiset(warehouse.addresses.read()) == row_multiset(
        baseline.addresses.read()
    )
    assert row_multiset(warehouse.relations.read()) == row_multiset(
        baseline.relations.read()
    )


def test_replace_slice_assigns_new_ids_only_to_replaced_edges(spark, built, tmp_path):
    all_edges = built["messy", CORRECTED].relations.read().drop("rel_id")
    in_slice = edges.PLACE_SLICE.holds()
    table = edges.edge_table(spark, tmp_path)
    overwrite_edges(table, all_edges)

    replace_slice(table, edges.PLACE_SLICE, all_edges.filter(in_slice))
    assert row_multiset(table.read().drop("rel_id")) == row_multiset(all_edges)
    assert (
        table.read().filter(in_slice).agg(F.min("rel_id")).first()[0]
        == all_edges.count() + 1
    )

    replace_slice(table, edges.PLACE_SLICE, all_edges.limit(0))
    assert row_multiset(table.read()) == row_multiset(table.read(1).filter(~in_slice))


@pytest.mark.parametrize(
    "replaced, own_folders",
    [
        (edges.PLACE_SLICE, "_places"),
        (edges.OWNERSHIP_SLICE, "openownership_"),
        (edges.EdgeSlice("leak_a", ("same",)), "leaks_links"),
    ],
)
def test_replace_slice_does_not_read_or_rewrite_other_partitions(
    spark, built, tmp_path, replaced, own_folders
):
    original = built["messy", CORRECTED].relations
    shutil.copytree(original.folder, tmp_path / "relations")
    other_files = [
        f for f in tmp_path.rglob("*.parquet") if own_folders not in f.parent.name
    ]
    contents = [file.read_bytes() for file in other_files]
    # Corrupt these files so that any attempt to read them fails.
    for file in other_files:
        file.write_bytes(b"no Parquet")

    table = Warehouse(spark, tmp_path).relations
    replace_slice(table, replaced, original.read().drop("rel_id").limit(0))

    for file, content in zip(other_files, contents):
        file.write_bytes(content)
    expected = row_multiset(original.read().filter(~replaced.holds()))
    assert other_files and row_multiset(table.read()) == expected != row_multiset(
        original.read()
    )


def test_unmatched_register_addresses_are_dropped_if_default_country_is_missing(
    spark, tmp_path
):
    tables = {**WORKED_EXAMPLE, "countries": WORKED_EXAMPLE["countries"][:1]}
    resolved = resolve_register_addresses(spark, write_inputs(tmp_path, **tables))
    assert collect_rows(resolved.select("source_address_id", "match_pass")) == [
        ("302", 2)
    ]


def test_cli_runs_report_and_export_on_existing_warehouse(
    spark, built, inputs, tmp_path
):
    path_args = ["--input", inputs["example"].folder, "--output", str(tmp_path)]
    path_args += ["--warehouse", built["example", CORRECTED].folder]

    assert main(["report", "relation_type_summary", *path_args]) == 0
    assert main(["export", *path_args]) == 0

    assert Table(spark, tmp_path / "result").read().agg(F.sum("edges")).first()[0] == 36
    assert Table(spark, tmp_path / "edges").read().count() == 35
    vertex_counts = row_multiset(
        Table(spark, tmp_path / "vertices").read().select("kind")
    )
    assert vertex_counts == {
        ("node",): 8,
        ("address",): 15,
        ("city",): 5,
        ("country",): 6,
    }


def test_cli_reports_missing_inputs_and_writes_no_output(spark, tmp_path, capsys):
    assert (
        main(["rebuild", "--input", str(tmp_path), "--output", str(tmp_path / "out")])
        == 1
    )
    assert "register_persons: no table" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
