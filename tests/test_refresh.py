"""Test that a refresh matches a full rebuild, preserves IDs and updates all tables atomically."""

from collections import Counter

import pytest

from ownergraph.operators import differences
from ownergraph.operators.differences import reconcile
from ownergraph.plans.refresh import refresh
from ownergraph.plans.warehouse import Warehouse
from ownergraph.session import run_concurrently
from ownergraph.sources import files
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.tables import Table
from tests.datasets import WORKED_EXAMPLE, make_messy_tables
from tests.support import row_multiset, make_df, collect_rows, write_inputs


def snapshot_tables(warehouse):
    """Return each table's rows keyed by ID, replacing address IDs in edges with address rows."""
    addresses = {row[0]: row[1:] for row in collect_rows(warehouse.addresses.read())}

    def denormalize_edge(edge):
        endpoints = [
            addresses[n] if kind == "address" else n
            for n, kind in zip(edge[1:3], edge[7:])
        ]
        return (tuple(endpoints), edge[4], edge[3], *edge[5:])

    relations = {
        row[0]: denormalize_edge(row)
        for row in collect_rows(warehouse.relations.read())
    }
    return {"addresses": addresses, "relations": relations}


def test_reconcile_keeps_inserts_and_deletes_duplicates_by_count(spark, monkeypatch):
    monkeypatch.setattr(differences, "COPIES_PER_TASK", 2)
    stored_df = make_df(
        spark, "id bigint, value string", enumerate(["a", "a", "a", "b", None, "c"], 1)
    )
    new_df = make_df(spark, "value string", zip(["a", "c", *[None] * 6]))
    result = reconcile(stored_df, new_df, "id", next_id=10)
    assert sorted(collect_rows(result.rows)) == [
        *[
            (1, "a", "kept"),
            (2, "a", "deleted"),
            (3, "a", "deleted"),
            (4, "b", "deleted"),
        ],
        *[
            (5, None, "kept"),
            (6, "c", "kept"),
            *((n, None, "inserted") for n in range(10, 15)),
        ],
    ]
    assert (result.changed, result.next_id) == (8, 15)


def test_publish_together_is_atomic(spark, tmp_path, monkeypatch):
    existing_table = Table(spark, tmp_path / "old")
    new_table = Table(spark, tmp_path / "new")
    existing_table.replace(spark.range(1))
    changes = [(t, t.stage(spark.range(2)), {}) for t in (existing_table, new_table)]
    original_create = files.create_text

    def fail_on_commit(session, path, text):
        if "commits" in path:
            raise InterruptedError("stopped")
        original_create(session, path, text)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "create_text", fail_on_commit)
        Table.publish_together(*changes)
    assert (Table(spark, existing_table.folder).read().count(), new_table.exists()) == (
        1,
        False,
    )

    Table.publish_together(*changes)
    assert [
        Table(spark, table.folder).read().count()
        for table in (existing_table, new_table)
    ] == [2, 2]


def test_refresh_matches_rebuild_and_preserves_ids_of_unchanged_rows(spark, tmp_path):
    tables = make_messy_tables(6)
    sampled_tables = ("ownership_addresses", "leak_relationships", "register_persons")
    initial_inputs = Inputs(
        spark,
        write_inputs(
            tmp_path / "a", **tables | {t: tables[t][::3] for t in sampled_tables}
        ),
    )
    updated_inputs = Inputs(spark, write_inputs(tmp_path / "b", **tables))
    warehouse = Warehouse(spark, tmp_path / "refreshed")
    rebuilt = Warehouse(spark, tmp_path / "rebuilt")
    run_concurrently(
        spark,
        lambda: warehouse.rebuild(initial_inputs),
        lambda: rebuilt.rebuild(updated_inputs),
    )
    before = snapshot_tables(warehouse)

    summary = {
        row[:2]: row[2:] for row in collect_rows(refresh(warehouse, updated_inputs))
    }

    after = snapshot_tables(warehouse)
    rebuilt_snapshot = snapshot_tables(rebuilt)
    expected = {}
    for name, log_table in (
        ("addresses", "address_changes"),
        ("relations", "relation_changes"),
    ):
        old, new = Counter(before[name].values()), Counter(after[name].values())
        assert (
            new == Counter(rebuilt_snapshot[name].values()) and old - new and new - old
        )
        retained_ids = before[name].keys() & after[name].keys()
        assert (
            len(before[name].items() & after[name].items())
            == len(retained_ids)
            == (old & new).total()
        )
        change_log_df = Table(spark, f"{warehouse.folder}/{log_table}").read()
        assert {row[0] for row in collect_rows(change_log_df)} == before[
            name
        ].keys() ^ after[name].keys()
        for source in {row[1] for row in old + new}:
            multisets = old & new, new - old, old - new
            expected[name, source] = tuple(
                sum(counts[r] for r in counts if r[1] == source) for counts in multisets
            )
    assert summary == expected
    assert row_multiset(warehouse.load_audit.read()) == row_multiset(
        rebuilt.load_audit.read()
    )

    assert {row[3:] for row in collect_rows(refresh(warehouse, updated_inputs))} == {
        (0, 0)
    }
    assert (
        warehouse.addresses.version().number
        == warehouse.relations.version().number
        == 2
    )


def test_refresh_updates_data_quality_tables_without_address_or_edge_changes(
    spark, tmp_path
):
    def make_inputs(name, rel_type, extra_nodes=()):
        tables = WORKED_EXAMPLE | {
            "leak_relationships": [(2, 1, rel_type, "leak_a")],
            "nodes": [*WORKED_EXAMPLE["nodes"], *extra_nodes],
        }
        return Inputs(spark, write_inputs(tmp_path / name, **tables))

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.rebuild(make_inputs("first", "a" * 51))

    refresh(warehouse, make_inputs("relabelled", "b" * 51))
    assert collect_rows(warehouse.rejected_relations.read().select("rel_type")) == [
        ("b" * 51,)
    ]

    duplicate_nodes = [(20, "leak_a", 77, "entity"), (21, "leak_a", 77, "entity")]
    refresh(warehouse, make_inputs("repeated", "b" * 51, duplicate_nodes))
    assert collect_rows(warehouse.vertex_key_violations.read()) == [
        ("leak_a", 77, 2, 0)
    ]
