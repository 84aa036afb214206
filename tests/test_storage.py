"""Tests for input loading, versioned tables, scratch storage and CSV ingestion."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ownergraph.sources import files, tables
from ownergraph.sources.inputs import InputError, Inputs
from ownergraph.sources.landing import AddressLanding, write_address_export
from ownergraph.sources.schemas import SOURCE_ID
from ownergraph.sources.scratch import save, scratch_root, scratch_scope
from ownergraph.sources.tables import Batch, KeyedTable, Table
from tests.datasets import BIG_ID
from tests.support import row_multiset, make_df, plan_metric, collect_rows, write_inputs

ROWS = "key string, value int"


def test_input_validation_reports_all_problems_in_one_error(spark, tmp_path):
    pq.write_table(pa.table({"city_id": [1]}), tmp_path / "cities.parquet")
    persons = pa.table({"registration_no": [1.0], "person_id": [1]})
    pq.write_table(persons, tmp_path / "register_persons.parquet")

    with pytest.raises(InputError) as exc_info:
        table_names = ["nodes", "cities", "register_persons"]
        Inputs(spark, tmp_path).check(table_names, require_optional=True)

    assert exc_info.value.problems == [
        f"nodes: no table at {tmp_path}/nodes.parquet",
        "cities.city_name: column is missing",
        "register_persons.registration_no: expected decimal(20,0), found double",
        "register_persons.appointed_at: column is missing",
    ]


def test_narrow_ids_are_widened_and_extra_columns_ignored(spark, tmp_path):
    persons = pa.table({"note": ["x"], "person_id": [2], "registration_no": [1]})
    pq.write_table(persons, tmp_path / "register_persons.parquet")
    df = Inputs(spark, tmp_path)["register_persons"]
    assert [field.dataType for field in df.schema] == [SOURCE_ID, SOURCE_ID]
    assert collect_rows(df) == [(1, 2)]


def test_filters_and_projections_are_pushed_down(spark, tmp_path, capsys):
    nodes = Inputs(spark, write_inputs(tmp_path))["nodes"]
    nodes.filter(F.col("source") == "cyprus").select("node_id").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(source,cyprus)" in plan
        and "struct<node_id:bigint,source:string>" in plan
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(3))
    failing_df = spark.range(0, 80, 1, 8).filter(
        F.assert_true(F.col("id") < 75, "boom").isNull()
    )
    with pytest.raises(Exception, match="boom"):
        table.replace(failing_df)
    with pytest.raises(Exception, match="boom"):
        table.replace_where(F.col("id") == 1, failing_df)
    assert Table(spark, tmp_path).read().count() == 3


def test_replace_keeps_earlier_versions_readable(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    initial_locations = table.locations()
    Table(spark, tmp_path).replace(spark.range(5))
    assert (table.read().count(), table.read(1).count()) == (5, 3)
    assert table.unused_folders() == initial_locations


def test_append_is_idempotent_per_batch_and_enforces_schema(spark, tmp_path):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
    ):
        Table(spark, tmp_path).append(spark.range(1), batch)
    assert Table(spark, tmp_path).read().count() == 3
    with pytest.raises(ValueError, match="columns"):
        Table(spark, tmp_path).append(make_df(spark, ROWS, []))


def test_replace_where_preserves_null_keys_and_unaffected_files(spark, tmp_path):
    table = Table(
        spark,
        tmp_path / "with space",
        part=F.when(F.col("value") < 4, "low").otherwise("high"),
    )
    table.append(
        make_df(spark, ROWS, [("a", 1), (None, 2), ("b", 3), ("c", 4)]).coalesce(1)
    )
    files_before = set(table.read().inputFiles())

    table.replace_where(F.col("key") == "a", make_df(spark, ROWS, [("a", 5)]), ["high"])
    table.replace_where(F.col("key") == "b", make_df(spark, ROWS, []), ["high"])

    assert row_multiset(table.read()) == Counter([("a", 5), (None, 2), ("c", 4)])
    assert len(files_before & set(table.read().inputFiles())) == 1


@pytest.mark.parametrize("bulk", [0, 20_000])
def test_upsert_replaces_and_deletes_by_key_across_compactions(
    spark, tmp_path, monkeypatch, bulk
):
    monkeypatch.setattr(tables, "MERGE_AT_PATHS", 4)
    table = KeyedTable(spark, tmp_path, ["key"])
    rng, expected = random.Random(1), [
        ("a", -1),
        *((f"bulk {n}", n) for n in range(bulk)),
    ]
    table.replace(make_df(spark, ROWS, expected))
    (initial_location,) = table.changes.locations()
    for batch_id in range(6):
        rows = [(rng.choice("abcdef"), batch_id) for _ in range(4)]
        deletes = [(rng.choice("abcdef"), None)]
        table.upsert(
            make_df(spark, ROWS, rows),
            make_df(spark, ROWS, deletes),
            Batch("feed", batch_id),
        )
        expected = [
            row for row in expected if row[0] not in dict(rows + deletes)
        ] + rows
        assert row_multiset(table.read()) == Counter(expected)

    table.upsert(make_df(spark, ROWS, [("a", -1)]), batch=Batch("feed", 2))
    assert row_multiset(table.read()) == Counter(expected)
    assert len(table.changes.locations()) <= 4
    assert (initial_location in table.changes.locations()) == bool(bulk)


def test_point_lookup_scans_small_fraction_of_change_log(spark, tmp_path):
    key = F.abs(F.xxhash64("id")).cast(SOURCE_ID).alias("key")
    table = KeyedTable(spark, tmp_path, ["key"])
    table.replace(spark.range(0, 300_000, 1, 2).select(key, "id"))
    result_df = table.read(save(spark.range(77, 78).select(key)))
    assert plan_metric(result_df, "FileSourceScan", "numOutputRows") < 5_000
    assert result_df.first().id == 77


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer = save(spark.range(2))
    with scratch_scope():
        inner = save(spark.range(4), total=F.sum("id"))
        assert (inner.count, inner.metrics["total"]) == (4, 6)
        assert inner.folder.path.startswith(scratch_root(spark))
    assert not files.exists(spark, inner.folder.path)
    assert outer.rows.count() == 2


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(2)
    # Synthetic strings built from tokens that commonly break CSV parsers.
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "null",
        "Λ",
        "𠀀",
        " ",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3000)),
    ]
    rows = [
        (n, BIG_ID - n, text, rng.choice([None, "", " GB"]))
        for n, text in enumerate(texts)
    ]

    write_address_export(
        make_df(spark, "ownership_addresses", rows), str(tmp_path / "export")
    )
    landing = AddressLanding(spark, tmp_path)
    landing.load(str(tmp_path / "export"))

    assert sorted(collect_rows(landing.loaded.read())) == rows
    assert landing.quarantine.read().count() == 0


def test_malformed_records_are_quarantined_with_reason(spark, tmp_path: Path):
    # Synthetic export with CRLF line endings and one record per type of malformed input.
    ids = ["7", "n/a", "1.5", "1e3", "1" * 21, ""]
    lines = ["address_id,statementid,address,country"]
    lines += [f"{n},{statement_id},x,GB" for n, statement_id in enumerate(ids)]
    (tmp_path / "export.csv").write_bytes(
        "\r\n".join([*lines, "six,7,x,GB", "7,7,x", ""]).encode()
    )

    landing = AddressLanding(spark, tmp_path)
    landing.load(str(tmp_path / "export.csv"), line_end="\r\n")

    assert collect_rows(landing.loaded.read()) == [(0, 7, "x", "GB")]
    assert row_multiset(landing.quarantine.read().select("reason")) == {
        ("statementid is not a whole number of at most 20 digits",): 5,
        ("address_id is not a whole number",): 1,
        ("wrong number of fields",): 1,
    }
