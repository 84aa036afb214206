"""Test incremental batch and streaming loads with late data, replays and restarts."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.plans.address_updates import AddressStore
from ownergraph.plans.addresses import OwnershipAddressFeed, RegisterAddressFeed
from ownergraph.plans.cascade import resolve
from ownergraph.plans.gazetteer import Gazetteer
from ownergraph.plans.holdings import HoldingStore
from ownergraph.session import run_concurrently
from ownergraph.sources.deliveries import loaded_in_year, iter_yearly_batches
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.schemas import INPUTS
from ownergraph.sources.tables import Batch, Table
from ownergraph.sql import load_sql
from ownergraph.streaming.base import read_stream
from ownergraph.streaming.leaks import AddressResolver, RelationshipDeduplicator
from ownergraph.streaming.ownership import OwnershipEdgeLoader, StatementCounter
from ownergraph.streaming.register import AddressAlerter, BurstDetector, FounderMatcher
from tests.datasets import GAZETTEER, WORKED_EXAMPLE, make_messy_tables
from tests.support import (
    arrow_table,
    assert_same_table,
    row_multiset,
    make_df,
    collect_rows,
    run_sql,
    write_inputs,
)

STREAM_JOBS = {
    "stream_resolve_addresses": AddressResolver,
    "stream_distinct_relationships": RelationshipDeduplicator,
    "stream_ownership_edges": OwnershipEdgeLoader,
    "stream_statement_counts": StatementCounter,
    "stream_founding_officers": FounderMatcher,
    "stream_address_alerts": AddressAlerter,
    "stream_appointment_bursts": BurstDetector,
}


def fail_next_write(table: Table):
    """Make the table's next write fail, simulating a job interrupted just before the write."""

    def fail_once(_df):
        del table.stage
        raise InterruptedError("stopped")

    table.stage = fail_once


def write_stream_file(source_dir, table, name, rows):
    (source_dir / table).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(INPUTS[table], rows), source_dir / table / f"{name}.parquet"
    )


def process_available_files(job, source_dir):
    streams = [
        read_stream(job.spark, table, str(source_dir / table)) for table in job.reads
    ]
    job.start(*streams).awaitTermination()


def test_batches_are_split_by_utc_year_with_undated_rows_last(spark, tmp_path):
    timestamps = [
        None,
        "2024-01-01 00:00:00",
        "2023-12-31 23:59:59",
        "2023-01-01 00:00:00",
    ]
    batches = iter_yearly_batches(
        make_df(spark, "loaded_at timestamp", zip(timestamps)), str(tmp_path)
    )
    sizes = [(batch.origin, df.count()) for df, batch in batches]
    assert sizes == [("loaded in 2023", 2), ("loaded in 2024", 1), ("undated", 1)]


def test_year_filter_is_pushed_down_to_scan(spark, tmp_path, capsys):
    addresses_df = Inputs(spark, write_inputs(tmp_path))["ownership_addresses"]
    addresses_df.filter(loaded_in_year(2023)).explain("formatted")
    assert "GreaterThanOrEqual(loaded_at" in capsys.readouterr().out


def test_batch_resolves_only_its_statements_and_recovers_from_failure(spark, tmp_path):
    inputs = Inputs(spark, write_inputs(tmp_path / "in", **WORKED_EXAMPLE))
    gazetteer = Gazetteer.read(inputs)
    store = AddressStore(spark, tmp_path)

    def load_batch(name, *rows):
        raw_df = make_df(
            spark, "ownership_addresses", [(0, *row, "GB") for row in rows]
        )
        store.deliver(
            OwnershipAddressFeed(raw_df, gazetteer, inputs["leak_addresses"]),
            Batch(name),
        )
        return collect_rows(
            store.resolved.read().select("source_address_id", "city_id", "address_id")
        )

    before = load_batch(
        "first", (1, "York"), (2, "a"), (2, "b"), (3, "York"), (101, "York")
    )
    # The unlisted city becomes the top match for 101, which is then dropped as a leak address ID.
    second_batch = [(1, "London"), (2, "York"), (4, "a"), (4, "a"), (101, "Ghost")]
    fail_next_write(store.resolved.changes)
    with pytest.raises(InterruptedError):
        load_batch("second", *second_batch)
    after = load_batch("second", *second_batch)

    assert Counter(row[:2] for row in after) == {
        (1, 10): 1,
        (2, 11): 1,
        (3, 11): 1,
        (4, None): 2,
    }
    assert [row[0] for row in set(before) & set(after)] == [3]
    assert len({row[2] for row in before + after}) == 9
    assert Counter(load_batch("second", *second_batch)) == Counter(after)


def test_rematch_applies_added_and_removed_aliases(spark, tmp_path):
    territories = [
        (1, "Λεμεσός"),
        (2, "in New York"),
        (3, "Eboracum"),
        (4, "London"),
        (5, None),
    ]
    input_dir = write_inputs(
        tmp_path / "in", **GAZETTEER, register_addresses=territories
    )
    inputs = Inputs(spark, input_dir)
    raw_df = inputs["register_addresses"]
    gazetteer = Gazetteer.read(inputs)
    old_gazetteer = replace(
        gazetteer,
        aliases=gazetteer.aliases.filter(
            ~F.col("alt_city_name").isin("Λεμεσός", "York")
        ),
    )
    new_gazetteer = replace(
        gazetteer,
        aliases=gazetteer.aliases.filter(F.col("alt_city_name") != "Eboracum"),
    )
    store = AddressStore(spark, tmp_path)
    store.deliver(RegisterAddressFeed(raw_df, old_gazetteer), Batch("first"))
    before = row_multiset(store.resolved.read())

    changes_df = store.rematch(
        RegisterAddressFeed(raw_df, new_gazetteer), old_gazetteer.aliases
    )

    expected = [(1, None, 30, "gained"), (2, 60, 11, "moved"), (3, 11, None, "lost")]
    assert sorted(collect_rows(changes_df)) == expected
    assert row_multiset(store.resolved.read().drop("address_id")) == row_multiset(
        resolve(RegisterAddressFeed(raw_df, new_gazetteer))
    )
    assert len(before & row_multiset(store.resolved.read())) == 2


def test_late_statements_do_not_overwrite_or_restore_holdings(spark, tmp_path):
    store = HoldingStore(spark, tmp_path)

    def merge_batch(name, *rows):
        store.merge(make_df(spark, "ownership_relationships", rows), Batch(name))
        return sorted(collect_rows(store.holdings.read().drop("stated_at")))

    first_batch = [
        (1, 2, 60.0, "2023-01-01"),
        (1, 3, 40.0, "2023-01-01"),
        (None, 3, 5.0),
    ]
    assert merge_batch("first", *first_batch) == [(1, 2, 60.0), (1, 3, 40.0)]

    second_batch = [
        (1, 2, 0.0, "2023-06-01"),
        (1, 3, 100.0, "2023-06-01"),
        (4, 4),
        (4, None),
    ]
    fail_next_write(store.latest_statements.changes)
    with pytest.raises(InterruptedError):
        merge_batch("second", *second_batch)
    current = merge_batch("second", *second_batch)
    assert current == [(1, 3, 100.0), (4, 4, None)]

    assert (
        merge_batch("late", (1, 2, 70.0, "2023-03-01"), (1, 3, 30.0, "2023-03-01"))
        == current
    )
    assert merge_batch("first", *first_batch) == current
    reasons = row_multiset(store.quarantine.read().select("reason"))
    assert reasons == {("no company id",): 1, ("no holder id",): 1}


@pytest.fixture(scope="module")
def restarted_jobs(spark, tmp_path_factory):
    """Run each streaming job on messy input split into three batches, restarting for each batch.

    The jobs run in a session with shuffle partitions unset and must leave its config unchanged.
    """
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    root = tmp_path_factory.mktemp("streams")
    tables = make_messy_tables(2)
    inputs = Inputs(session, write_inputs(root / "in", **tables))
    original_conf = session.conf.getAll

    def run_with_restarts(name):
        for batch_index in range(3):
            job = STREAM_JOBS[name](inputs, str(root / name))
            for table in job.reads:
                write_stream_file(
                    root / name / "inbox",
                    table,
                    batch_index,
                    tables[table][batch_index::3],
                )
            process_available_files(job, root / name / "inbox")
        return job

    jobs = run_concurrently(
        session, *[partial(run_with_restarts, name) for name in STREAM_JOBS]
    )
    assert session.conf.getAll == original_conf
    return dict(zip(STREAM_JOBS, jobs))


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_output_is_independent_of_restarts_and_arrival_order(
    restarted_jobs, name
):
    stream_job = restarted_jobs[name]
    expected = run_sql(stream_job.inputs.folder, load_sql(name))
    assert expected.num_rows > 0
    assert_same_table(cast_ids_to_string(stream_job.read()), expected)


def test_stream_failure_between_table_writes_creates_no_duplicates(spark, tmp_path):
    inputs = Inputs(spark, write_inputs(tmp_path / "in", **WORKED_EXAMPLE))
    write_stream_file(
        tmp_path,
        "ownership_relationships",
        "only",
        [(202, 203), (202, 999), (None, 203)],
    )
    failing_job = OwnershipEdgeLoader(inputs, str(tmp_path))
    fail_next_write(failing_job.quarantine)
    with pytest.raises(StreamingQueryException, match="stopped"):
        process_available_files(failing_job, tmp_path)

    resumed_job = OwnershipEdgeLoader(inputs, str(tmp_path))
    process_available_files(resumed_job, tmp_path)

    assert collect_rows(
        resumed_job.read().select("rel_source_id", "rel_target_id")
    ) == [(4, 5)]
    reasons = row_multiset(resumed_job.quarantine.read().select("reason"))
    assert reasons == {("unknown company",): 1, ("unknown holder",): 1}


def test_late_appointment_merges_two_bursts(spark, tmp_path):
    detector = BurstDetector(Inputs(spark, tmp_path), str(tmp_path))
    days = ["2023-05-01"] * 5 + ["2023-05-03"] * 5
    write_stream_file(
        tmp_path,
        "register_persons",
        "early",
        [(n, 7, day) for n, day in enumerate(days)],
    )
    process_available_files(detector, tmp_path)
    assert detector.read().count() == 2

    write_stream_file(tmp_path, "register_persons", "late", [(0, 7, "2023-05-02")])
    process_available_files(detector, tmp_path)
    assert collect_rows(detector.read()) == [
        (7, datetime(2023, 5, 1), datetime(2023, 5, 3), 10)
    ]


def test_backfill_runs_three_batches_and_is_idempotent(spark, tmp_path):
    tables = make_messy_tables(3)
    inputs = Inputs(spark, write_inputs(tmp_path / "in", **tables))
    for _ in range(2):
        counts_df = StatementCounter(inputs, str(tmp_path)).backfill()
        assert counts_df.agg(F.sum("statements")).first()[0] == len(
            tables["ownership_relationships"]
        )
        assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3


def test_backfill_rerun_ingests_new_input_rows(spark, tmp_path):
    statements = make_messy_tables(3)["ownership_relationships"]
    for rows in (statements[:10], statements + statements[:5]):
        inputs = Inputs(
            spark, write_inputs(tmp_path / "in", ownership_relationships=rows)
        )
        counts_df = StatementCounter(inputs, str(tmp_path)).backfill()
        assert counts_df.agg(F.sum("statements")).first()[0] == len(rows)
