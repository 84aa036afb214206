"""Test that skew-handling operators return complete results and spread hot keys across tasks."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ownergraph.operators import numbering
from ownergraph.operators.blocking import tiled_join
from ownergraph.operators.differences import multiset_diff
from ownergraph.operators.joins import skew_join
from ownergraph.operators.numbering import with_global_position, assign_row_ids
from ownergraph.operators.periods import build_validity_periods, with_sessions
from ownergraph.operators.ranking import first_per_group, rank_descending
from ownergraph.plans.edge_slices import leak_relationship_edges
from ownergraph.sources.schemas import SOURCE_ID
from tests.datasets import WORKED_EXAMPLE
from tests.support import row_multiset, final_plan, make_df, collect_rows, write_inputs


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_skew_join_splits_hot_key_when_joined_with_own_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id"))
    df = session.range(0, 100_000, 1, 8).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("load")
    )

    joined_df = skew_join(df, df.groupBy("key").count(), "key")
    totals_df = joined_df.agg(F.count("*"), F.max("count"), F.max("load"))

    assert "skew=true" in final_plan(totals_df)
    assert totals_df.first()[:2] == (100_000, 80_000)


def test_edges_to_hot_address_are_distributed_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    relationships_df = session.range(60_000).select(
        F.abs(F.xxhash64("id")).cast(SOURCE_ID).alias("node_id_start"),
        F.when(F.col("id") % 3 > 0, 101)
        .otherwise(F.col("id"))
        .cast(SOURCE_ID)
        .alias("node_id_end"),
        F.lit("registered_address").alias("rel_type"),
        F.lit("leak_a").alias("sourceid"),
    )
    input_dir = write_inputs(tmp_path, **WORKED_EXAMPLE)
    pq.write_table(relationships_df.toArrow(), tmp_path / "leak_relationships.parquet")

    edges_df = leak_relationship_edges(session, input_dir).withColumn(
        "task", F.spark_partition_id()
    )

    rows_per_task = Counter(
        row.task for row in edges_df.collect() if row.source_rel_target_id == "101"
    )
    assert "skew=true" in final_plan(edges_df)
    assert rows_per_task.total() == 40_000 and max(rows_per_task.values()) < 10_000


def test_first_per_group_applies_partial_limit_before_shuffle(spark):
    result_df = first_per_group(
        spark.range(1000).withColumn("key", F.col("id") % 2), ["key"], ["id"]
    )
    assert sorted(collect_rows(result_df)) == [(0, 0), (1, 1)]
    assert "row_number(), 1, Partial" in final_plan(result_df)


def test_tiled_join_matches_inner_join(spark):
    probe_df = make_df(
        spark, "key int, a int", [(n % 3, n % 20) for n in range(90)] + [(None, 1)]
    )
    index_df = make_df(
        spark, "key int, b int", [(0 if n > 3 else n, n) for n in range(200)]
    )
    joined_df = tiled_join(probe_df, index_df, ["key"], rows_per_tile=7)
    assert row_multiset(joined_df) == row_multiset(probe_df.join(index_df, "key"))


def test_row_ids_are_contiguous_and_independent_of_order_and_partitioning(spark):
    rows = [(n % 700, None if n % 3 else str(n % 5)) for n in range(3000)] + [
        (None, None)
    ] * 2
    numbered_df, next_id = assign_row_ids(
        make_df(spark, "a int, b string", rows), "id", first_id=11
    )
    reordered_df, _ = assign_row_ids(
        make_df(spark, "a int, b string", rows[::-1]).repartition(3), "id", 11
    )

    result = sorted(collect_rows(numbered_df))
    assert [row[0] for row in result] == list(range(11, next_id))
    assert Counter(row[1:] for row in result) == Counter(rows)
    assert sorted(collect_rows(reordered_df)) == result


def test_row_ids_are_unchanged_when_duplicates_are_split_across_tasks(
    spark, monkeypatch
):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("value")
    )
    expected = row_multiset(assign_row_ids(df, "id")[0])

    monkeypatch.setattr(numbering, "COPIES_PER_TASK", 200)
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 2_000)
    distributed_df, _ = assign_row_ids(df, "id")

    assert row_multiset(distributed_df) == expected
    assert largest_partition_share(distributed_df) < 0.15


def test_assign_row_ids_handles_empty_input(spark):
    numbered_df, next_id = assign_row_ids(make_df(spark, "a int", []), "id", first_id=5)
    assert (numbered_df.count(), next_id) == (0, 5)


def test_global_position_follows_sort_order(spark):
    values = random.Random(1).sample(range(10_000), 2_000)
    numbered_df = with_global_position(
        make_df(spark, "value int", zip(values)), ["value"], "position"
    )
    assert sorted(collect_rows(numbered_df)) == list(zip(sorted(values), range(2_000)))


def test_ties_share_a_rank(spark):
    df = make_df(
        spark, "key string, n int", [("a", 9), ("a", 9), ("a", 4), ("a", 1), ("b", 1)]
    )
    ranked = sorted(collect_rows(rank_descending(df, ["key"], "n", "rank")))
    assert ranked == [("a", 1, 4), ("a", 4, 3), ("a", 9, 1), ("a", 9, 1), ("b", 1, 1)]


def test_multiset_diff_counts_duplicates_and_is_null_safe(spark):
    old_df = make_df(spark, "a int", zip([1, 1, 2, None]))
    new_df = make_df(spark, "a int", zip([1, 3, None]))
    assert sorted(collect_rows(multiset_diff(old_df, new_df))) == [
        (1, 2, 1),
        (2, 1, 0),
        (3, 0, 1),
    ]


def make_timed_events(seed, step_hours):
    """Generate events sorted by key and time, with the daily event rate varying by key."""
    rng = random.Random(seed)
    start = datetime(2023, 3, 1)
    return [
        (
            key,
            start + timedelta(hours=step_hours * step),
            rng.choice([1.0, 1.0, 2.0, None]),
        )
        for key in range(1, 40)
        for step in sorted(rng.sample(range(100), 2 * key))
    ]


def test_validity_periods_merge_across_day_boundaries(spark):
    events = make_timed_events(2, step_hours=3)
    period_starts = [
        next(run) for _, run in groupby(events, lambda event: (event[0], event[2]))
    ]
    expected = [
        (key, time, next_start[1] if next_start[0] == key else None, value)
        for (key, time, value), next_start in pairwise([*period_starts, (None, None)])
    ]
    df = make_df(spark, "key int, time timestamp, value double", events)
    assert row_multiset(
        build_validity_periods(df, ["key"], "time", "value")
    ) == Counter(expected)


def test_new_session_starts_only_when_gap_is_exceeded(spark):
    df = make_df(spark, "key int, time timestamp", make_timed_events(3, step_hours=8))
    result = sorted(
        collect_rows(
            with_sessions(df, ["key"], "time").select("key", "time", "session")
        )
    )
    assert len(result) == df.count()
    for previous, current in pairwise(result):
        if previous[0] == current[0]:
            assert current[2] - previous[2] == (
                current[1] - previous[1] > timedelta(hours=24)
            )
