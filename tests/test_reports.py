"""Tests for reports on edge cases missing from the sample data: large boards, hubs and bridges."""

from ownergraph.analytics.officers import group_identical_boards, find_co_officer_pairs
from ownergraph.quality.inputs import profile_tables
from tests.support import make_df, collect_rows


def test_co_officer_pairs_count_large_board_without_self_join(spark):
    large_board = [(0, person) for person in range(60_000)]
    solo_boards = [(1 + person, person) for person in range(60_000)]
    shared_board = [(-1, 5), (-1, 10), (-1, 10), (-1, None), (-1, -7)]
    pairs = find_co_officer_pairs(
        make_df(spark, "register_persons", large_board + solo_boards + shared_board)
    )
    assert collect_rows(pairs) == [(5, 10, 2, 0.5)]


def test_large_boards_differing_by_one_officer_are_not_grouped(spark):
    appointments = [
        (company, person) for company in (1, 2, 3) for person in range(5_000)
    ]
    appointments += [(1, -1), (2, -1), (2, -1), (3, -2), (4, 0), (5, 0)]
    groups = group_identical_boards(make_df(spark, "register_persons", appointments))
    assert sorted(collect_rows(groups)) == [(1, 1, 5_001, 2), (2, 1, 5_001, 2)]


def test_profiling_distinguishes_empty_strings_from_nulls_and_handles_empty_tables(
    spark,
):
    tables = {
        "some": make_df(spark, "a string", zip(["", None, None, "x"])),
        "none": make_df(spark, "b timestamp", []),
    }
    expected = [("none", "b", 0, 0, 0, 0), ("some", "a", 4, 2, 2, 1)]
    assert sorted(collect_rows(profile_tables(tables))) == expected
