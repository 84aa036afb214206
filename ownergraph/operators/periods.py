"""Build validity periods and sessions from timestamped events.

A window over all events of a key would sort a hot key in one task. These operators pre-aggregate
by key and day, so the per-key window only processes one or two rows per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ownergraph.functions.times import more_than_hours_after, utc_epoch_day
from ownergraph.operators.joins import skew_join


def build_validity_periods(
    events: DataFrame, keys: Sequence[str], time_column: str, value_column: str
) -> DataFrame:
    """Collapse consecutive equal values per key into periods from ``valid_from`` to ``valid_to``.

    Timestamps must be non-null and unique per key. A key's last period has a null ``valid_to``.
    """
    day_window = Window.partitionBy(*keys, "_day").orderBy(time_column)
    is_first_row = F.lag(time_column).over(day_window).isNull()
    runs = (
        events.select(
            *keys, time_column, value_column, utc_epoch_day(time_column).alias("_day")
        )
        .withColumns(
            {
                "_opens_day": is_first_row,
                "_before": F.lag(value_column).over(day_window),
            }
        )
        .filter(F.col("_opens_day") | ~F.equal_null(value_column, "_before"))
        .withColumn("_end", F.lead(time_column).over(day_window))
    )

    # A day's interior runs are final. Its first and last get a null _day to merge across days.
    is_final = ~F.col("_opens_day") & F.col("_end").isNotNull()
    is_continuation = (
        F.col("_opens_day")
        & ~is_first_row
        & F.equal_null(value_column, F.lag(value_column).over(day_window))
    )
    return (
        runs.withColumn("_day", F.when(is_final, F.col("_day")))
        .withColumns(
            {
                "_starts": ~is_continuation,
                "_end": F.coalesce("_end", F.lead(time_column).over(day_window)),
            }
        )
        .withColumn(
            "valid_from",
            F.max(F.when(F.col("_starts"), F.col(time_column))).over(day_window),
        )
        .groupBy(*keys, "_day", "valid_from", value_column)
        .agg(F.max_by("_end", time_column).alias("valid_to"))
        .select(*keys, "valid_from", "valid_to", value_column)
    )


def with_sessions(
    events: DataFrame, keys: Sequence[str], time_column: str, gap_hours: int = 24
) -> DataFrame:
    """Add a per-key ``session`` number that increments after each gap longer than ``gap_hours``.

    The gap must be at least a day, so a key's events on the same day always share a session.
    """
    if gap_hours < 24:
        raise ValueError("gap_hours must be at least 24")
    events_with_day = events.withColumn("_day", utc_epoch_day(time_column))
    key_window = Window.partitionBy(*keys).orderBy("_day")
    is_new_session = more_than_hours_after(
        "_first", F.lag("_last").over(key_window), gap_hours
    )
    sessions = (
        events_with_day.groupBy(*keys, "_day")
        .agg(F.min(time_column).alias("_first"), F.max(time_column).alias("_last"))
        .withColumn("_starts", is_new_session)
        .select(*keys, "_day", F.count_if("_starts").over(key_window).alias("session"))
    )
    return skew_join(events_with_day, sessions, [*keys, "_day"]).drop("_day")
