"""UTC date and time functions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole days from the Unix epoch to a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_epoch_day(timestamp))


def more_than_hours_after(
    end_time: Column | str, start_time: Column | str, hours: int
) -> Column:
    """Return whether the elapsed time exceeds ``hours``, at microsecond precision."""
    return F.unix_micros(end_time) - F.unix_micros(start_time) > hours * MICROS_PER_HOUR
