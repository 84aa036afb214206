"""Split a landing table into batches for exactly-once incremental processing."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownergraph.functions.times import utc_date
from ownergraph.sources.tables import Batch, Table


def iter_yearly_batches(
    df: DataFrame, folder: str
) -> Iterator[tuple[DataFrame, Batch]]:
    """Yield batches by UTC year of ``loaded_at``, oldest first, with null timestamps last.

    Batches are first written to a log in ``folder``, which makes them immutable. If a later run
    finds new rows for a year, those rows, including duplicates, become that year's next batch.
    Every call yields all batches; the job skips those it has already applied.

    An empty table yields one empty batch, so that the job still creates its tables.
    """
    batch_log = Table(df.sparkSession, folder)
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    by_year = df.groupBy(F.year(utc_date("loaded_at")))
    fingerprints = dict(
        by_year.agg(F.concat_ws(" ", F.count("*"), checksum)).collect()
    ) or {None: ""}

    for year in sorted(fingerprints, key=lambda year: (year is None, year)):
        origin = "undated" if year is None else f"loaded in {year}"
        year_filter = F.col("_origin") == origin
        version = batch_log.version()
        if version.properties.get(origin) != fingerprints[year]:
            new_df = df.filter(loaded_in_year(year))
            batch = Batch(origin, version.batches.get(origin, -1) + 1)
            if batch.number:
                new_df = new_df.exceptAll(
                    batch_log.read().filter(year_filter).select(*df.columns)
                )
            tagged_df = new_df.withColumns(
                {"_origin": F.lit(origin), "_number": F.lit(batch.number)}
            )
            batch_log.append(tagged_df, batch, **{origin: fingerprints[year]})
        for batch_number in range(batch_log.version().batches[origin] + 1):
            batch_df = batch_log.read().filter(
                year_filter & (F.col("_number") == batch_number)
            )
            yield batch_df.select(*df.columns), Batch(origin, batch_number)


def loaded_in_year(year: int | None) -> Column:
    """Build a ``loaded_at`` filter for a UTC year, as a range to allow predicate pushdown."""
    loaded_at = F.col("loaded_at")
    if year is None:
        return loaded_at.isNull()
    start, end = (
        F.make_timestamp(*map(F.lit, (y, 1, 1, 0, 0, 0, "UTC")))
        for y in (year, year + 1)
    )
    return (loaded_at >= start) & (loaded_at < end)
