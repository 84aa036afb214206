"""Streaming jobs over company registrations and officer appointments from the company register."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ownergraph.functions.times import more_than_hours_after, utc_epoch_day
from ownergraph.operators.joins import skew_join
from ownergraph.operators.lookup import lookup_by_keys
from ownergraph.operators.periods import with_sessions
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize, save, scratch_scope
from ownergraph.sources.tables import Batch, KeyedTable, Table
from ownergraph.streaming.base import StreamJob, deduplicate_stream, micro_batch

FOUNDING_WINDOW_DAYS = 7
ALERT_WINDOW = "7 days"
ALERT_MIN_COMPANIES = 5
BURST_GAP_HOURS = 24
BURST_MIN_COMPANIES = 5


def match_founders(organisations: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return appointments made within ``FOUNDING_WINDOW_DAYS`` after the company's registration.

    The join key includes a time bucket to reduce skew: a company with many rows is spread across
    buckets, and each registration is only compared with appointments in the same two-week range.
    """

    def time_bucket(time_col: str) -> Column:
        return F.floor(utc_epoch_day(time_col) / FOUNDING_WINDOW_DAYS)

    bucket = time_bucket("registered_at")
    organisations = organisations.withColumn(
        "period", F.explode(F.array(bucket, bucket + 1))
    )
    too_late = more_than_hours_after(
        "appointed_at", "registered_at", FOUNDING_WINDOW_DAYS * 24
    )
    return (
        appointments.withColumn("period", time_bucket("appointed_at"))
        .join(organisations, ["registration_no", "period"])
        .filter((F.col("appointed_at") >= F.col("registered_at")) & ~too_late)
        .select("registration_no", "person_id", "registered_at", "appointed_at")
    )


def sessionize_appointments(appointments: DataFrame) -> DataFrame:
    """Sessionize each person's appointments by time gap and count distinct ``companies``."""
    return (
        with_sessions(appointments, ["person_id"], "appointed_at", BURST_GAP_HOURS)
        .groupBy("person_id", "session")
        .agg(
            F.min("appointed_at").alias("first_at"),
            F.max("appointed_at").alias("last_at"),
            F.count_distinct("registration_no").alias("companies"),
        )
        .drop("session")
    )


class FounderMatcher(StreamJob):
    """Joins registrations and appointments in any arrival order, appending each match once.

    Each micro-batch is joined with the stored history of the companies it contains. Unlike a join
    in Spark's state store, this can split a skewed company across several tasks.
    """

    reads = ("register_organisations", "register_persons")

    @cached_property
    def received(self) -> Table:
        """Deduplicated registrations and appointments received so far."""
        return Table(
            self.spark, f"{self.folder}/received", sorted_by=["registration_no"]
        )

    @cached_property
    def founders(self) -> Table:
        """Founding appointments matched so far."""
        return Table(self.spark, f"{self.folder}/founders")

    def writer(
        self, organisations: DataFrame, appointments: DataFrame
    ) -> DataStreamWriter:
        registrations = organisations.select(
            "registration_no", "registered_at"
        ).dropna()
        events = registrations.unionByName(
            appointments.dropna(), allowMissingColumns=True
        )
        return events.writeStream.foreachBatch(
            lambda df, n: self._match(df, micro_batch(n))
        )

    def read(self) -> DataFrame:
        return self.founders.read()

    @scratch_scope()
    def _match(self, events: DataFrame, batch: Batch) -> None:
        def join_events(
            registration_events: DataFrame, appointment_events: DataFrame
        ) -> DataFrame:
            return match_founders(
                registration_events.select("registration_no", "registered_at").dropna(),
                appointment_events.drop("registered_at").dropna(),
            )

        old = events.limit(0)
        if self.received.exists():
            companies = save(events.select("registration_no").distinct())
            old = materialize(
                lookup_by_keys(self.received.read(), companies.rows, companies.count)
            )
        new = materialize(events.distinct().exceptAll(old))
        self.founders.append(
            join_events(new, old.union(new)).union(join_events(old, new)), batch
        )
        # Store the events last so that they still count as new if the batch is retried.
        self.received.append(new, batch)


class AddressAlerter(StreamJob):
    """Counts companies registered per address in 7-day windows starting at each UTC midnight."""

    reads = ("register_organisations",)

    @cached_property
    def alerts(self) -> KeyedTable:
        """Windows that have reached ``ALERT_MIN_COMPANIES``. Late rows increase their counts."""
        return KeyedTable(
            self.spark, f"{self.folder}/alerts", ["address_seq_no", "window_start"]
        )

    def writer(self, organisations: DataFrame) -> DataStreamWriter:
        week_start = F.window("registered_at", ALERT_WINDOW, "1 day")["start"].alias(
            "window_start"
        )
        windowed = organisations.dropna().select(
            "address_seq_no", week_start, "registration_no"
        )
        alerts = (
            deduplicate_stream(windowed)
            .groupBy(self.alerts.key)
            .agg(F.count("*").alias("companies"))
            .filter(F.col("companies") >= ALERT_MIN_COMPANIES)
        )
        # A replayed micro-batch must be recomputed to restore state; the upsert is idempotent.
        update_writer = alerts.writeStream.outputMode("update")
        return update_writer.foreachBatch(lambda df, _: self.alerts.upsert(df))

    def read(self) -> DataFrame:
        return self.alerts.read()


class BurstDetector(StreamJob):
    """Recomputes the sessions affected by each micro-batch, as a late row can merge two of them."""

    reads = ("register_persons",)

    @cached_property
    def received(self) -> Table:
        """Appointments received so far that have no null fields, each with its UTC ``day``."""
        return Table(
            self.spark, f"{self.folder}/received", sorted_by=["person_id", "day"]
        )

    @cached_property
    def runs(self) -> KeyedTable:
        """All sessions per person. Sessions that reach ``BURST_MIN_COMPANIES`` are bursts."""
        return KeyedTable(self.spark, f"{self.folder}/runs", ["person_id", "first_at"])

    def writer(self, appointments: DataFrame) -> DataStreamWriter:
        events = appointments.dropna().withColumn("day", utc_epoch_day("appointed_at"))
        return events.writeStream.foreachBatch(
            lambda df, n: self._update(df, micro_batch(n))
        )

    def read(self) -> DataFrame:
        return self.runs.read().filter(F.col("companies") >= BURST_MIN_COMPANIES)

    @scratch_scope()
    def _update(self, events: DataFrame, batch: Batch) -> None:
        self.received.append(events.distinct(), batch)
        if not self.runs.changes.exists():
            self.runs.upsert(sessionize_appointments(events), batch=batch)
            return

        def get_bounds(periods: DataFrame) -> DataFrame:
            by_person = periods.toDF("person_id", "since", "until").groupBy("person_id")
            return by_person.agg(
                F.min("since").alias("since"), F.max("until").alias("until")
            )

        batch_bounds = save(
            get_bounds(events.select("person_id", "appointed_at", "appointed_at"))
        )
        persons = replace(batch_bounds, rows=batch_bounds.rows.select("person_id"))
        has_gap = more_than_hours_after("since", "last_at", BURST_GAP_HOURS)
        has_gap |= more_than_hours_after("first_at", "until", BURST_GAP_HOURS)
        affected = skew_join(
            self.runs.read(persons), batch_bounds.rows, "person_id"
        ).filter(~has_gap)
        affected = materialize(affected.select("person_id", "first_at", "last_at"))

        days = {
            "first": F.min(utc_epoch_day("since")),
            "last": F.max(utc_epoch_day("until")),
        }
        bounds = save(get_bounds(batch_bounds.rows.union(affected)), **days)
        history = self.received.read().filter(
            F.col("day").between(*map(bounds.metrics.get, days))
        )
        history = lookup_by_keys(history, persons.rows, persons.count)
        in_bounds = F.col("appointed_at").between(F.col("since"), F.col("until"))
        history = materialize(
            skew_join(history, bounds.rows, "person_id").filter(in_bounds)
        )
        self.runs.upsert(
            sessionize_appointments(history), cleared=affected, batch=batch
        )


def stream_founding_officers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the company and appointment streams to identify each company's founding officers."""
    return FounderMatcher(Inputs(spark, input_dir), output_dir).backfill()


def stream_address_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when five or more companies are registered at one address within a week."""
    return AddressAlerter(Inputs(spark, input_dir), output_dir).backfill()


def stream_appointment_bursts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts in which one person is appointed to many companies in quick succession."""
    return BurstDetector(Inputs(spark, input_dir), output_dir).backfill()
