"""Resolve the free-text addresses of the three datasets to a city and a country."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.functions.text import spaces_to_commas
from ownergraph.operators.joins import skew_join, union_all
from ownergraph.plans.cascade import RECORD_ID, AddressFeed, resolve
from ownergraph.plans.gazetteer import Gazetteer
from ownergraph.rules import OWNERSHIP_SOURCE, REGISTER_SOURCE
from ownergraph.session import run_concurrently
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.schemas import ID


class LeakAddressFeed(AddressFeed):
    """Leak addresses: inconsistently formatted, usually with a three-letter country code."""

    id_column = "node_id"
    text_column = "address"

    def records(self) -> DataFrame:
        return self.raw.select(
            F.col(self.id_column).alias(RECORD_ID),
            F.col("sourceid").alias("source"),
            "address",
            "country_codes",
        )

    def first_pass(self, df: DataFrame) -> DataFrame:
        return self.match.substrings(
            df, "address", within={"country_codes": "country_code3"}
        )

    def second_pass(self, df: DataFrame) -> DataFrame:
        return self.parts_in_any_country(df)

    def fall_back(self, df: DataFrame) -> DataFrame:
        same_country = F.col("country_codes") == F.col("country_code3")
        return df.join(self.gazetteer.countries, same_country, "left")


@dataclass
class OwnershipAddressFeed(AddressFeed):
    """Ownership statement addresses, each with a two-letter country code.

    If the ``ids_cross_sources`` rule is enabled, a statement unresolved after the first pass is
    dropped when its id also appears in ``leak_addresses``.
    """

    leak_addresses: DataFrame

    id_column = "statementid"
    text_column = "address"

    def records(self) -> DataFrame:
        return self.raw.select(
            F.col(self.id_column).alias(RECORD_ID),
            F.lit(OWNERSHIP_SOURCE).alias("source"),
            "address",
            "country",
        )

    def first_pass(self, df: DataFrame) -> DataFrame:
        return self.match.parts(df, "address", within={"country": "country_code"})

    def carry_over(self, df: DataFrame) -> DataFrame:
        if not self.gazetteer.rules.ids_cross_sources:
            return df
        leak_ids = self.leak_addresses.select(
            F.col("node_id").alias(RECORD_ID)
        ).distinct()
        return skew_join(df, leak_ids, RECORD_ID, "left_anti")

    def second_pass(self, df: DataFrame) -> DataFrame:
        return self.match.first_words(df, RECORD_ID, "address", "country")

    def fall_back(self, df: DataFrame) -> DataFrame:
        if self.gazetteer.rules.commas_in_unresolved:
            df = df.withColumn("address", spaces_to_commas(F.col("address")))
        same_country = F.col("country") == F.col("country_code")
        return df.join(self.gazetteer.countries, same_country, "left")


class RegisterAddressFeed(AddressFeed):
    """Company register addresses, with no country field and the city embedded in ``territory``."""

    id_column = "address_seq_no"
    text_column = "territory"

    def records(self) -> DataFrame:
        parts = F.array("territory", "street", "building")
        min_parts = 3 if self.gazetteer.rules.null_part_voids_address else 1
        address = F.when(
            F.array_size(F.array_compact(parts)) >= min_parts, F.array_join(parts, ", ")
        )
        return self.raw.select(
            F.col(self.id_column).alias(RECORD_ID),
            F.lit(REGISTER_SOURCE).alias("source"),
            address.alias("address"),
            "territory",
        )

    def first_pass(self, df: DataFrame) -> DataFrame:
        return self.parts_in_any_country(df)

    def second_pass(self, df: DataFrame) -> DataFrame:
        return self.match.substrings(df, "territory")

    def fall_back(self, df: DataFrame) -> DataFrame:
        return self.gazetteer.in_register_country(df)


def build_address_feeds(inputs: Inputs, gazetteer: Gazetteer) -> list[AddressFeed]:
    """Build the leak, ownership and register address feeds."""
    return [
        LeakAddressFeed(inputs["leak_addresses"], gazetteer),
        OwnershipAddressFeed(
            inputs["ownership_addresses"], gazetteer, inputs["leak_addresses"]
        ),
        RegisterAddressFeed(inputs["register_addresses"], gazetteer),
    ]


def resolve_all_addresses(inputs: Inputs, gazetteer: Gazetteer) -> DataFrame:
    """Resolve and union all three datasets. The result has ``match_pass`` but no ``address_id``."""
    jobs = [partial(resolve, feed) for feed in build_address_feeds(inputs, gazetteer)]
    return union_all(run_concurrently(inputs.spark, *jobs))


def with_null_address_id(resolved: DataFrame) -> DataFrame:
    """Add a null ``address_id``, for edges that are only inspected and need no address ids."""
    return resolved.withColumn("address_id", F.lit(None).cast(ID))


def resolve_leak_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve leak addresses by in-country substring, then comma-separated part in any country."""
    inputs = Inputs(spark, input_dir)
    return cast_ids_to_string(
        resolve(LeakAddressFeed(inputs["leak_addresses"], Gazetteer.read(inputs)))
    )


def resolve_ownership_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve ownership addresses by in-country comma-separated part, then an alias's first word."""
    inputs = Inputs(spark, input_dir)
    feed = OwnershipAddressFeed(
        inputs["ownership_addresses"], Gazetteer.read(inputs), inputs["leak_addresses"]
    )
    return cast_ids_to_string(resolve(feed))


def resolve_register_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve register addresses by comma-separated part, then by substring.

    Unmatched addresses default to the register's country.
    """
    inputs = Inputs(spark, input_dir)
    return cast_ids_to_string(
        resolve(
            RegisterAddressFeed(inputs["register_addresses"], Gazetteer.read(inputs))
        )
    )
