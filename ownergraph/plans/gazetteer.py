"""Gazetteer reference data: countries, cities and alternative city names (aliases).

Country codes are stored on the alias table, not the city table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ownergraph.functions.text import first_word
from ownergraph.operators.joins import broadcast_if_small, skew_join
from ownergraph.operators.partitions import repartition_small_input
from ownergraph.operators.substring import SubstringIndex
from ownergraph.operators.tokens import explode_parts, explode_words
from ownergraph.rules import COMPATIBLE, REGISTER_COUNTRY, Rules
from ownergraph.sources.inputs import Inputs


def alias_preference_order() -> list[Column]:
    """Return the alias ranking order: lowest city id, then longest name, then alphabetical."""
    return [
        F.asc_nulls_last("city_id"),
        F.length("alt_city_name").desc(),
        F.asc("alt_city_name"),
    ]


class AliasMatcher:
    """Match city aliases in text by substring, comma-separated part or first word.

    Each method adds ``city_id``, ``alt_city_name``, ``country_code`` and ``country_code3`` to the
    matched rows. ``within`` adds join keys, mapping input country columns to alias columns.
    """

    def __init__(self, aliases: DataFrame, rules: Rules = COMPATIBLE):
        self._echo = rules.echo_single_part
        self._index = SubstringIndex(aliases, "alt_city_name", rules.wildcard_names)

    def substrings(
        self, df: DataFrame, text_col: str, within: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Join rows to the aliases contained in ``text_col``, with one row per occurrence."""
        return self._index.join(repartition_small_input(df), text_col, within)

    def parts(
        self, df: DataFrame, text_col: str, within: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Join rows to the aliases that equal a comma-separated part of ``text_col``."""
        conditions = [F.col("token") == F.col("alt_city_name")]
        conditions += [
            F.col(left) == F.col(right) for left, right in (within or {}).items()
        ]
        parts = explode_parts(df, F.col(text_col), self._echo)
        return parts.join(self._lookup(self._index.needles), conditions).drop("token")

    def first_words(
        self, df: DataFrame, key_col: str, text_col: str, country_col: str
    ) -> DataFrame:
        """Join rows to the aliases in ``text_col`` that are also candidates for their record.

        A record is all rows sharing a ``key_col`` value. An alias is a candidate if any of those
        rows is in the alias's country and contains its first word as a token. Candidates and
        substring matches are computed per row and then intersected, so a record with many rows
        costs no more than the same number of single-row records.
        """
        token_keys = ["token", "country_code"]
        first_token = first_word(F.col("alt_city_name"))
        alias_tokens = self._index.needles.select(
            first_token.alias("token"), "country_code"
        )
        candidates = (
            explode_words(df, F.col(text_col), self._echo)
            .select(key_col, "token", F.col(country_col).alias("country_code"))
            .join(self._lookup(alias_tokens), token_keys, "left_semi")
            .distinct()
        )
        # A 64-bit Bloom filter per record drops most non-candidate aliases before the shuffle.
        token_bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(*token_keys)
        )
        masks = candidates.groupBy(key_col).agg(F.bit_or(token_bit).alias("_mask"))
        substring_matches = (
            self._index.join(
                skew_join(repartition_small_input(df), masks, key_col), text_col
            )
            .withColumn("token", first_token)
            .filter(F.col("_mask").bitwiseAND(token_bit) != 0)
        )
        return skew_join(
            substring_matches, candidates, [key_col, *token_keys], "left_semi"
        ).drop("token", "_mask")

    def _lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Broadcast ``lookup_df`` if the index is small. It must be no larger than the index."""
        return broadcast_if_small(lookup_df, self._index.size_bytes)


@dataclass(frozen=True)
class Gazetteer:
    """The country, city and alias tables, with the rules for matching text against them."""

    countries: DataFrame
    cities: DataFrame
    aliases: DataFrame
    rules: Rules = COMPATIBLE

    @classmethod
    def read(cls, inputs: Inputs, rules: Rules = COMPATIBLE) -> Gazetteer:
        """Validate and load the gazetteer tables from ``inputs``."""
        table_names = ("countries", "cities", "cities_alt_names")
        inputs.check(table_names)
        return cls(*[inputs[name] for name in table_names], rules)

    @cached_property
    def contenders(self) -> AliasMatcher:
        """A matcher over aliases deduplicated by name and country, keeping the lowest city id."""
        grouped_aliases = self.aliases.groupBy(
            "alt_city_name", "country_code", "country_code3"
        )
        return AliasMatcher(
            grouped_aliases.agg(F.min("city_id").alias("city_id")), self.rules
        )

    @cached_property
    def register_country(self) -> Row | None:
        """The ``countries`` row for the register's country, or None if it is missing."""
        return self.countries.filter(F.col("country_code") == REGISTER_COUNTRY).first()

    def locate(self, matches: DataFrame) -> DataFrame:
        """Add ``city`` and the country columns; a match with an unlisted city or code is lost."""
        cities = self.cities.withColumnRenamed("city_name", "city")
        matches_with_city = matches.drop("country_code3").join(cities, "city_id")
        return matches_with_city.join(self.countries, "country_code")

    def in_register_country(self, df: DataFrame) -> DataFrame:
        """Add the register's country columns. Return no rows if that country is missing."""
        country = self.register_country
        country_columns = {
            field.name: F.lit(country[field.name] if country else None).cast(
                field.dataType
            )
            for field in self.countries.schema
        }
        return df.withColumns(country_columns).filter(F.lit(country is not None))
