"""The multi-pass matching cascade shared by all address datasets.

A record consists of all rows with the same ``source_address_id``. Each pass generates candidate
cities for the unresolved records and resolves each record to its best candidate. If that
candidate's city or country is missing from the gazetteer, the record moves to the next pass without
trying lower-ranked candidates. Rows unresolved after both passes get at most a country.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.operators.ranking import first_per_group
from ownergraph.plans.gazetteer import AliasMatcher, Gazetteer, alias_preference_order
from ownergraph.sources.schemas import ADDRESSES
from ownergraph.sources.scratch import materialize

RECORD_ID = "source_address_id"
RESOLVED_COLUMNS = (*ADDRESSES.names[1:], "match_pass")
FALLBACK_PASS = 3


@dataclass
class AddressFeed(ABC):
    """One dataset's addresses and the strategy for matching them against the gazetteer.

    Feeds with the same gazetteer share its matcher, which is built when the first feed is created.
    """

    raw: DataFrame
    gazetteer: Gazetteer
    match: AliasMatcher = field(init=False)

    # The columns of ``raw`` that hold a record's id and the text to be searched.
    id_column: ClassVar[str]
    text_column: ClassVar[str]

    def __post_init__(self) -> None:
        self.match = self.gazetteer.contenders

    @abstractmethod
    def records(self) -> DataFrame:
        """Select ``RECORD_ID``, ``source``, ``address`` and any other columns the passes need."""

    @abstractmethod
    def first_pass(self, df: DataFrame) -> DataFrame:
        """Match rows to candidate aliases using the dataset's most reliable method."""

    @abstractmethod
    def second_pass(self, df: DataFrame) -> DataFrame:
        """Find candidates for the records unresolved after the first pass."""

    @abstractmethod
    def fall_back(self, df: DataFrame) -> DataFrame:
        """Add the columns of ``countries`` to the rows unresolved after both passes."""

    def carry_over(self, df: DataFrame) -> DataFrame:
        """Select which unresolved rows continue to the second pass. Keeps all by default."""
        return df

    def parts_in_any_country(self, df: DataFrame) -> DataFrame:
        """Match comma-separated parts in any country. A match on any row applies to its record.

        The best (alias, row) pair is the best alias with the best row, so the two are selected
        independently to avoid a cross product.
        """
        text_column = self.text_column
        best_aliases = first_per_group(
            self.match.parts(df.select(RECORD_ID, text_column), text_column).drop(
                text_column
            ),
            [RECORD_ID],
            [*alias_preference_order(), F.asc_nulls_last("country_code")],
        )
        best_rows = first_per_group(
            df, [RECORD_ID], [F.asc_nulls_last("address"), F.asc_nulls_last("source")]
        )
        return best_aliases.join(best_rows, RECORD_ID)


def resolve(feed: AddressFeed) -> DataFrame:
    """Run the matching cascade on a feed and return the ``RESOLVED_COLUMNS``."""

    def resolve_candidates(candidates: DataFrame, match_pass: int) -> DataFrame:
        located = feed.gazetteer.locate(select_best_candidates(candidates))
        located = located.withColumn("match_pass", F.lit(match_pass))
        return materialize(located.select(*RESOLVED_COLUMNS))

    df = feed.records()
    first_matches = resolve_candidates(feed.first_pass(df), match_pass=1)
    df = materialize(feed.carry_over(df.join(first_matches, RECORD_ID, "left_anti")))
    second_matches = resolve_candidates(feed.second_pass(df), match_pass=2)
    unmatched = feed.fall_back(df.join(second_matches, RECORD_ID, "left_anti"))
    unmatched = unmatched.withColumn("match_pass", F.lit(FALLBACK_PASS))

    resolved = first_matches.unionByName(second_matches).unionByName(
        unmatched, allowMissingColumns=True
    )
    return resolved.select(*RESOLVED_COLUMNS)


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each record's preferred alias, breaking ties by address, country code and source."""
    tie_breakers = [
        F.asc_nulls_last(name) for name in ("address", "country_code", "source")
    ]
    return first_per_group(
        candidates, [RECORD_ID], [*alias_preference_order(), *tie_breakers]
    )
