"""Shared warehouse constants and the two rule sets that a build can use."""

from __future__ import annotations

from dataclasses import dataclass

# Values of the ``source`` column. Every other non-null source is a leak.
OWNERSHIP_SOURCE = "openownership"
REGISTER_SOURCE = "cyprus"
PUBLIC_SOURCES = (OWNERSHIP_SOURCE, REGISTER_SOURCE)

# The country covered by the company register.
REGISTER_COUNTRY = "CY"

# Endpoint types that represent places. Any other type, including null, references ``nodes``.
PLACE_TYPES = ("address", "city", "country")


@dataclass(frozen=True)
class Rules:
    """Options that control how the warehouse is built.

    Attributes:
        name: The rule set name, recorded with each persisted table.
        echo_single_part: Also try matching a string with no comma without its first character.
        wildcard_names: Interpret ``%``, ``_`` and backslash in place names as ``LIKE`` does.
        ids_cross_sources: Join on equal ids even when they come from different sources.
        commas_in_unresolved: Store unresolved ownership addresses with spaces replaced by commas.
        null_part_voids_address: Set a register address to null if any of its parts is null.
        strip_of_anywhere: Remove ``_of`` anywhere in a leak label, not only as a suffix.
        later_edges_displace: Place edges and ownership edges each overwrite their slice of the
            edge table instead of appending to it.
        officer_label: The label of the edge from a register company to an officer.
    """

    name: str
    echo_single_part: bool
    wildcard_names: bool
    ids_cross_sources: bool
    commas_in_unresolved: bool
    null_part_voids_address: bool
    strip_of_anywhere: bool
    later_edges_displace: bool
    officer_label: str


# Reproduces the output that consumers of an existing SQL-built warehouse expect, quirks included.
COMPATIBLE = Rules(
    name="compatible",
    echo_single_part=True,
    wildcard_names=True,
    ids_cross_sources=True,
    commas_in_unresolved=True,
    null_part_voids_address=True,
    strip_of_anywhere=True,
    later_edges_displace=True,
    officer_label="owner/control",
)

# Avoids dropping records, corrupting strings and joining across unrelated sources.
CORRECTED = Rules(
    name="corrected",
    echo_single_part=False,
    wildcard_names=False,
    ids_cross_sources=False,
    commas_in_unresolved=False,
    null_part_voids_address=False,
    strip_of_anywhere=False,
    later_edges_displace=False,
    officer_label="own/control",
)
