"""Classify and normalise relationship labels and edge endpoint types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ownergraph.rules import PLACE_TYPES, PUBLIC_SOURCES, Rules


def is_leak(source: Column) -> Column:
    """Return whether a source is a leak dataset, or null if the source is null."""
    return ~source.isin(*PUBLIC_SOURCES)


def is_same_identity_label(label: Column) -> Column:
    """Return whether a leak label marks both endpoints as the same party; false if it is null."""
    return label.isNotNull() & (label.contains("same") | label.contains("similar"))


def to_warehouse_label(label: Column, rules: Rules) -> Column:
    """Normalise a leak label for the edge table: ``same``, or the label without ``_of``."""
    if rules.strip_of_anywhere:
        stripped_label = F.replace(label, F.lit("_of"))
    else:
        stripped_label = F.regexp_replace(label, r"_of\z", "")
    return F.when(is_same_identity_label(label), "same").otherwise(stripped_label)


def vertex_kind(endpoint_type: Column) -> Column:
    """Map an edge endpoint type to its vertex table: a place type, or ``node``."""
    return F.when(endpoint_type.isin(*PLACE_TYPES), endpoint_type).otherwise("node")
