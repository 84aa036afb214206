"""Build typed edges from the relationships, addresses and jurisdictions of each dataset.

Each edge endpoint has three columns: warehouse id, source system id and type.
The edge builders return all columns of the edge table except ``rel_id``.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.labels import is_leak, to_warehouse_label
from ownergraph.operators.joins import (
    broadcast_if_small,
    estimate_row_bytes,
    skew_join,
    union_all,
)
from ownergraph.operators.substring import SubstringIndex
from ownergraph.plans.gazetteer import Gazetteer
from ownergraph.rules import OWNERSHIP_SOURCE, REGISTER_SOURCE, Rules
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.schemas import RELATION_TEXT_LIMITS, RELATIONS, SOURCE_ID
from ownergraph.sources.scratch import save
from ownergraph.sources.tables import Table

EDGE_COLUMNS = tuple(RELATIONS.names[1:])
# The edge table is partitioned by dataset and label category.
_DATASETS = (OWNERSHIP_SOURCE, REGISTER_SOURCE, "leaks")
_PLACE_LABELS = ("city", "country")


class EndpointColumns(NamedTuple):
    """Column names for one endpoint of an edge."""

    id: str
    source_id: str
    type: str


START = EndpointColumns("rel_source_id", "source_rel_source_id", "rel_source_type")
TARGET = EndpointColumns("rel_target_id", "source_rel_target_id", "rel_target_type")


class EdgeSlice(NamedTuple):
    """A subset of edges selected by ``source``, ``labels`` or both."""

    source: str | None = None
    labels: tuple[str, ...] = ()

    def holds(self) -> Column:
        """Return the slice predicate. A null source or label never matches a filter on it."""
        matches_source = (
            F.lit(True) if self.source is None else F.col("source") == self.source
        )
        matches_label = (
            F.col("rel_type").isin(*self.labels) if self.labels else F.lit(True)
        )
        return (matches_source & matches_label).eqNullSafe(True)

    def parts_outside(self) -> list[str]:
        """Return the ``edge_table`` partitions that cannot contain edges in this slice."""
        slice_dataset = self.source if self.source in (None, *_DATASETS) else "leaks"
        slice_categories = {
            "places" if label in _PLACE_LABELS else "links" for label in self.labels
        }
        return [
            f"{dataset}_{category}"
            for dataset, category in product(_DATASETS, ("places", "links"))
            if slice_dataset not in (None, dataset)
            or slice_categories
            and category not in slice_categories
        ]


PLACE_SLICE = EdgeSlice(labels=_PLACE_LABELS)
OWNERSHIP_SLICE = EdgeSlice(source=OWNERSHIP_SOURCE)


def edge_table(spark: SparkSession, path: str) -> Table:
    """Return an edge table partitioned so that a slice can be reloaded without a full scan."""
    dataset = F.when(F.col("source").isin(*_DATASETS), F.col("source")).otherwise(
        "leaks"
    )
    category = F.when(PLACE_SLICE.holds(), "places").otherwise("links")
    return Table(spark, path, part=F.concat_ws("_", dataset, category))


def node_vertices(nodes: DataFrame) -> DataFrame:
    """Convert companies and people to vertices: ``source``, ``source_id``, ``id`` and ``type``."""
    return nodes.select("source", "source_node_id", "node_id", "node_type").toDF(
        "source", "source_id", "id", "type"
    )


def address_vertices(addresses: DataFrame) -> DataFrame:
    """Convert address table rows to vertices."""
    return addresses.select(
        "source", "source_address_id", "address_id", F.lit("address")
    ).toDF("source", "source_id", "id", "type")


def leak_vertices(nodes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Union the leak node and address vertices, with ``origin`` identifying the input table."""
    return (
        node_vertices(nodes)
        .withColumn("origin", F.lit("node"))
        .unionByName(address_vertices(addresses).withColumn("origin", F.lit("address")))
        .filter(is_leak(F.col("source")))
    )


def find_duplicate_vertex_keys(vertices: DataFrame) -> DataFrame:
    """Find duplicate (source, source_id) keys in ``leak_vertices``, which cause join fan-out."""
    return (
        vertices.filter(F.col("source_id").isNotNull())
        .groupBy("source", "source_id")
        .agg(
            F.count_if(F.col("origin") == "node").alias("node_rows"),
            F.count_if(F.col("origin") == "address").alias("address_rows"),
        )
        .filter(F.col("node_rows") + F.col("address_rows") > 1)
    )


def resolve_endpoint(
    edges: DataFrame,
    endpoint: EndpointColumns,
    vertices: DataFrame,
    how: str = "inner",
    by_source: bool = False,
) -> DataFrame:
    """Join vertices on ``endpoint.source_id`` to add ``endpoint.id`` and ``endpoint.type``.

    An edge appears once per matching vertex. ``by_source`` adds ``source`` to the join key.
    """
    extra_join_keys = ["source"] if by_source else []
    lookup = vertices.select(*extra_join_keys, *EndpointColumns._fields).toDF(
        *extra_join_keys, *endpoint
    )
    return edges.join(lookup, [endpoint.source_id, *extra_join_keys], how)


def build_leak_relationship_edges(
    relationships: DataFrame, vertices: DataFrame, rules: Rules
) -> DataFrame:
    """Convert leak relationships to edges. Unmatched endpoints have a null id and type."""
    edges = relationships.select(
        F.col("node_id_start").alias(START.source_id),
        F.col("node_id_end").alias(TARGET.source_id),
        to_warehouse_label(F.col("rel_type"), rules).alias("rel_type"),
        F.col("sourceid").alias("source"),
    )
    for endpoint in (START, TARGET):
        edges = resolve_endpoint(edges, endpoint, vertices, "left", by_source=True)
    return edges.select(*EDGE_COLUMNS)


def build_place_edges(addresses: DataFrame) -> DataFrame:
    """Build edges from each address to its city and its country, skipping null place ids."""
    stacked_places = F.stack(
        F.lit(2), F.lit("city"), "city_id", F.lit("country"), "country_id"
    )
    edges = addresses.select(
        F.col("address_id").alias(START.id),
        F.col("source_address_id").alias(START.source_id),
        F.lit("address").alias(START.type),
        "source",
        stacked_places.alias("rel_type", "place_id"),
    ).filter(F.col("place_id").isNotNull())
    return _with_place_target(edges, "place_id", F.col("rel_type")).select(
        *EDGE_COLUMNS
    )


def build_leak_jurisdiction_edges(
    jurisdictions: DataFrame, nodes: DataFrame, countries: DataFrame, rules: Rules
) -> DataFrame:
    """Link each leak entity once to every country whose code or name is in its jurisdiction."""
    country_terms = countries.select(
        "country_id",
        _stack_code_and_name("country_code3", "country_name").alias(
            "spelt_as", "spelling"
        ),
    )
    jurisdiction_texts = jurisdictions.filter(
        F.col("feed").isin("entity", "other")
    ).select(
        F.col("source_node_id").alias(START.source_id),
        F.col("sourceid").alias("source"),
        "feed",
        _stack_code_and_name("jurisdiction", "jurisdiction_description").alias(
            "field", "text"
        ),
    )
    # Jurisdiction text has low cardinality, so search each distinct value only once.
    index = SubstringIndex(country_terms, "spelling", rules.wildcard_names)
    matches = index.join(
        jurisdiction_texts.select("field", "text").distinct(),
        "text",
        {"field": "spelt_as"},
    )
    matches = matches.select("field", "text", "country_id")
    # Measure the matches, or Spark treats them as the larger side and broadcasts all entities.
    saved_matches = save(matches, size=F.sum(estimate_row_bytes(matches)))
    entity_countries = (
        skew_join(
            jurisdiction_texts,
            broadcast_if_small(saved_matches.rows, saved_matches.metrics["size"]),
            ["field", "text"],
        )
        .select(START.source_id, "source", "feed", "country_id")
        .distinct()
    )
    edges = resolve_endpoint(
        entity_countries, START, node_vertices(nodes), by_source=True
    )
    return _to_jurisdiction_edges(
        edges.filter(F.col(START.type) == F.col("feed")), F.col("source")
    )


def ownership_parties(nodes: DataFrame) -> DataFrame:
    """Return the node vertices from the ownership source."""
    return node_vertices(nodes).filter(F.col("source") == OWNERSHIP_SOURCE)


def resolve_statement_parties(
    statements: DataFrame, parties: DataFrame, how: str
) -> DataFrame:
    """Add both endpoints, the edge label and the source to each ownership statement."""
    edges = statements.withColumns(
        {
            START.source_id: F.col("subject_statement_id"),
            TARGET.source_id: F.col("interest_statement_id"),
        }
    )
    for endpoint in (START, TARGET):
        edges = resolve_endpoint(edges, endpoint, parties, how)
    label = F.when(F.col(START.type) != F.col(TARGET.type), "own/control").otherwise(
        "other"
    )
    return edges.withColumns({"rel_type": label, "source": F.lit(OWNERSHIP_SOURCE)})


def build_ownership_edges(
    inputs: Inputs, addresses: DataFrame, gazetteer: Gazetteer
) -> DataFrame:
    """Build edges from companies to holders and jurisdictions, and from parties to addresses."""
    source = F.lit(OWNERSHIP_SOURCE)
    parties = ownership_parties(inputs["nodes"])
    holder_edges = resolve_statement_parties(
        inputs["ownership_relationships"], parties, "inner"
    )

    address_lookup = _filter_vertices_by_source(
        OWNERSHIP_SOURCE, address_vertices(addresses), gazetteer.rules
    )
    party_addresses = parties.select(*EndpointColumns._fields, "source_id").toDF(
        *START, TARGET.source_id
    )

    company_countries = (
        inputs["entity_jurisdictions"]
        .filter(F.col("feed") == "statement")
        .join(gazetteer.countries, F.col("jurisdiction") == F.col("country_code"))
        .select(F.col("source_node_id").alias(START.source_id), "country_id")
    )
    companies = parties.withColumn("type", F.lit("entity"))
    return union_all(
        [
            holder_edges.select(*EDGE_COLUMNS),
            _to_labelled_edges(
                resolve_endpoint(party_addresses, TARGET, address_lookup),
                "address",
                source,
            ),
            _to_jurisdiction_edges(
                resolve_endpoint(company_countries, START, companies), source
            ),
        ]
    )


def build_register_edges(
    inputs: Inputs, addresses: DataFrame, gazetteer: Gazetteer
) -> DataFrame:
    """Build edges from register companies to their officers, address and the register's country."""
    rules = gazetteer.rules
    source = F.lit(REGISTER_SOURCE)
    parties = _filter_vertices_by_source(
        REGISTER_SOURCE, node_vertices(inputs["nodes"]), rules
    )
    companies = _filter_vertices_by_type(parties, "entity")
    officers = _filter_vertices_by_type(parties, "officer")
    address_lookup = _filter_vertices_by_source(
        REGISTER_SOURCE, address_vertices(addresses), rules
    )

    def build_company_edges(table_name: str, target_col: str) -> DataFrame:
        edges = inputs[table_name].select("registration_no", target_col)
        return resolve_endpoint(
            edges.toDF(START.source_id, TARGET.source_id), START, companies
        )

    officer_edges = build_company_edges("register_persons", "person_id")
    address_edges = build_company_edges("register_organisations", "address_seq_no")
    return union_all(
        [
            _to_labelled_edges(
                resolve_endpoint(officer_edges, TARGET, officers),
                rules.officer_label,
                source,
            ),
            _to_labelled_edges(
                resolve_endpoint(address_edges, TARGET, address_lookup),
                "address",
                source,
            ),
            _to_jurisdiction_edges(
                gazetteer.in_register_country(address_edges), source
            ),
        ]
    )


def build_all_edges(
    inputs: Inputs, addresses: DataFrame, gazetteer: Gazetteer
) -> DataFrame:
    """Build the edges of all datasets, including those that exceed column length limits."""
    rules, nodes = gazetteer.rules, inputs["nodes"]
    leak_edges = build_leak_relationship_edges(
        inputs["leak_relationships"], leak_vertices(nodes, addresses), rules
    )
    jurisdiction_edges = build_leak_jurisdiction_edges(
        inputs["entity_jurisdictions"], nodes, gazetteer.countries, rules
    )

    def add_slice(
        edges: DataFrame, new_edges: DataFrame, edge_slice: EdgeSlice
    ) -> DataFrame:
        if rules.later_edges_displace:
            edges = edges.filter(~edge_slice.holds())
        return edges.unionByName(new_edges)

    edges = add_slice(
        leak_edges, build_place_edges(addresses), PLACE_SLICE
    ).unionByName(jurisdiction_edges)
    edges = add_slice(
        edges, build_ownership_edges(inputs, addresses, gazetteer), OWNERSHIP_SLICE
    )
    return edges.unionByName(build_register_edges(inputs, addresses, gazetteer))


def first_oversized_column() -> Column:
    """Return the name of the first column that exceeds its edge table length limit, or null."""
    limits = RELATION_TEXT_LIMITS.items()
    return F.coalesce(*[F.when(F.length(name) > limit, name) for name, limit in limits])


def _filter_vertices_by_source(
    source: str, vertices: DataFrame, rules: Rules
) -> DataFrame:
    return (
        vertices
        if rules.ids_cross_sources
        else vertices.filter(F.col("source") == source)
    )


def _filter_vertices_by_type(vertices: DataFrame, vertex_type: str) -> DataFrame:
    """Filter vertices by type. Making ``type`` a literal lets downstream filters prune joins."""
    return vertices.filter(F.col("type") == vertex_type).withColumn(
        "type", F.lit(vertex_type)
    )


def _stack_code_and_name(code_col: str, name_col: str) -> Column:
    return F.stack(F.lit(2), F.lit("code"), code_col, F.lit("name"), name_col)


def _to_labelled_edges(edges: DataFrame, label: str, source: Column) -> DataFrame:
    return edges.withColumns({"rel_type": F.lit(label), "source": source}).select(
        *EDGE_COLUMNS
    )


def _with_place_target(
    edges: DataFrame, place_id_col: str, place_type: Column
) -> DataFrame:
    """Set the edge target to a city or country, reusing its warehouse id as the source id."""
    place_id = F.col(place_id_col)
    return edges.withColumns(
        {
            TARGET.id: place_id,
            TARGET.source_id: place_id.cast(SOURCE_ID),
            TARGET.type: place_type,
        }
    )


def _to_jurisdiction_edges(edges: DataFrame, source: Column) -> DataFrame:
    return _to_labelled_edges(
        _with_place_target(edges, "country_id", F.lit("country")),
        "jurisdiction",
        source,
    )
