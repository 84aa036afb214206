"""Compute structural role embeddings for parties and find their nearest neighbours.

A party's features are its edge counts by kind, plus the same features averaged over its
neighbours (after Henderson et al., "It's who you know", KDD 2011). PCA reduces these to a
low-dimensional vector. Two parties can therefore be similar without being connected, such as two
nominees from different leaks.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.labels import vertex_kind
from ownergraph.operators.joins import skew_join
from ownergraph.operators.neighbours import find_nearest_neighbours
from ownergraph.operators.ranking import top_per_group
from ownergraph.plans.edges import START, TARGET
from ownergraph.plans.warehouse import Graph
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize, save

# Edge kinds used as party features, as (direction, neighbour type) pairs.
EDGE_KINDS = (
    ("to", "entity"),
    ("to", "officer"),
    ("to", "address"),
    ("to", "country"),
    ("from", "entity"),
    ("from", "officer"),
    ("from", "intermediary"),
)


def build_party_features(graph: Graph) -> DataFrame:
    """Build ``features`` for each non-isolated node: its log edge counts and neighbour averages."""
    endpoints = F.stack(
        F.lit(2),
        *(START.id, START.type, F.lit("to"), TARGET.id, TARGET.type),
        *(TARGET.id, TARGET.type, F.lit("from"), START.id, START.type),
    )
    adjacency = materialize(
        graph.relations.dropna(subset=[START.id, TARGET.id])
        .select(
            endpoints.alias(
                "node_id", "own_type", "direction", "other_id", "other_type"
            )
        )
        .filter(vertex_kind(F.col("own_type")) == "node")
        .drop("own_type")
        .distinct()
    )
    counts = {"edges": F.count("*")}
    for direction, other_type in EDGE_KINDS:
        matches_kind = (F.col("direction") == direction) & (
            F.col("other_type") == other_type
        )
        counts[f"{direction}_{other_type}"] = F.count_if(matches_kind)
    node_features = materialize(
        adjacency.groupBy("node_id").agg(
            *[F.log1p(n).alias(name) for name, n in counts.items()]
        )
    )
    neighbour_features = (
        adjacency.filter(vertex_kind(F.col("other_type")) == "node")
        .join(node_features.withColumnRenamed("node_id", "other_id"), "other_id")
        .groupBy("node_id")
        .agg(*[F.avg(name).alias(f"around_{name}") for name in counts])
    )
    combined = node_features.join(neighbour_features, "node_id", "left").fillna(0.0)
    features = array_to_vector(F.array(*combined.drop("node_id").columns))
    return combined.select("node_id", features.alias("features"))


def embed_parties(graph: Graph, dimensions: int = 8) -> DataFrame:
    """Compute the role embedding ``vector`` for each non-isolated node."""
    features = save(build_party_features(graph))
    if features.count < 2:
        return features.rows.select(
            "node_id", F.lit([0.0] * dimensions).alias("vector")
        )
    pca = PCA(k=dimensions, inputCol="features", outputCol="components").fit(
        features.rows
    )
    vector = F.transform(vector_to_array("components"), lambda x: F.round(x, 3))
    return pca.transform(features.rows).select("node_id", vector.alias("vector"))


def find_similar_parties(graph: Graph, top: int = 5) -> DataFrame:
    """Find each non-isolated party's ``top`` nearest parties of the same type by embedding.

    Parties with identical vectors are grouped into one role, and the search runs over roles. Only
    the first ``top + 1`` parties by id in each role are needed as candidates.
    """
    parties = materialize(
        embed_parties(graph)
        .join(graph.nodes, "node_id")
        .select("node_id", "vector", F.coalesce("node_type", F.lit("")).alias("block"))
    )
    roles = materialize(
        parties.groupBy("block", "vector").agg(F.min("node_id").alias("id"))
    )
    members = materialize(
        skew_join(parties, roles, ["block", "vector"]).select("id", "node_id")
    )
    representatives = top_per_group(
        members, ["id"], ["node_id"], top + 1, "place"
    ).drop("place")

    self_pairs = roles.select(
        "id", F.col("id").alias("neighbour"), F.lit(0.0).alias("distance")
    )
    candidates = find_nearest_neighbours(roles, top).unionByName(self_pairs)
    candidates = skew_join(
        candidates, representatives.toDF("neighbour", "similar_node_id"), "neighbour"
    )
    entry = F.struct(F.round("distance", 6).alias("distance"), "similar_node_id")
    top_candidates = (
        top_per_group(
            candidates, ["id"], ["distance", "similar_node_id"], top + 1, "place"
        )
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(entry)).alias("closest"))
    )
    neighbours = F.filter("closest", lambda x: x["similar_node_id"] != F.col("node_id"))
    ranked = F.posexplode(F.slice(neighbours, 1, top)).alias("place", "other")
    rank = (F.col("place") + 1).alias("similarity_rank")
    pairs = skew_join(members, top_candidates, "id").select("node_id", ranked)
    return pairs.select("node_id", "other.similar_node_id", "other.distance", rank)


def similar_parties_by_network(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five parties with the most similar structural role for each party."""
    return find_similar_parties(Graph.derive(Inputs(spark, input_dir)))
