"""Reports on nominees, shared boards and networks of professional officers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.analytics.views import (
    get_company_jurisdictions,
    get_person_company_pairs,
    get_officer_company_pairs,
)
from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.graph.bipartite import find_dense_core, propagate_labels
from ownergraph.operators.blocking import tiled_join
from ownergraph.operators.joins import skew_join
from ownergraph.operators.ranking import rank_descending
from ownergraph.plans.warehouse import Graph
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize


def rank_nominees(graph: Graph, min_seats: int = 10) -> DataFrame:
    """Rank officers with at least ``min_seats`` board seats within each source.

    Each row includes the officer's company and jurisdiction counts.
    """
    nominees = materialize(
        skew_join(
            get_officer_company_pairs(graph),
            get_company_jurisdictions(graph),
            "company",
            "left",
        )
        .groupBy(F.col("officer").alias("node_id"))
        .agg(
            F.count_distinct("company").alias("companies"),
            F.count_distinct("jurisdiction").alias("jurisdictions"),
        )
        .filter(F.col("companies") >= min_seats)
        .join(graph.nodes, "node_id")
        .select("node_id", "source", "node_name", "companies", "jurisdictions")
    )
    return rank_descending(nominees, ["source"], "companies", "source_rank")


def find_co_officer_pairs(appointments: DataFrame) -> DataFrame:
    """Find pairs of persons who share two or more companies, with their Jaccard similarity.

    Uses prefix filtering: of two shared companies, the one with the smaller board cannot be either
    person's largest. Each person's largest company is therefore excluded from the self-join and
    looked up only for the candidate pairs. Very large boards are still counted in full, without
    generating every pair of their members.
    """
    all_seats = materialize(
        get_person_company_pairs(appointments).toDF("person", "company")
    )
    board_sizes = all_seats.groupBy("company").agg(F.count("*").alias("board"))
    person_stats = materialize(
        skew_join(all_seats, board_sizes, "company")
        .groupBy("person")
        .agg(
            F.count("*").alias("seats"),
            F.max(F.struct("board", "company")).alias("largest"),
        )
        .filter(F.col("seats") > 1)
    )
    prefix_seats = materialize(
        all_seats.join(person_stats, "person")
        .filter(F.col("company") != F.col("largest.company"))
        .select("company", F.struct("largest", "person", "seats").alias("member"))
    )

    # Since ``one < other``, the self-join can only miss the largest company of ``one``.
    join_sides = [prefix_seats.toDF("company", side) for side in ("one", "other")]
    pairs = (
        tiled_join(*join_sides, ["company"])
        .filter(F.col("one") < F.col("other"))
        .groupBy("one", "other")
        .count()
        .withColumns(
            {"person": F.col("other.person"), "company": F.col("one.largest.company")}
        )
    )
    pairs = skew_join(
        pairs, all_seats.withColumn("also", F.lit(1)), ["person", "company"], "left"
    )
    shared_count = F.col("count") + F.coalesce("also", F.lit(0))
    return pairs.filter(shared_count > 1).select(
        F.least("one.person", "other.person").alias("person_a"),
        F.greatest("one.person", "other.person").alias("person_b"),
        shared_count.alias("shared_companies"),
        (
            shared_count / (F.col("one.seats") + F.col("other.seats") - shared_count)
        ).alias("overlap"),
    )


def _set_digest(col_name: str) -> Column:
    """Build an order-independent set hash by summing 240 bits of each SHA-256, in four chunks."""
    digest = F.sha2(F.col(col_name).cast("string"), 256)
    chunks = [
        F.conv(F.substring(digest, start, 15), 16, 10) for start in (1, 16, 31, 46)
    ]
    return F.array(*[F.sum(chunk.cast("decimal(28,0)")) for chunk in chunks])


def group_identical_boards(appointments: DataFrame) -> DataFrame:
    """Group companies that have identical boards of two or more persons.

    Boards are compared by an additive hash, which avoids collecting their members into one row.
    """
    boards = materialize(
        get_person_company_pairs(appointments)
        .groupBy("registration_no")
        .agg(F.count("*").alias("board_size"), _set_digest("person_id").alias("board"))
        .filter(F.col("board_size") > 1)
    )
    groups = (
        boards.groupBy("board")
        .agg(
            F.min("registration_no").alias("group_id"), F.count("*").alias("group_size")
        )
        .filter(F.col("group_size") > 1)
    )
    columns = ["registration_no", "group_id", "board_size", "group_size"]
    return skew_join(boards, groups, "board").select(columns)


def find_register_core(
    appointments: DataFrame, min_person_seats: int = 5, min_company_seats: int = 2
) -> DataFrame:
    """Find the k-core of the person-company graph, with a separate minimum degree for each side."""
    all_seats = materialize(get_person_company_pairs(appointments).toDF("src", "dst"))

    def count_seats(edges: DataFrame, output_col: str) -> DataFrame:
        members = F.stack(F.lit(2), F.lit("person"), "src", F.lit("company"), "dst")
        by_member = edges.select(members.alias("kind", "member_id")).groupBy(
            "kind", "member_id"
        )
        return by_member.agg(F.count("*").alias(output_col))

    core_counts = count_seats(
        find_dense_core(all_seats, min_person_seats, min_company_seats), "core_seats"
    )
    return core_counts.join(count_seats(all_seats, "all_seats"), ["kind", "member_id"])


def find_communities(appointments: DataFrame, iterations: int = 10) -> DataFrame:
    """Assign persons and companies to communities by label propagation.

    Each row includes the community's id, which is a person's id, and its size.
    """
    all_seats = materialize(get_person_company_pairs(appointments).toDF("src", "dst"))
    members = materialize(
        propagate_labels(all_seats, iterations).select(
            F.when(F.col("side") == "src", "person").otherwise("company").alias("kind"),
            F.col("id").alias("member_id"),
            F.col("label").alias("community_id"),
        )
    )
    sizes = members.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return skew_join(members, sizes, "community_id").select(
        *members.columns, "community_size"
    )


def nominee_officers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank likely nominee officers by the number of companies they serve."""
    return rank_nominees(Graph.derive(Inputs(spark, input_dir), with_addresses=False))


def co_officer_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of register officers who serve in two or more of the same companies."""
    return cast_ids_to_string(
        find_co_officer_pairs(Inputs(spark, input_dir)["register_persons"])
    )


def identical_boards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group register companies with identical officers, an indicator of shelf companies."""
    return cast_ids_to_string(
        group_identical_boards(Inputs(spark, input_dir)["register_persons"])
    )


def nominee_network_core(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the register's dense core of professional officers and the companies they share."""
    return cast_ids_to_string(
        find_register_core(Inputs(spark, input_dir)["register_persons"])
    )


def network_communities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect communities of officers and companies in the register."""
    return cast_ids_to_string(
        find_communities(Inputs(spark, input_dir)["register_persons"])
    )
