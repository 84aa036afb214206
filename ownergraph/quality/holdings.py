"""Data quality checks for reported shareholdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.plans.holdings import get_current_holdings
from ownergraph.sources.inputs import Inputs


def find_impossible_shares(holdings: DataFrame, tolerance_pct: float = 0) -> DataFrame:
    """Find companies with a share outside 0-100%, or whose valid shares sum to more than 100%.

    Shares are summed exactly, to six decimal places. ``tolerance_pct`` allows for rounding in
    filings, such as three shares of 33.34.
    """
    share = F.col("share_pct")
    valid_share = F.when(share.between(0, 100), share).cast("decimal(9,6)")
    return (
        holdings.groupBy("company_id")
        .agg(
            F.count("*").alias("holders"),
            (F.count(share) - F.count(valid_share)).alias("out_of_range"),
            F.zeroifnull(F.sum(valid_share)).alias("total_pct"),
        )
        .filter(
            (F.col("out_of_range") > 0) | (F.col("total_pct") - 100 > tolerance_pct)
        )
        .withColumn("total_pct", F.col("total_pct").cast("double"))
    )


def impossible_share_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report companies with inconsistent current shares, which distort indirect ownership."""
    holdings = get_current_holdings(Inputs(spark, input_dir)["ownership_relationships"])
    return cast_ids_to_string(find_impossible_shares(holdings))
