"""Predict an address's country from its tokens to impute missing and invalid country codes.

The model is a sparse table of votes, with a few rows per token, applied with a join. With hundreds
of countries and millions of place names, a dense weight matrix would not fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownergraph.functions.text import tokenize_upper
from ownergraph.models.training import split_by_id
from ownergraph.operators.joins import skew_join
from ownergraph.operators.partitions import repartition_small_input
from ownergraph.operators.ranking import first_per_group
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize

# A token only votes for countries that account for at least this share of its addresses.
MIN_FEATURE_SHARE = 0.05
# Scale votes to integers so that their sums do not depend on aggregation order.
VOTE_SCALE = 1_000_000


def _extract_address_tokens(address_col: str) -> Column:
    """Extract distinct address tokens, replacing digits with 0 to capture postcode formats."""
    return F.array_distinct(tokenize_upper(F.regexp_replace(address_col, "[0-9]", "0")))


def fit_token_votes(train_df: DataFrame) -> DataFrame:
    """Fit a ``vote`` per token (``clue``) and ``country`` from ``address`` and ``country`` rows.

    A vote is the squared, smoothed share of the token's addresses that are in the country, so one
    discriminative token outweighs many common ones.
    """
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("clue")) + 0.5)
    return (
        train_df.select(
            F.explode(_extract_address_tokens("address")).alias("clue"), "country"
        )
        .groupBy("clue", "country")
        .count()
        .withColumn("share", share)
        .filter(F.col("share") >= MIN_FEATURE_SHARE)
        .select(
            "clue",
            "country",
            (F.col("share") ** 2 * VOTE_SCALE).cast("long").alias("vote"),
        )
    )


def predict_countries(addresses: DataFrame, countries: DataFrame) -> DataFrame:
    """Return ``split`` and ``predicted_code`` for every ownership address with non-null text."""
    join_condition = F.col("country") == F.col("country_code")
    split = split_by_id("statementid", F.col("country_code").isNotNull())
    dataset = materialize(
        repartition_small_input(addresses.dropna(subset="address"))
        .join(countries, join_condition, "left")
        .select("address_id", "address", "country", split.alias("split"))
    )
    train_df = dataset.filter(F.col("split") == "train")
    most_frequent = (
        train_df.groupBy("country").count().orderBy(F.desc("count"), "country").first()
    )
    default_country = F.lit(most_frequent.country if most_frequent else None).cast(
        "string"
    )

    tokens = dataset.select(
        "address_id", F.explode(_extract_address_tokens("address")).alias("clue")
    )
    vote_totals = (
        skew_join(tokens, materialize(fit_token_votes(train_df)), "clue")
        .groupBy("address_id", "country")
        .agg(F.sum("vote").alias("votes"))
    )
    predictions = first_per_group(
        vote_totals, ["address_id"], [F.desc("votes"), "country"]
    )
    return (
        dataset.select("address_id", "split")
        .join(predictions, "address_id", "left")
        .select(
            "address_id",
            "split",
            F.coalesce("country", default_country).alias("predicted_code"),
        )
    )


def predict_address_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the country of each ownership address from its text alone."""
    inputs = Inputs(spark, input_dir)
    return predict_countries(inputs["ownership_addresses"], inputs["countries"])
