"""Shared helpers for supervised models: train/test splitting, fitting and scoring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def split_by_id(id_column: str, is_labelled: Column) -> Column:
    """Assign ``train``, ``test`` or ``unlabelled``. The train/test split is deterministic by id."""
    is_holdout = F.col(id_column) % HOLDOUT_MODULUS == 0
    return (
        F.when(~is_labelled, "unlabelled").when(is_holdout, "test").otherwise("train")
    )


def fit_and_score(
    df: DataFrame,
    fit_predict: Callable[[DataFrame, DataFrame], DataFrame],
    score_column: str,
) -> DataFrame:
    """Fit a binary classifier on the train ``split`` and add P(``label`` = 1) as ``score_column``.

    ``fit_predict(train, df)`` fits a model and adds ``probability`` to ``df``. If the training set
    lacks either class, fitting is skipped and all rows get the base rate (0.5 if the set is empty).
    """
    train = df.filter(F.col("split") == "train")
    base_rate = train.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return df.withColumn(
            score_column, F.lit(0.5 if base_rate is None else base_rate)
        )
    return fit_predict(train, df).select(
        *df.columns, F.round("probability", 9).alias(score_column)
    )
