"""Name-based classifiers for node type prediction and entity resolution."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.analytics.views import get_complete_leak_edges
from ownergraph.functions.labels import is_same_identity_label
from ownergraph.functions.text import folded_words, tokenize_upper
from ownergraph.models.training import fit_and_score, split_by_id
from ownergraph.operators.partitions import repartition_small_input
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize

NUM_NAME_FEATURES = 1 << 18


def predict_types(nodes: DataFrame) -> DataFrame:
    """Predict whether each named company, officer or untyped node is a company with naive Bayes."""
    node_type = F.col("node_type")
    tokens = tokenize_upper(F.col("node_name"))
    named_nodes = (
        repartition_small_input(nodes)
        .filter(F.col("node_name").isNotNull())
        .filter(node_type.isNull() | node_type.isin("entity", "officer"))
        .select(
            "node_id",
            split_by_id("node_id", node_type.isNotNull()).alias("split"),
            (node_type == "entity").cast("double").alias("label"),
            F.array_append(
                tokens, F.format_string("%d words", F.array_size(tokens))
            ).alias("terms"),
        )
    )
    scored = fit_and_score(named_nodes, _naive_bayes, "entity_probability")
    predicted_type = F.when(F.col("entity_probability") >= 0.5, "entity").otherwise(
        "officer"
    )
    return scored.drop("label", "terms").withColumn("predicted_type", predicted_type)


def _naive_bayes(train: DataFrame, rows: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_NAME_FEATURES
    )
    scored = (
        NaiveBayes()
        .fit(hashing_tf.transform(train))
        .transform(hashing_tf.transform(rows))
    )
    return scored.withColumn("probability", vector_to_array("probability")[1])


def build_related_name_pairs(relationships: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build name pairs for linked nodes of the same type, flagging same-identity relationships."""
    named_nodes = nodes.dropna(subset=["node_type", "node_name"]).select(
        "source", "source_node_id", "node_type", F.struct("node_id", "node_name")
    )
    return (
        get_complete_leak_edges(relationships)
        .join(
            named_nodes.toDF("sourceid", "src", "node_type", "one"), ["src", "sourceid"]
        )
        .join(
            named_nodes.toDF("sourceid", "dst", "node_type", "other"),
            ["dst", "sourceid", "node_type"],
        )
        .filter(F.col("one.node_id") != F.col("other.node_id"))
        .groupBy(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
        .agg(F.bool_or(is_same_identity_label(F.col("rel_type"))).alias("is_same"))
        .select("a.node_id", "b.node_id", "a.node_name", "b.node_name", "is_same")
        .toDF("node_id_a", "node_id_b", "name_a", "name_b", "is_same")
    )


def _similarity_features(a: Column, b: Column) -> Column:
    """Return the edit and Jaccard similarities of two token arrays, both symmetric, in [0, 1]."""

    def edit_similarity(left: Column, right: Column) -> Column:
        left = F.array_join(left, " ")
        right = F.array_join(right, " ")
        max_length = F.greatest(F.length(left), F.length(right), F.lit(1))
        return 1 - F.levenshtein(left, right) / max_length

    union_size = F.greatest(F.array_size(F.array_union(a, b)), F.lit(1))
    jaccard_score = F.array_size(F.array_intersect(a, b)) / union_size
    edit_score = F.greatest(
        edit_similarity(a, b), edit_similarity(F.sort_array(a), F.sort_array(b))
    )
    return F.array(edit_score, jaccard_score)


def score_same_identity(pairs: DataFrame) -> DataFrame:
    """Score ``build_related_name_pairs`` output using logistic regression on name similarity."""
    token_columns = {side: folded_words(F.col(f"name_{side}")) for side in "ab"}
    pair_features = materialize(
        pairs.withColumns(token_columns).select(
            "node_id_a",
            "node_id_b",
            "is_same",
            split_by_id("node_id_a", F.lit(True)).alias("split"),
            F.col("is_same").cast("double").alias("label"),
            _similarity_features(F.col("a"), F.col("b")).alias("likeness"),
        )
    )
    return fit_and_score(pair_features, _logistic_regression, "score").drop(
        "label", "likeness"
    )


def _logistic_regression(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Fit with MLlib, then score rows by applying the few coefficients as a column expression."""
    examples = train.withColumn("features", array_to_vector("likeness"))
    model = LogisticRegression(regParam=0.01, maxIter=30).fit(examples)
    terms = [
        float(weight) * F.col("likeness")[i]
        for i, weight in enumerate(model.coefficients)
    ]
    return rows.withColumn("probability", 1 / (1 + F.exp(-sum(terms, model.intercept))))


def predict_node_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify nodes as companies or officers by name to infer missing node types."""
    return predict_types(Inputs(spark, input_dir)["nodes"])


def predict_same_identity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train on the leaks' ``same`` relationships and score whether two names identify one party."""
    inputs = Inputs(spark, input_dir)
    return score_same_identity(
        build_related_name_pairs(inputs["leak_relationships"], inputs["nodes"])
    )
