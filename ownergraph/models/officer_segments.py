"""Segment register officers into one-company directors, professionals and mass nominees."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.functions.ids import cast_ids_to_string
from ownergraph.functions.times import utc_epoch_day
from ownergraph.operators.joins import skew_join
from ownergraph.sources.inputs import Inputs
from ownergraph.sources.scratch import materialize, save

FEATURE_COLUMNS = ["companies", "addresses", "active_days"]
# Minimum and maximum k-means runs. After the minimum, stop once a run has no empty clusters.
FEWEST_STARTS, MOST_STARTS = 3, 30


def profile_officers(appointments: DataFrame, organisations: DataFrame) -> DataFrame:
    """Count the distinct companies, company addresses and appointment days for each person."""
    appointments = appointments.dropna(subset=["person_id", "registration_no"])
    activity = appointments.groupBy("person_id").agg(
        F.count_distinct("registration_no").alias("companies"),
        F.count_distinct(utc_epoch_day("appointed_at")).alias("active_days"),
    )
    person_companies = appointments.select("person_id", "registration_no").distinct()
    company_addresses = (
        organisations.select("registration_no", "address_seq_no").dropna().distinct()
    )
    address_counts = (
        skew_join(person_companies, company_addresses, "registration_no")
        .groupBy("person_id")
        .agg(F.count_distinct("address_seq_no").alias("addresses"))
    )
    profiles = activity.join(address_counts, "person_id", "left").fillna(
        0, ["addresses"]
    )
    return profiles.select("person_id", *FEATURE_COLUMNS)


def segment_profiles(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign a ``segment`` using k-means on log-scaled features; segment 0 is the least active.

    Identical profiles are aggregated into one weighted point, so the training set grows much more
    slowly than the register.
    """
    profiles = materialize(profiles)
    features = array_to_vector(
        F.array(*[F.log1p(column) for column in FEATURE_COLUMNS])
    )
    profile_counts = (
        profiles.groupBy(FEATURE_COLUMNS).count().sortWithinPartitions(FEATURE_COLUMNS)
    )
    points = save(profile_counts.withColumn("features", features))
    if points.count < 2:
        return profiles.withColumn("segment", F.lit(0))

    model = _fit_best_kmeans(points.rows, min(num_segments, points.count))
    activity = [
        (centre.sum(), index) for index, centre in enumerate(model.clusterCenters())
    ]
    segment = F.lit([sorted(activity).index(entry) for entry in activity])[
        F.col("prediction")
    ]
    assignments = model.transform(points.rows).select(
        *FEATURE_COLUMNS, segment.alias("segment")
    )
    return profiles.join(assignments, FEATURE_COLUMNS).select(
        *profiles.columns, "segment"
    )


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    runs = []
    for seed in range(MOST_STARTS):
        model = KMeans(k=k, seed=seed, weightCol="count", tol=0.0, maxIter=300).fit(
            points
        )
        empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        runs.append((empty_clusters, model.summary.trainingCost, seed, model))
        if len(runs) >= FEWEST_STARTS and min(runs)[0] == 0:
            break
    return min(runs)[-1]


def cluster_officer_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Segment the register's officers by their company, address and active-day counts."""
    inputs = Inputs(spark, input_dir)
    profiles = profile_officers(
        inputs["register_persons"], inputs["register_organisations"]
    )
    return cast_ids_to_string(segment_profiles(profiles))
