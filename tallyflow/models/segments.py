"""Segment users by behaviour using k-means on session, page view and purchase features."""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.measures import clamp, row_count
from tallyflow.operators.selection import filter_user_activity
from tallyflow.operators.sessions import span_and_counts, total_spent
from tallyflow.sources.scratch import materialize

PROFILE_FEATURES = ("session_count", "page_count", "purchase_count", "total_spent_usd")
NUM_SEGMENTS = 5

_CELLS_PER_DEVIATION = 16
_SEEDS = (1, 2, 3)


def user_profiles(events: DataFrame) -> DataFrame:
    """Compute the `PROFILE_FEATURES` for each user."""
    session_count = F.count_distinct("session_id").alias("session_count")
    return (
        filter_user_activity(events)
        .groupBy("user_id")
        .agg(session_count, *span_and_counts(), total_spent())
        .select("user_id", *PROFILE_FEATURES)
    )


def assign_segments(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each user's standardised features (`point`) and `segment`, where 0 is the least engaged.

    K-means runs on the weighted cells of a fine grid instead of on individual users, so iteration
    cost is independent of the user count. Of several seeded runs, the lowest-cost model is used.
    """
    points = profiles.withColumn("point", _standardise_features(profiles))
    cell = F.transform(
        "point", lambda value: F.round(value * _CELLS_PER_DEVIATION)
    ).alias("cell")
    cells = materialize(
        points.groupBy(cell).agg(_centroid(), row_count().alias("users"))
    )
    if cells.isEmpty():
        return points.withColumn("segment", F.lit(0))
    training_data = cells.select(
        array_to_vector(F.col("centre")).alias("features"), "users"
    )

    @inheritable_thread_target(profiles.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="users", seed=seed, maxIter=50, tol=0.01
        ).fit(training_data)

    with ThreadPoolExecutor(len(_SEEDS)) as pool:
        model = min(
            pool.map(fit, _SEEDS), key=lambda candidate: candidate.summary.trainingCost
        )
    centroids = sorted(model.clusterCenters(), key=sum)
    distances = F.array(
        *(_squared_distance(centroid.tolist()) for centroid in centroids)
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return points.withColumn("segment", nearest_index.cast("int"))


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return each segment's user count, standardised centroid (`centre`) and feature means."""
    feature_means = (F.avg(name).alias(f"avg_{name}") for name in PROFILE_FEATURES)
    return assignments.groupBy("segment").agg(
        row_count().alias("user_count"), _centroid(), *feature_means
    )


def _standardise_features(profiles: DataFrame) -> Column:
    """Log-transform each feature and scale it to mean 0, variance 1; constant features become 0."""
    log_features = [
        F.log1p(clamp(F.col(name), 0.0, sys.float_info.max))
        for name in PROFILE_FEATURES
    ]
    stats = profiles.agg(
        *(
            F.array(
                F.avg(feature), F.stddev_pop(feature), F.max(feature) - F.min(feature)
            )
            for feature in log_features
        )
    ).first()
    return F.array(
        *(
            (feature - mean) / stddev if value_range else F.lit(0.0)
            for feature, (mean, stddev, value_range) in zip(log_features, stats)
        )
    )


def _centroid() -> Column:
    return F.array(
        *(F.avg(F.get("point", axis)) for axis in range(len(PROFILE_FEATURES)))
    ).alias("centre")


def _squared_distance(centroid: list[float]) -> Column:
    return sum(
        (F.get("point", axis) - value) ** 2 for axis, value in enumerate(centroid)
    )
