"""K-means clustering of stations by their working-day profiles."""

from functools import partial

import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    expr,
    lit,
    sqrt,
    zip_with,
)

from railtally.operators.station_hours import PROFILE_SIZE
from railtally.parallel import run_concurrently
from railtally.sources.scratch import checkpointed

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3, 4)


def cluster_profiles(profiles: DataFrame, cluster_count: int = 4) -> DataFrame:
    """Return each station's cluster, numbered in order of lowest station_id, and its distance to the centroid."""
    profiles = checkpointed(profiles)
    # Deduplicate profiles into weighted points so that duplicates can't take up all the initial centroids.
    points = checkpointed(profiles.groupBy("profile").count())
    if points.count() <= cluster_count:
        assignments = profiles.withColumn("prediction", col("profile"))
    else:
        assignments = _fit_best_model(_with_features(points), cluster_count).transform(
            _with_features(profiles)
        )

    centroid = array(*[expr(f"avg(profile[{index}])") for index in range(PROFILE_SIZE)])
    clusters = assignments.groupBy("prediction").agg(
        F.min("station_id").alias("first_id"), centroid.alias("centre")
    )
    # There is only one row per cluster, so it is safe to collect and broadcast.
    sorted_clusters = clusters.toArrow().sort_by("first_id")
    cluster_ids = pa.array(range(1, len(sorted_clusters) + 1), pa.int32())
    cluster_lookup = profiles.sparkSession.createDataFrame(
        sorted_clusters.append_column("cluster", cluster_ids)
    )
    return assignments.join(broadcast(cluster_lookup), "prediction").select(
        "station_id",
        "profile_riders",
        "cluster",
        _euclidean_distance("profile", "centre").alias("distance"),
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector("profile"))


def _fit_best_model(points: DataFrame, cluster_count: int) -> KMeansModel:
    # Each initialization step finds a new centroid even when the profiles are skewed, so k steps are enough.
    params = {
        "k": cluster_count,
        "initSteps": cluster_count,
        "weightCol": "count",
        "maxIter": 30,
    }
    models = run_concurrently(
        points.sparkSession,
        *[partial(KMeans(seed=seed, **params).fit, points) for seed in SEEDS],
    )
    return min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = zip_with(
        left_col, right_col, lambda left, right: (left - right) * (left - right)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
