"""Clustering of pickup zones by their hourly demand profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    lit,
    row_number,
    when,
    zip_with,
)

from meterlake.functions.times import hour_of_day
from meterlake.session import run_concurrently
from meterlake.storage.scratch import materialize
from meterlake.trips import PICKUP

_HOURS = range(24)


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return `total_trips` and a `profile` of 24 hourly trip shares per pickup zone with at least `min_trips` trips."""
    shares = [
        F.sum(when(col("hour") == hour, col("count")).otherwise(0)) / F.sum("count")
        for hour in _HOURS
    ]
    return (
        trips.groupBy("pulocationid", hour_of_day(PICKUP).alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(F.sum("count").alias("total_trips"), array(*shares).alias("profile"))
        .filter(col("total_trips") >= min_trips)
    )


def cluster_zones(
    trips: DataFrame, k: int = 4, min_trips: int = 30, restarts: int = 4, seed: int = 0
) -> DataFrame:
    """Group zone profiles into `k` clusters with k-means, keeping the best of `restarts` runs.

    Runs are ranked by fewest empty clusters, then lowest cost. Clusters are numbered from 1 by their smallest
    zone id. `centre_distance` is the squared distance from a zone's profile to its cluster centroid.
    """
    profiles = materialize(
        build_hourly_profiles(trips, min_trips).sortWithinPartitions("pulocationid")
    )
    k = profiles.select("profile").distinct().limit(k).count()
    if k < 2:
        return profiles.drop("profile").withColumns(
            {"cluster_id": lit(1), "centre_distance": lit(0.0)}
        )
    points = profiles.withColumn("features", array_to_vector(col("profile")))

    def fit_kmeans(restart: int) -> KMeansModel:
        return KMeans(k=k, seed=seed + restart, tol=1e-12, maxIter=500).fit(points)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return (
            k - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    best_model = min(
        run_concurrently(trips.sparkSession, fit_kmeans, range(restarts)),
        key=selection_key,
    )
    assignments = best_model.transform(points)
    clusters = (
        assignments.groupBy("prediction")
        .agg(
            F.min("pulocationid").alias("first_zone"),
            array(*[avg(col("profile")[hour]) for hour in _HOURS]).alias("centre"),
        )
        .withColumn("cluster_id", row_number().over(Window.orderBy("first_zone")))
    )
    diffs = zip_with("profile", "centre", lambda share, mean_share: share - mean_share)
    squared_distance = aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
    return assignments.join(clusters, "prediction").select(
        "pulocationid",
        "total_trips",
        "cluster_id",
        squared_distance.alias("centre_distance"),
    )
