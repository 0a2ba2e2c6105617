"""Cluster pickup zones by their hourly demand profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.frames import create_local_df, materialise, run_concurrently
from tripmill.operators.joins import join_lookup

HOURS = range(24)
MAX_ITERATIONS = 500
MAX_RESTART_ROUNDS = 5


def build_hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return ``trip_count`` and ``profile`` (share of pickups per hour) for zones with at least ``min_trips`` trips."""
    shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in HOURS
    )
    return (
        trips.filter("pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL")
        .groupBy("pulocationid", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("trip_count"),
            F.expr(f"array({shares_sql}) AS profile"),
        )
        .filter(F.col("trip_count") >= min_trips)
    )


def _fit_best_kmeans(features_df: DataFrame, k: int, num_seeds: int) -> KMeansModel:
    """Run k-means to convergence from several seeds and return the lowest-cost model with no empty clusters."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            predictionCol="cluster_id",
            k=k,
            seed=seed,
            tol=1e-12,
            maxIter=MAX_ITERATIONS,
        ).fit(features_df)

    for attempt in range(MAX_RESTART_ROUNDS):
        models = run_concurrently(
            features_df.sparkSession,
            fit,
            range(attempt * num_seeds, (attempt + 1) * num_seeds),
        )
        valid_models = [model for model in models if all(model.summary.clusterSizes)]
        if valid_models:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(f"k-means found no way to fill {k} clusters")


def cluster_zones(
    profiles: DataFrame, centroids_path: str, k: int = 4, num_seeds: int = 4
) -> DataFrame:
    """Assign each zone a ``cluster_id`` and save the centroids.

    With ``k`` or fewer distinct profiles, each profile gets its own cluster.
    """
    profiles = materialise(profiles.orderBy("pulocationid"))
    distinct_profiles = sorted(
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    )
    if len(distinct_profiles) > k:
        features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
        clustered_df = _fit_best_kmeans(features_df, k, num_seeds).transform(
            features_df
        )
    else:
        lookup_df = create_local_df(
            profiles.sparkSession,
            enumerate(distinct_profiles),
            "cluster_id int, profile array<double>",
        )
        clustered_df = join_lookup(profiles, lookup_df, ["profile"])
    centroid = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)}) AS centre"
    )
    clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("zones"), centroid
    ).write.parquet(centroids_path, "overwrite")
    return clustered_df.select("pulocationid", "trip_count", "cluster_id")
