"""Clustering of cameras by hourly event profile into peer groups for seasonal anomaly scoring."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit

from watchfloor.functions.times import utc_hour
from watchfloor.operators.events import event_starts
from watchfloor.session import run_concurrently
from watchfloor.sources.exports import write_snapshot
from watchfloor.sources.workspace import materialize

HOURS = range(24)

_MAX_ITERATIONS = 200


def hourly_profiles(alarms: DataFrame, min_events: int = 20) -> DataFrame:
    """Compute ``profile``, the fraction of events starting in each UTC hour, per camera with at least ``min_events``."""
    hourly_fractions = [count_if(col("hour") == hour) / count("*") for hour in HOURS]
    return (
        event_starts(alarms)
        .withColumn("hour", utc_hour("start_ts"))
        .groupBy("camera_id")
        .agg(count("*").alias("event_count"), array(*hourly_fractions).alias("profile"))
        .filter(col("event_count") >= min_events)
    )


def cluster_profiles(
    profiles: DataFrame, centroids_path: str, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each camera a ``cluster_id`` using k-means, and save every cluster's size and mean profile.

    K-means can converge to a poor local optimum, so the lowest-cost model from ``num_runs`` seeded runs is used.
    """
    points = materialize(profiles.withColumn("features", array_to_vector("profile")))
    if points.isEmpty():
        assignments = points.withColumn("cluster_id", lit(0))
    else:
        kmeans_params = {
            "k": num_clusters,
            "maxIter": _MAX_ITERATIONS,
            "tol": 1e-5,
            "predictionCol": "cluster_id",
        }
        fit_tasks = [
            partial(KMeans(seed=seed, **kmeans_params).fit, points)
            for seed in range(num_runs)
        ]
        best_model = min(
            run_concurrently(points.sparkSession, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        assignments = best_model.transform(points)
    centroid = array(*(avg(col("profile")[hour]) for hour in HOURS)).alias("centre")
    write_snapshot(
        assignments.groupBy("cluster_id").agg(
            count("*").alias("camera_count"), centroid
        ),
        centroids_path,
    )
    return assignments.drop("features")
