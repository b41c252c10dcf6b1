"""Cluster stations by their daily usage profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    forall,
    lit,
    sqrt,
    zip_with,
)

from dockpulse.functions.columns import collect_by_hour
from dockpulse.functions.numbers import share_of_total
from dockpulse.functions.times import utc_hour
from dockpulse.schemas import STATION_KEY
from dockpulse.session import side_by_side
from dockpulse.sources.scratch import materialize

_HOURS = range(24)


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each station's mean fill ratio per UTC hour, dropping stations missing any hour."""
    by_hour = readings.groupBy(*STATION_KEY, utc_hour("ts").alias("hour"))
    hourly_fill = by_hour.agg(
        avg(share_of_total(col("bikes"), col("stands"))).alias("fill")
    )
    by_station = hourly_fill.repartition(*STATION_KEY).groupBy(*STATION_KEY)
    profiles = by_station.agg(collect_by_hour("hour", "fill").alias("profile"))
    return profiles.filter(forall("profile", lambda fill: fill.isNotNull()))


def cluster_stations_by_usage(
    readings: DataFrame, n_clusters: int = 4, n_restarts: int = 3
) -> DataFrame:
    """Cluster daily station profiles with k-means, keeping the lowest-cost of several runs.

    ``distance`` is the Euclidean distance from a station's profile to its ``cluster`` centroid.
    """
    profiles = materialize(build_daily_profiles(readings))
    clustered = _with_cluster(profiles, n_clusters, n_restarts)
    centroid = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    centroids = clustered.groupBy("cluster").agg(centroid.alias("centre"))
    squared_diffs = zip_with("profile", "centre", lambda fill, mean: (fill - mean) ** 2)
    # Safe to broadcast: one row per cluster, regardless of the number of stations.
    return clustered.join(broadcast(centroids), "cluster").select(
        *STATION_KEY,
        (_array_sum(col("profile")) / len(_HOURS)).alias("mean_fill"),
        "cluster",
        sqrt(_array_sum(squared_diffs)).alias("distance"),
    )


def _with_cluster(profiles: DataFrame, n_clusters: int, n_restarts: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=n_clusters, initSteps=n_clusters, maxIter=50, solver="row", seed=seed
        )
        return kmeans.setPredictionCol("cluster").fit(features_df)

    models = side_by_side(
        features_df.sparkSession, *(partial(fit, seed) for seed in range(n_restarts))
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
