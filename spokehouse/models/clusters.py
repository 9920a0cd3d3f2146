"""Cluster stations by their hourly departure profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from spokehouse.workspace import materialize


def build_hourly_profiles(trips: DataFrame, min_departures: int = 20) -> DataFrame:
    """Return each station's ``departures``, ``peak_hour`` and ``profile`` of 24 hourly shares."""
    hourly_counts = (
        trips.dropna(subset=["starttime", "start_station_id"])
        .groupBy(
            col("start_station_id").alias("station_id"),
            F.hour("starttime").alias("hour"),
        )
        .count()
    )
    stations = hourly_counts.groupBy("station_id").agg(
        F.sum("count").alias("departures"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    hours = sequence(lit(0), lit(23))
    counts = transform(hours, lambda hour: zeroifnull(try_element_at("by_hour", hour)))
    return (
        stations.filter(col("departures") >= min_departures)
        .withColumn("counts", counts)
        .select(
            "station_id",
            "departures",
            (array_position("counts", array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("counts", lambda count: count / col("departures")).alias(
                "profile"
            ),
        )
    )


def cluster_stations(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Replace each station's ``profile`` with its k-means ``cluster``.

    K-means can converge to a poor local optimum, so the lowest-cost of several seeded runs is used.
    """
    points = materialize(profiles, "profiles").withColumn(
        "profile", array_to_vector("profile")
    )
    if points.isEmpty():
        return points.withColumn("cluster", lit(0)).drop("profile")
    # Spark's block solver fails if there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=num_clusters, featuresCol="profile", predictionCol="cluster", solver="row"
    )
    models = (kmeans.setSeed(seed).fit(points) for seed in range(num_runs))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("profile")
    )
