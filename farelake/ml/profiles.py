"""Cluster locations by hourly demand to identify office, nightlife, airport and similar areas."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from farelake.functions.trips import has_pickup, has_pickup_location
from farelake.runtime.scratch import materialize
from farelake.runtime.threads import run_concurrently
from farelake.sources.tables import read_trips

HOURS = range(24)
KMEANS_RESTARTS = 4


def build_hourly_profiles(trips: DataFrame, min_trips: int = 50) -> DataFrame:
    """Compute hourly pickup shares and the peak hour for locations with at least `min_trips`."""
    hourly_counts_sql = ", ".join(
        f"sum(if(pickup_hour = {hour}, count, 0))" for hour in HOURS
    )
    return (
        trips.filter(has_pickup() & has_pickup_location())
        .groupBy("pickup_location_id", "pickup_hour")
        .count()
        .groupBy("pickup_location_id")
        .agg(
            F.sum("count").alias("total_trips"),
            expr(f"array({hourly_counts_sql}) AS by_hour"),
        )
        .filter(col("total_trips") >= min_trips)
        .selectExpr(
            "pickup_location_id",
            "total_trips",
            "int(array_position(by_hour, array_max(by_hour))) - 1 AS peak_hour",
            "transform(by_hour, trips -> trips / total_trips) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster profiles with k-means, using each cluster's smallest location ID as its ID."""
    assignments = _assign(materialize(profiles, "profiles"), num_clusters)
    mean_profile_sql = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    centroids = assignments.groupBy("prediction").agg(
        F.min("pickup_location_id").alias("cluster_id"),
        expr(f"array({mean_profile_sql}) AS centre"),
    )
    squared_diffs_sql = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    return assignments.join(centroids, "prediction").selectExpr(
        "pickup_location_id",
        "total_trips",
        "peak_hour",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS centre_distance",
    )


def _assign(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign clusters from the k-means run with the fewest empty clusters, then the lowest cost."""
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("prediction", lit(0))

    features_df = profiles.withColumn("features", array_to_vector(col("profile")))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=500, tol=1e-9).fit(features_df)

    models = run_concurrently(profiles.sparkSession, fit_kmeans, range(KMEANS_RESTARTS))
    best_model = min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )
    return best_model.transform(features_df).drop("features")


def cluster_location_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into up to four clusters by hourly demand profile."""
    return cluster_profiles(build_hourly_profiles(read_trips(spark, data_dir)))
