"""Cluster stations by hourly usage profile (e.g. morning, evening, leisure) using k-means."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.reports.demand import valid_departures
from spokeflow.sources.scratch import materialize

_HOURS = range(24)


def build_hourly_profiles(trips: DataFrame, min_departures: int = 20) -> DataFrame:
    """Return ``departures`` and ``profile`` for each station with at least ``min_departures``.

    ``profile`` holds the fraction of departures that start in each of the 24 hours.
    """
    counts = valid_departures(trips).groupBy(
        "start_station_id", F.hour("started_at").alias("hour")
    )
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    return (
        counts.count()
        .groupBy("start_station_id")
        .agg(
            F.sum("count").alias("departures"),
            F.expr(f"array({shares_sql}) AS profile"),
        )
        .filter(F.col("departures") >= min_departures)
    )


def _fit_best_kmeans(points: DataFrame, k: int, restarts: int) -> KMeansModel:
    """Fit several seeds in parallel and keep the best, since one run can hit a local optimum."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=50, tol=1e-6).fit(points)

    def ranking_key(model: KMeansModel) -> tuple[int, float]:
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    with ThreadPoolExecutor(restarts) as pool:
        models = pool.map(
            inheritable_thread_target(points.sparkSession)(fit), range(restarts)
        )
        return min(models, key=ranking_key)


def cluster_profiles(profiles: DataFrame, k: int = 3, restarts: int = 8) -> DataFrame:
    """Return each station's ``cluster_id`` and its distance to the cluster centroid.

    ``cluster_id`` is the smallest station ID in the cluster.
    """
    profiles = materialize(profiles, "profiles")
    if profiles.select("profile").distinct().count() <= k:
        assigned = profiles.withColumn("cluster", F.col("profile"))
    else:
        points = profiles.withColumn("features", array_to_vector(F.col("profile")))
        model = _fit_best_kmeans(points, k, restarts)
        assigned = model.setPredictionCol("cluster").transform(points)
    clusters = assigned.groupBy("cluster").agg(
        F.min("start_station_id").alias("cluster_id"),
        F.expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)}) AS centre"
        ),
    )
    sq_distance_sql = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    # Safe to broadcast: there are at most k fixed-width rows.
    return assigned.join(F.broadcast(clusters), "cluster").selectExpr(
        "start_station_id",
        "departures",
        "cluster_id",
        f"sqrt({sq_distance_sql}) AS centre_distance",
    )
