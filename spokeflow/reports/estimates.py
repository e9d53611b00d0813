"""Approximate aggregations using sketches whose size does not grow with the number of trips."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.times import measurement_year
from spokeflow.operators.statistics import derive_features, trip_count
from spokeflow.reports.routes import HAS_ROUTE
from spokeflow.schemas import STATION_YEAR_KEY

# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the total item count.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
_SKETCH_GROUPS = 256


def build_bike_sketches(trips: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of bike ids per station-year, with ``2**precision`` registers."""
    return (
        trips.filter("bikeid IS NOT NULL")
        .groupBy("start_station_name", measurement_year().alias("measurement_year"))
        .agg(trip_count(), F.hll_sketch_agg("bikeid", precision).alias("bikes"))
    )


def estimate_distinct_bikes(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any batches to estimate distinct bikes per station-year and station."""
    grouping_sets = [STATION_YEAR_KEY, ["start_station_name"]]
    merged = sketches.groupingSets(grouping_sets, *STATION_YEAR_KEY).agg(
        F.expr(
            "if(grouping(measurement_year) = 1, 'station', 'station_year') AS grain"
        ),
        F.sum("trip_count").alias("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("bikes")).alias("bike_estimate"),
    )
    return merged.select("grain", *STATION_YEAR_KEY, "trip_count", "bike_estimate")


def trip_quantiles(trips: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate the median and 95th percentile of duration and distance per station-year.

    The relative rank error is at most ``1 / accuracy``.
    """
    grouped = derive_features(trips).groupBy(*STATION_YEAR_KEY)
    probabilities = [0.5, 0.95]
    quantiles = grouped.agg(
        trip_count(),
        F.percentile_approx(
            F.expr("double(trip_duration)"), probabilities, accuracy
        ).alias("duration"),
        F.percentile_approx("trip_distance", probabilities, accuracy).alias("distance"),
    )
    return quantiles.selectExpr(
        *STATION_YEAR_KEY,
        "trip_count",
        "duration[0] AS p50_duration",
        "duration[1] AS p95_duration",
        "distance[0] AS p50_distance",
        "distance[1] AS p95_distance",
    )


def frequent_routes(
    trips: DataFrame, share: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Return every route with at least ``share`` of all trips, and none below ``share - error``.

    Counts are accurate to within ``error`` of the total trip count. Each task builds one fixed-size
    frequent-items sketch. Merging runs in two stages so that no single task receives every sketch.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / error)
    top_k = math.ceil(1 / (share - error))
    routes = trips.filter(HAS_ROUTE).selectExpr(
        f"spark_partition_id() % {_SKETCH_GROUPS} AS sketch_group",
        "concat(start_station_id, ' ', end_station_id) AS route",
    )
    sketches = routes.groupBy("sketch_group").agg(
        trip_count(),
        F.expr(f"approx_top_k_accumulate(route, {num_counters}) AS sketch"),
    )
    # Group by a constant key: in a global aggregation, an empty partition emits an untyped sketch.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("trip_count").alias("trips"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    top_routes = merged.selectExpr(
        "trips", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return top_routes.filter(f"count / trips >= {share!r}D").selectExpr(
        "bigint(split_part(item, ' ', 1)) AS start_station_id",
        "bigint(split_part(item, ' ', 2)) AS end_station_id",
        "count AS trip_estimate",
    )
