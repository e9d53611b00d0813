"""Alerts for incoming trips whose duration exceeds a historical percentile threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.percentiles import percentiles_of_counts, value_counts
from spokeflow.operators.skew import lookup_join
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import append_batch, scan_parquet
from spokeflow.sources.versioned import Batch
from spokeflow.streaming.batches import process_available_batches

ALERT_SCHEMA = (
    "arrival_id bigint, bikeid bigint, start_station_name string, tripduration bigint, "
    "limit_seconds bigint, limit_source string"
)
_STATION_KEY = ["start_station_name"]


def compute_duration_thresholds(
    trips: DataFrame, percentile: int = 99, min_trips: int = 100
) -> DataFrame:
    """Compute ``limit_seconds`` for each station with at least ``min_trips`` trips.

    The row with a null station name holds the global threshold across all trips.
    """
    counts = value_counts(trips, _STATION_KEY, "tripduration")
    station_and_global_keys = F.expr(
        "explode(array_distinct(array(start_station_name, NULL)))"
    )
    counts = (
        counts.withColumn("start_station_name", station_and_global_keys)
        .groupBy(*_STATION_KEY, "tripduration")
        .agg(F.sum("count").alias("count"))
    )
    thresholds = percentiles_of_counts(
        counts, _STATION_KEY, "tripduration", {"limit_seconds": percentile}
    )
    is_eligible = F.isnull("start_station_name") | (F.col("value_count") >= min_trips)
    return thresholds.filter(is_eligible).drop("value_count")


def raise_long_trip_alerts(
    arrivals: DataFrame, limits: DataFrame, path: str, checkpoint: str
) -> DataFrame:
    """Append an alert to ``path`` for each arrival above its threshold and return all alerts.

    ``limits`` is a stored result of :func:`compute_duration_thresholds`.
    """
    spark = arrivals.sparkSession
    folder = Folder(spark, path).create()
    station_thresholds = limits.filter("start_station_name IS NOT NULL")
    min_threshold, global_threshold = limits.selectExpr(
        "min(limit_seconds)",
        "min(limit_seconds) FILTER (WHERE start_station_name IS NULL)",
    ).first()

    def write_alerts(batch_df: DataFrame, batch: Batch) -> None:
        joined_df = lookup_join(
            batch_df, station_thresholds, _STATION_KEY, "left"
        ).withColumns(
            {
                "limit_seconds": F.coalesce("limit_seconds", F.lit(global_threshold)),
                "limit_source": F.expr(
                    "if(limit_seconds IS NULL, 'overall', 'station')"
                ),
            }
        )
        append_batch(
            joined_df.filter("tripduration > limit_seconds"), folder.path, str(batch)
        )

    # Most trips are below every threshold, so predicate pushdown drops them during the scan.
    long_trips = arrivals.filter(F.col("tripduration") > F.lit(min_threshold))
    candidates = long_trips.select(
        "arrival_id", "bikeid", *_STATION_KEY, "tripduration"
    )
    process_available_batches(candidates, checkpoint, write_alerts)
    return scan_parquet(spark, folder.path, ALERT_SCHEMA)
