"""Replay arrivals through the streaming jobs in two batches, with a restart in between."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokeflow.queries import sql_terms as sql
from spokeflow.queries.tables import read_trip_arrivals, split_by_time, read_trips
from spokeflow.sources.parquet import append_batch
from spokeflow.sources.scratch import materialize, create_scratch_folder
from spokeflow.streaming import alerts, statistics, tracking
from spokeflow.streaming.batches import read_arrivals

RESTART_AT = datetime(2020, 5, 1)


def _replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataFrame],
    **job_kwargs: object,
) -> DataFrame:
    """Append the arrivals to an input directory in two batches, running the job after each."""
    work_dir = create_scratch_folder(spark, "stream")
    input_path = f"{work_dir}/inbox"
    job_paths = {"path": f"{work_dir}/result", "checkpoint": f"{work_dir}/checkpoint"}
    batches = split_by_time(
        read_trip_arrivals(spark, data_dir), "received_at", [RESTART_AT]
    )
    for batch_id, batch in enumerate(batches):
        append_batch(batch, input_path, str(batch_id))
        result = job(read_arrivals(spark, input_path), **job_paths, **job_kwargs)
    return result


def _state_partitions(spark: SparkSession) -> int:
    """Cap state partitions at one per core, as these checkpoints never move to a larger cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, spark.sparkContext.defaultParallelism)


def stream_station_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update station-year statistics incrementally as trips arrive."""
    job = statistics.keep_station_year_stats
    return _replay(spark, data_dir, job, state_partitions=_state_partitions(spark))


STREAM_STATION_YEAR_STATS_SQL = sql.station_year_statistics(
    "trip_arrivals", counted=True
)


def stream_corrected_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running duration statistics using the latest version of each trip."""
    return _replay(spark, data_dir, statistics.keep_corrected_station_stats)


STREAM_CORRECTED_STATION_STATS_SQL = f"""
    SELECT start_station_name, measurement_year, count(*) AS trip_count, {sql.DURATION_AGGREGATES}
    FROM {sql.with_features(sql.LATEST_ARRIVALS)} GROUP BY 1, 2"""


def stream_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and hour, excluding records more than 48 hours late."""
    quarantine_path = create_scratch_folder(spark, "set-aside").path
    return _replay(
        spark,
        data_dir,
        statistics.keep_hourly_departures,
        set_aside_folder=quarantine_path,
    )


STREAM_HOURLY_DEPARTURES_SQL = f"""
    SELECT start_station_id, date_trunc('hour', started_at) AS hour_start, count(*) AS departures,
           avg(tripduration) AS avg_trip_duration
    FROM {sql.ARRIVALS}
    WHERE received_at BETWEEN started_at AND started_at + INTERVAL 48 HOURS GROUP BY 1, 2"""


def stream_deduplicate_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming trips, which docks may send more than once."""
    return _replay(spark, data_dir, tracking.pass_on_new_trips)


STREAM_DEDUPLICATE_ARRIVALS_SQL = (
    f"SELECT DISTINCT {sql.TRIP_FIELDS} FROM trip_arrivals"
)


def stream_bike_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track where each bike was last docked, handling out-of-order arrivals."""
    job = tracking.keep_bike_positions
    return _replay(spark, data_dir, job, state_partitions=_state_partitions(spark))


STREAM_BIKE_POSITIONS_SQL = f"""
    SELECT bikeid, arrival_id, stopped_at, end_station_id, end_station_name,
           count(*) OVER (PARTITION BY bikeid) AS report_count
    FROM {sql.ARRIVALS} WHERE bikeid IS NOT NULL AND stopped_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bikeid ORDER BY stopped_at DESC, received_at DESC, arrival_id DESC) = 1"""


def stream_long_trip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming trips that exceed the p99 duration of their station's archived trips."""
    thresholds = materialize(
        alerts.compute_duration_thresholds(read_trips(spark, data_dir)), "limits"
    )
    return _replay(spark, data_dir, alerts.raise_long_trip_alerts, limits=thresholds)


_P99_DURATION_SQL = "list_sort(list(tripduration))[(99 * count(*) + 99) // 100]"
STREAM_LONG_TRIP_ALERTS_SQL = f"""
    WITH timed AS (FROM trips WHERE tripduration IS NOT NULL),
    own AS (SELECT start_station_name, {_P99_DURATION_SQL} AS own_limit
            FROM timed GROUP BY 1 HAVING count(*) >= 100)
    SELECT * FROM (
        SELECT arrival_id, bikeid, start_station_name, tripduration,
               coalesce(own_limit, (SELECT {_P99_DURATION_SQL} FROM timed)) AS limit_seconds,
               if(own_limit IS NULL, 'overall', 'station') AS limit_source
        FROM trip_arrivals LEFT JOIN own USING (start_station_name))
    WHERE tripduration > limit_seconds"""
