"""Queries for per-bike activity and fleet utilization."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.queries import sql_terms as sql
from spokeflow.queries.tables import read_trips
from spokeflow.reports import fleet

_RIDES = f"""(
    SELECT DISTINCT bikeid, started_at, stopped_at FROM {sql.TRIPS}
    WHERE bikeid IS NOT NULL AND stopped_at > started_at)"""


def overlapping_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that start before an earlier ride on the same bike has ended."""
    return fleet.overlapping_rides(read_trips(spark, data_dir))


OVERLAPPING_BIKE_TRIPS_SQL = f"""
    SELECT *, date_diff('second', started_at, least(stopped_at, busy_until)) AS overlap_seconds
    FROM (SELECT *, max(stopped_at) OVER (PARTITION BY bikeid ORDER BY started_at, stopped_at
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
          FROM {_RIDES})
    WHERE started_at < busy_until"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent rides per day, for fleet sizing."""
    return fleet.peak_concurrency(read_trips(spark, data_dir))


PEAK_CONCURRENT_TRIPS_SQL = f"""
    WITH rides AS MATERIALIZED {_RIDES},
    changes AS (
        SELECT started_at AS moment, 1 AS change FROM rides
        UNION ALL SELECT stopped_at, -1 FROM rides
        UNION ALL
        SELECT unnest(generate_series(min(started_at)::DATE, max(stopped_at), INTERVAL 1 DAY)), 0
        FROM rides)
    SELECT moment::DATE AS trip_date, under_way::BIGINT AS peak_trips, moment AS peak_at
    FROM (SELECT moment, sum(change) OVER (ORDER BY moment) AS under_way FROM changes)
    WHERE under_way > 0
    QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY under_way DESC, moment) = 1"""


def bike_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bike's monthly usage and lifetime distance, for maintenance planning."""
    return fleet.mileage(read_trips(spark, data_dir))


BIKE_MILEAGE_SQL = f"""
    SELECT *, sum(distance_km) OVER (PARTITION BY bikeid ORDER BY month_start) AS lifetime_km
    FROM (SELECT bikeid, date_trunc('month', trip_date)::DATE AS month_start,
                 count(*) AS trip_count,
                 coalesce(sum(tripduration) FILTER (tripduration BETWEEN 1 AND 86400), 0) / 3600
                     AS ride_hours,
                 coalesce(sum(trip_distance) FILTER (trip_distance <= 100), 0) AS distance_km
          FROM {sql.DISTINCT_TRIPS} WHERE bikeid IS NOT NULL AND trip_date IS NOT NULL
          GROUP BY 1, 2)"""


def bike_false_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bike's rate of immediate returns with the fleet rate to detect faulty bikes."""
    return fleet.false_starts(read_trips(spark, data_dir))


BIKE_FALSE_STARTS_SQL = f"""
    WITH rides AS (
        SELECT *, (starttime, if({sql.parse_timestamp_any_format("trim(starttime, ' ')")} IS NULL,
                                 row_number() OVER (), 0)) AS ride
        FROM (SELECT DISTINCT * FROM trips)),
    bikes AS (
        SELECT bikeid, count(DISTINCT ride) AS ride_count,
               count(DISTINCT ride) FILTER (
                   start_station_id = end_station_id AND tripduration BETWEEN 1 AND 120
               ) AS false_starts
        FROM rides WHERE bikeid IS NOT NULL GROUP BY 1)
    SELECT * EXCLUDE (rate), ride_count * rate AS expected,
           sqrt(false_starts) + sqrt(false_starts + 1) - sqrt(4 * expected + 1) AS excess_score
    FROM (SELECT *, sum(false_starts) OVER () / sum(ride_count) OVER () AS rate FROM bikes)"""


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer crew relocations from rides that do not start at the bike's previous end station."""
    return fleet.relocations(read_trips(spark, data_dir))


BIKE_RELOCATIONS_SQL = f"""
    SELECT from_station_id, to_station_id, count(*) AS move_count,
           count(DISTINCT bikeid) AS bike_count
    FROM (SELECT bikeid, start_station_id AS to_station_id,
                 lag(end_station_id) OVER (PARTITION BY bikeid ORDER BY started_at,
                     start_station_id NULLS FIRST, end_station_id NULLS FIRST) AS from_station_id
          FROM (SELECT DISTINCT bikeid, started_at, start_station_id, end_station_id
                FROM {sql.TRIPS} WHERE bikeid IS NOT NULL AND started_at IS NOT NULL))
    WHERE from_station_id != to_station_id GROUP BY 1, 2"""


def chained_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize trips into multi-leg journeys where a bike was docked and immediately reused."""
    return fleet.chained_rides(read_trips(spark, data_dir))


CHAINED_RIDES_SQL = f"""
    WITH legs AS (
        SELECT DISTINCT bikeid, started_at, stopped_at, start_station_id, end_station_id
        FROM {sql.TRIPS}
        WHERE bikeid IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
          AND stopped_at >= started_at),
    followed AS (
        SELECT *, row_number() OVER bike AS place,
               lag(end_station_id) OVER bike = start_station_id
               AND date_diff('second', lag(stopped_at) OVER bike, started_at) BETWEEN 0 AND 120
                   AS continues
        FROM legs WINDOW bike AS (
            PARTITION BY bikeid ORDER BY started_at, stopped_at, start_station_id, end_station_id)),
    chained AS (
        SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY bikeid ORDER BY place) AS chain_no
        FROM followed)
    SELECT bikeid,
           (row_number() OVER (PARTITION BY bikeid ORDER BY chain_no))::INTEGER AS journey_no,
           arg_min(started_at, place) AS started_at, arg_max(stopped_at, place) AS stopped_at,
           arg_min(start_station_id, place) AS start_station_id,
           arg_max(end_station_id, place) AS end_station_id, count(*) AS leg_count
    FROM chained GROUP BY bikeid, chain_no HAVING count(*) > 1"""
