"""Data quality checks for curated and incoming trips."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import repair
from spokeflow.operators.statistics import station_year_stats
from spokeflow.plans import screening
from spokeflow.queries import sql_terms as sql
from spokeflow.queries.tables import read_trip_arrivals, raw_trips, read_trips
from spokeflow.reports import deliveries, quality
from spokeflow.schemas import TRIP_COLUMNS, TRIP_TYPES
from spokeflow.sources.scratch import create_scratch_folder


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips quarantined by basic validation, with all failure reasons."""
    output_dir = create_scratch_folder(spark, "screened") / "trips"
    return screening.validate_trips(
        read_trips(spark, data_dir), output_dir.path
    ).quarantined


VALIDATE_TRIPS_SQL = f"""
    SELECT {sql.TRIP_FIELDS}, concat_ws(',',
        if(tripduration IS NULL OR tripduration <= 0, 'bad_duration', NULL),
        if(started_at IS NULL OR stopped_at IS NULL, 'bad_time', NULL),
        if(stopped_at < started_at, 'stop_before_start', NULL),
        if(start_station_id IS NOT NULL AND end_station_id IS NOT NULL
           AND trim(start_station_name, ' ') != '' AND trim(end_station_name, ' ') != '',
           NULL, 'missing_station'),
        if({sql.has_valid_coordinates("start")} AND {sql.has_valid_coordinates("end")}, NULL, 'bad_coordinates'),
        if(bikeid IS NULL, 'missing_bike', NULL)) AS reasons
    FROM {sql.TRIPS} WHERE reasons != ''"""


def normalize_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each trip's start and stop times from any supported format into timestamps."""
    raw_times = read_trips(spark, data_dir).select("bikeid", "starttime", "stoptime")
    return quality.with_normalized_times(raw_times)


NORMALIZE_TRIP_TIMES_SQL = f"""
    SELECT bikeid, starttime, stoptime,
           {sql.parse_timestamp_any_format("start_text")} AS started_at,
           {sql.parse_timestamp_any_format("stop_text")} AS stopped_at,
           CASE WHEN started_at IS NULL THEN 'unreadable'
                WHEN start_text[5] = '-' THEN 'iso' ELSE 'slash' END AS start_layout
    FROM (SELECT *, trim(starttime, ' ') AS start_text, trim(stoptime, ' ') AS stop_text
          FROM trips)"""


def repair_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips, repairing M/D/YYYY times, missing station names and bad coordinates."""
    return repair.repair_trips(read_trips(spark, data_dir))


def _iso_time_sql(name: str) -> str:
    timestamp = sql.parse_timestamp_any_format(f"trim({name}, ' ')")
    return f"if(contains({name}, '/'), ({timestamp})::VARCHAR, NULL) AS iso_{name}"


def _repaired_station_sql(side: str, table: str) -> str:
    name, lat, lon = (
        f"{side}_station_{suffix}" for suffix in ("name", "latitude", "longitude")
    )
    return f"""(
        SELECT t.* REPLACE (if({side}_unnamed, u.name, {name}) AS {name},
                            if({side}_astray, u.lat, {lat}) AS {lat},
                            if({side}_astray, u.lon, {lon}) AS {lon}), faults.*
        FROM {table} t
        LEFT JOIN usual u ON u.id = {side}_station_id AND u.year IS NOT DISTINCT FROM t.year,
        LATERAL (SELECT u.id IS NOT NULL AND trim(coalesce({name}, ''), ' ') = '',
                        u.id IS NOT NULL AND if({sql.has_valid_coordinates(side)},
                            sin(radians({lat})) * sin(radians(u.lat)) + cos(radians({lat}))
                            * cos(radians(u.lat)) * cos(radians({lon} - u.lon)) < cos(10 / 6371.0),
                            true)) AS faults({side}_unnamed, {side}_astray))"""


_VALID_ENDPOINTS = " UNION ALL ".join(
    f"""SELECT year, {side}_station_id AS id, {side}_station_name AS name,
               {side}_station_latitude AS lat, {side}_station_longitude AS lon
        FROM dated WHERE {sql.has_valid_coordinates(side)} AND trim({side}_station_name, ' ') != ''"""
    for side in ("start", "end")
)
REPAIR_TRIPS_SQL = f"""
    WITH rewritten AS (
        SELECT * REPLACE (coalesce(iso_starttime, starttime) AS starttime,
                          coalesce(iso_stoptime, stoptime) AS stoptime)
        FROM (SELECT *, {_iso_time_sql("starttime")}, {_iso_time_sql("stoptime")} FROM trips)),
    dated AS (SELECT *, year({sql.parse_date("starttime")}) AS year FROM rewritten),
    usual AS (
        SELECT * FROM ({_VALID_ENDPOINTS}) GROUP BY year, id, name, lat, lon
        QUALIFY row_number() OVER (
            PARTITION BY id, year ORDER BY count(*) DESC, name, lat, lon) = 1)
    SELECT {sql.TRIP_FIELDS}, nullif(concat_ws(',',
        if(iso_starttime IS NULL, NULL, 'starttime'), if(iso_stoptime IS NULL, NULL, 'stoptime'),
        if(start_unnamed, 'start_name', NULL), if(start_astray, 'start_position', NULL),
        if(end_unnamed, 'end_name', NULL), if(end_astray, 'end_position', NULL)), '') AS repairs
    FROM {_repaired_station_sql("end", _repaired_station_sql("start", "dated"))}"""


def repaired_station_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station-year statistics after repairs, without filtering out any trips."""
    return station_year_stats(repair.repair_trips(read_trips(spark, data_dir)))


REPAIRED_STATION_YEAR_STATS_SQL = sql.station_year_statistics(f"({REPAIR_TRIPS_SQL})")


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each curated column by year to detect missing values and data drift."""
    return quality.profile_columns(read_trips(spark, data_dir))


def _column_profile_sql(name: str, data_type: str) -> str:
    value = "NULL::DOUBLE" if data_type == "string" else f"{name}::DOUBLE"
    finite_value = f"if(isfinite({value}), {value}, NULL)"
    length = f"length({name})" if data_type == "string" else "NULL"
    return f"""
        SELECT measurement_year, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
               min({finite_value}) AS min_number, max({finite_value}) AS max_number,
               max({length})::INTEGER AS max_length
        FROM dated GROUP BY 1"""


PROFILE_TRIP_COLUMNS_SQL = (
    f"WITH dated AS MATERIALIZED {sql.TRIPS}"
    + " UNION ALL ".join(
        _column_profile_sql(name, data_type) for name, data_type in TRIP_TYPES.items()
    )
)


def rerun_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate rows bias each station-year's average duration."""
    return quality.duplicate_bias(read_trips(spark, data_dir))


RERUN_BIAS_AUDIT_SQL = f"""
    SELECT start_station_name, measurement_year, count(*) AS row_count,
           count(*) FILTER (copy_no = 1) AS distinct_count, avg(tripduration) AS avg_with_repeats,
           avg(tripduration) FILTER (copy_no = 1) AS avg_without_repeats
    FROM (SELECT *, row_number() OVER (PARTITION BY {sql.TRIP_FIELDS}) AS copy_no FROM {sql.TRIPS})
    GROUP BY 1, 2 HAVING max(copy_no) > 1"""


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay from trip end to receipt, to decide how long to accept late data."""
    return deliveries.delivery_lateness(read_trip_arrivals(spark, data_dir))


DELIVERY_LATENESS_SQL = f"""
    SELECT received_at::DATE AS received_date, count(*) AS arrival_count,
           count(*) FILTER (delay IS NULL) AS unreadable_count,
           count(*) FILTER (delay < 0) AS early_count,
           count(*) FILTER (delay >= 0 AND delay <= 3600) AS within_hour_count,
           count(*) FILTER (delay > 3600 AND delay <= 86400) AS within_day_count,
           count(*) FILTER (delay > 86400) AS later_count, max(delay) AS max_delay_seconds
    FROM (SELECT received_at,
                 date_diff('second', stopped_at, date_trunc('second', received_at)) AS delay
          FROM {sql.ARRIVALS})
    GROUP BY 1"""


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrected trip counts and the maximum delay since the first version, per column."""
    return deliveries.corrections_by_column(read_trip_arrivals(spark, data_dir))


_CORRECTED_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(DISTINCT trip) AS corrected_trips,
               count(DISTINCT trip) FILTER (was IS NULL) AS filled_in,
               count(DISTINCT trip) FILTER (became IS NULL) AS blanked_out,
               max(delay) AS max_delay_seconds
        FROM (SELECT (bikeid, starttime) AS trip, o.{name} AS was, n.{name} AS became,
                     min(date_sub('second', o.received_at, n.received_at)) AS delay
              FROM oldest o JOIN trip_arrivals n USING (bikeid, starttime)
              WHERE o.{name} IS DISTINCT FROM n.{name} GROUP BY ALL)
        HAVING count(*) > 0""" for name in TRIP_COLUMNS
)
CORRECTION_AUDIT_SQL = f"""
    WITH oldest AS MATERIALIZED (
        FROM trip_arrivals QUALIFY row_number() OVER (
            PARTITION BY bikeid, starttime ORDER BY received_at, arrival_id) = 1)
    {_CORRECTED_COLUMNS}"""


def redelivered_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's new rows, within-file duplicates and rows seen in earlier files."""
    return deliveries.count_redelivered_rows(raw_trips(spark, data_dir))


REDELIVERED_ROWS_BY_FILE_SQL = """
    SELECT source_file, count(*) AS row_count, count(*) FILTER (overall = 1) AS new_rows,
           count(*) FILTER (in_file > 1) AS own_repeats,
           count(*) FILTER (in_file = 1) - new_rows AS earlier_rows
    FROM (SELECT source_file,
                 row_number() OVER (PARTITION BY cells ORDER BY landed_at, source_file) AS overall,
                 row_number() OVER (PARTITION BY cells, source_file) AS in_file
          FROM (SELECT source_file, landed_at,
                       list_value(*COLUMNS(* EXCLUDE (source_file, landed_at))) AS cells
                FROM raw_trips))
    GROUP BY 1"""
