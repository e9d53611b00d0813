"""Queries for trip demand by time and location."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.queries import sql_terms as sql
from spokeflow.queries.tables import read_trips
from spokeflow.reports import demand


def duration_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by duration and distance bucket for each user type."""
    return demand.duration_distance_histogram(read_trips(spark, data_dir))


DURATION_DISTANCE_HISTOGRAM_SQL = f"""
    SELECT usertype,
           CASE WHEN tripduration >= 7200 THEN 120
                WHEN tripduration >= 0 THEN tripduration // 300 * 5 END::INTEGER AS minutes_from,
           if(trip_distance >= 10, 10, floor(trip_distance))::INTEGER AS km_from,
           count(*) AS trip_count,
           count(*) / sum(count(*)) OVER (PARTITION BY usertype) AS trip_share
    FROM {sql.TRIPS} GROUP BY 1, 2, 3"""


def demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per grid cell and year, for heat maps."""
    return demand.demand_grid(read_trips(spark, data_dir))


DEMAND_GRID_SQL = f"""
    SELECT measurement_year,
           floor(lat * 100)::INTEGER AS cell_y, floor(lon * 100)::INTEGER AS cell_x,
           count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals
    FROM (SELECT measurement_year, start_station_latitude AS lat, start_station_longitude AS lon,
                 true AS departs
          FROM {sql.TRIPS} WHERE {sql.has_valid_coordinates("start")}
          UNION ALL
          SELECT measurement_year, end_station_latitude, end_station_longitude, false
          FROM {sql.TRIPS} WHERE {sql.has_valid_coordinates("end")})
    GROUP BY 1, 2, 3"""


def daily_ridership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily trip counts with a 7-day rolling average and year-to-date total."""
    return demand.daily_trend(read_trips(spark, data_dir))


_DATE_SPINE = """(
    SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE
    FROM ridden) AS calendar(trip_date)"""
DAILY_RIDERSHIP_TREND_SQL = f"""
    WITH ridden AS (
        SELECT trip_date, count(*) AS n, avg(tripduration) AS avg_trip_duration
        FROM {sql.TRIPS} GROUP BY 1)
    SELECT trip_date, coalesce(n, 0) AS trip_count, avg_trip_duration,
           avg(coalesce(n, 0)) OVER (ORDER BY trip_date ROWS 6 PRECEDING) AS trips_7day_avg,
           (sum(coalesce(n, 0)) OVER (PARTITION BY year(trip_date) ORDER BY trip_date))::BIGINT
               AS trips_year_to_date
    FROM {_DATE_SPINE} LEFT JOIN ridden USING (trip_date)"""


def low_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with trip counts below 25% of the baseline for their weekday and season."""
    return demand.low_volume_days(read_trips(spark, data_dir))


LOW_VOLUME_DAYS_SQL = f"""
    WITH ridden AS (
        SELECT ({sql.parse_timestamp_any_format("trim(starttime, ' ')")})::DATE AS trip_date, count(*) AS n
        FROM trips GROUP BY 1),
    days AS (
        SELECT trip_date, coalesce(n, 0) AS trip_count,
               8 * n > median(n) OVER (PARTITION BY isodow(trip_date) ORDER BY trip_date
                                       ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING) AS delivered
        FROM {_DATE_SPINE} LEFT JOIN ridden USING (trip_date)),
    nearest AS (
        SELECT own.trip_date, own.trip_count, other.trip_count AS usual
        FROM days own JOIN days other ON isodow(own.trip_date) = isodow(other.trip_date)
        WHERE other.delivered AND other.trip_date != own.trip_date
        QUALIFY row_number() OVER (PARTITION BY own.trip_date, other.trip_date < own.trip_date
                                   ORDER BY abs(other.trip_date - own.trip_date)) <= 3)
    SELECT trip_date, trip_count, median(usual) AS usual_count
    FROM nearest GROUP BY 1, 2 HAVING trip_count < usual_count / 4"""


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's departures by day of week and hour, and flag its peak hour."""
    return demand.hourly_profile(read_trips(spark, data_dir))


STATION_HOURLY_PROFILE_SQL = f"""
    SELECT *, departures / sum(departures) OVER (PARTITION BY start_station_id) AS station_share,
           row_number() OVER (PARTITION BY start_station_id
                              ORDER BY departures DESC, day_of_week, hour_of_day) = 1 AS is_peak
    FROM (SELECT start_station_id, isodow(started_at)::INTEGER AS day_of_week,
                 hour(started_at)::INTEGER AS hour_of_day, count(*) AS departures
          FROM {sql.TRIPS} WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL
          GROUP BY ALL)"""


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily net bike flow and the bikes and free docks it needed."""
    return demand.net_flow(read_trips(spark, data_dir))


STATION_NET_FLOW_SQL = f"""
    WITH dockings AS (
        SELECT start_station_id AS station_id, started_at AS moment, -1 AS change
        FROM {sql.DISTINCT_TRIPS}
        UNION ALL SELECT end_station_id, stopped_at, 1 FROM {sql.DISTINCT_TRIPS})
    SELECT station_id, moment::DATE AS flow_date, count(*) FILTER (change < 0) AS departures,
           count(*) FILTER (change > 0) AS arrivals, sum(change)::BIGINT AS net_flow,
           greatest(0, -min(balance))::BIGINT AS bikes_needed,
           greatest(0, max(balance))::BIGINT AS docks_needed
    FROM (SELECT *,
                 sum(change) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS balance
          FROM dockings WHERE station_id IS NOT NULL AND moment IS NOT NULL)
    GROUP BY 1, 2"""
