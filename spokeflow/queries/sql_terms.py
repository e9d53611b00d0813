"""DuckDB SQL fragments shared across queries."""

from spokeflow.schemas import DELIVERY_HEADER, TRIP_COLUMNS, TRIP_TYPES

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(expr: str) -> str:
    prefix = f"left(trim({expr}, ' '), 10)"
    return f"""CASE WHEN regexp_full_match({prefix}, '{_DATE}') AND {prefix} >= '0001'
                    THEN TRY_CAST({prefix} AS DATE) END"""


def parse_timestamp(expr: str) -> str:
    prefix = f"left(trim({expr}, ' '), 19)"
    pattern = _DATE + "[ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2}"
    return f"""CASE WHEN regexp_full_match({prefix}, '{pattern}')
                     AND {prefix} >= '0001' THEN TRY_CAST({prefix} AS TIMESTAMP) END"""


def parse_timestamp_any_format(expr: str) -> str:
    iso_pattern = r"....-.{14}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"
    slash_pattern = "([0-9]{1,2}/){2}[0-9]{4} [0-9]{1,2}(:[0-9]{2}){1,2}"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{iso_pattern}')
        THEN {parse_timestamp(expr)}
             + to_microseconds(rpad(regexp_extract({expr}, '\.([0-9]+)', 1), 6, '0')::BIGINT)
        WHEN regexp_full_match({expr}, '{slash_pattern}') AND NOT contains({expr}, '/0000')
        THEN try_strptime({expr}, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) END"""


def has_valid_coordinates(side: str) -> str:
    lat = f"{side}_station_latitude"
    lon = f"{side}_station_longitude"
    return f"""coalesce({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180
                        AND NOT ({lat} = 0 AND {lon} = 0), false)"""


def safe_cast(cell: str, data_type: str) -> str:
    if data_type == "string":
        return cell
    pattern = "[+-]?[0-9]+" if data_type == "bigint" else f"{_DECIMAL}|[Nn][Aa][Nn]"
    return f"""CASE WHEN regexp_full_match(trim({cell}, ' '), '{pattern}')
                    THEN TRY_CAST(trim({cell}, ' ') AS {data_type}) END"""


def infer_cell_type(cell: str) -> str:
    return f"""CASE WHEN {cell} IS NULL THEN 'null'
                    WHEN regexp_full_match(trim({cell}, ' '), '[+-]?[0-9]{{1,18}}') THEN 'long'
                    WHEN regexp_full_match(trim({cell}, ' '), '{_DECIMAL}') THEN 'double'
                    ELSE 'string' END"""


TRIP_FIELDS = ", ".join(TRIP_COLUMNS)
BOTH_TABLES = f"(SELECT {TRIP_FIELDS} FROM trips UNION ALL SELECT {TRIP_FIELDS} FROM trip_arrivals)"

ALL_FINITE = """isfinite(start_station_latitude) AND isfinite(start_station_longitude)
                AND isfinite(end_station_latitude) AND isfinite(end_station_longitude)"""
COSINE = """sin(radians(start_station_latitude)) * sin(radians(end_station_latitude))
            + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
            * cos(radians(start_station_longitude) - radians(end_station_longitude))"""
DISTANCE = f"""CASE WHEN NOT coalesce({ALL_FINITE}, false) THEN NULL
                    WHEN start_station_latitude = end_station_latitude
                     AND start_station_longitude = end_station_longitude THEN 0
                    ELSE 6371.0 * acos(least(1, greatest(-1, {COSINE}))) END"""


def with_features(table: str = "trips") -> str:
    """Build a subquery that adds the trip date, year, timestamps and measures to a table."""
    return f"""(SELECT *, {parse_date("starttime")} AS trip_date,
                       CAST(year({parse_date("starttime")}) AS INTEGER) AS measurement_year,
                       {parse_timestamp("starttime")} AS started_at, {parse_timestamp("stoptime")} AS stopped_at,
                       tripduration AS trip_duration, {DISTANCE} AS trip_distance
                FROM {table})"""


TRIPS = with_features()
DISTINCT_TRIPS = with_features("(SELECT DISTINCT * FROM trips)")
ARRIVALS = with_features("trip_arrivals")

DURATION_AGGREGATES = """min(trip_duration) AS min_trip_duration,
    avg(trip_duration) AS avg_trip_duration, max(trip_duration) AS max_trip_duration"""
DISTANCE_AGGREGATES = """min(trip_distance) AS min_trip_distance,
    avg(trip_distance) AS avg_trip_distance, max(trip_distance) AS max_trip_distance"""
ALL_AGGREGATES = f"{DURATION_AGGREGATES}, {DISTANCE_AGGREGATES}"


def station_year_statistics(table: str, counted: bool = False) -> str:
    trip_count = "count(*) AS trip_count," if counted else ""
    return f"""SELECT start_station_name, measurement_year, {trip_count} {ALL_AGGREGATES}
               FROM {with_features(table)} GROUP BY 1, 2"""


LATEST_ARRIVALS = """(
    SELECT * FROM trip_arrivals WHERE bikeid IS NOT NULL AND starttime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bikeid, starttime ORDER BY received_at DESC, arrival_id DESC) = 1)"""

_TYPED_RAW_FIELDS = ", ".join(
    f"{safe_cast(name.replace('_', ''), data_type)} AS {name}"
    for name, data_type in TRIP_TYPES.items()
)
CURATED_RAW = f"(SELECT {_TYPED_RAW_FIELDS} FROM raw_trips)"

RAW_CELLS = f"""(
    SELECT *, {infer_cell_type("cell")} AS cell_class FROM raw_trips
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file, landed_at)))))"""

# Raw cells with a flag for mixed-type columns and the struct field each value would map to.
RESOLVED_CELLS = f"""(
    SELECT *, bool_or(cell_class = 'string') OVER c
              AND bool_or(cell_class IN ('long', 'double')) OVER c AS mixed,
           CASE WHEN cell_class IN ('string', 'null') THEN cell_class
                WHEN bool_or(cell_class = 'double') OVER c THEN 'double' ELSE 'long' END AS member
    FROM {RAW_CELLS} WINDOW c AS (PARTITION BY column_name))"""

_EXPECTED_ROWS = ", ".join(
    f"('{name.replace('_', '')}', '{name}', '{data_type}')"
    for name, data_type in TRIP_TYPES.items()
)
EXPECTED_TYPES = (
    f"(VALUES {_EXPECTED_ROWS}) AS expected(column_name, target, expected_type)"
)

CLASS_COUNTS = ", ".join(
    f"count(*) FILTER (cell_class = '{cell_type}') AS n_{cell_type}"
    for cell_type in ("long", "double", "string", "null")
)
INFERRED_TYPE = """
    CASE WHEN count(*) FILTER (cell_class != 'null') = 0 THEN 'null'
         WHEN bool_and(cell_class IN ('long', 'null')) THEN 'bigint'
         WHEN bool_and(cell_class != 'string') THEN 'double'
         WHEN bool_and(cell_class IN ('string', 'null')) THEN 'string'
         ELSE 'choice' END AS inferred_type"""

STANDARD_HEADER = str(list(DELIVERY_HEADER))


def split_lines(table: str) -> str:
    """Build a subquery adding each CSV line's cells (null if misquoted) and its file's header."""
    return rf"""(
    SELECT *, first_value(cells) OVER (PARTITION BY file_path ORDER BY line_no) AS header
    FROM (
        SELECT *, CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN [CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
                  FOR cell IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
            END AS cells
        FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
                     regexp_replace(if(is_header AND line_text[1] = chr(65279), line_text[2:],
                                       line_text), '\r$', '') AS record
              FROM {table})))"""


SPLIT_LINES = split_lines("landing_lines")
IS_LOADABLE = f"header = {STANDARD_HEADER} AND len(cells) = 15 AND cells != header"
LANDED_ROWS = f"(SELECT * FROM {SPLIT_LINES} WHERE starts_with(file_path, 'data/') AND {IS_LOADABLE})"

LANDED_CELLS = {
    name: f"nullif(cells[{n}], '')" for n, name in enumerate(TRIP_COLUMNS, start=1)
}
TYPED_LANDED_FIELDS = ", ".join(
    f"{safe_cast(cell, TRIP_TYPES[name])} AS {name}"
    for name, cell in LANDED_CELLS.items()
)
CURATED_LANDED = f"(SELECT {TYPED_LANDED_FIELDS} FROM {LANDED_ROWS})"
