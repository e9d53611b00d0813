"""Schemas of the tables shared between jobs."""

from typing import NamedTuple


class FieldMapping(NamedTuple):
    """Mapping from a source column and type to a target column and type."""

    source: str
    source_type: str
    target: str
    target_type: str


def ddl(column_types: dict[str, str]) -> str:
    """Build a Spark DDL schema string from a dictionary of column names to type names."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


# Trip deliveries land under this prefix of the landing folder; anything else there is ignored.
DELIVERY_PREFIX = "data/"

# The standard header of a trip delivery, in file order, with the type of each column.
DELIVERY_TYPES = {
    "tripduration": "bigint",
    "starttime": "string",
    "stoptime": "string",
    "start station id": "bigint",
    "start station name": "string",
    "start station latitude": "double",
    "start station longitude": "double",
    "end station id": "bigint",
    "end station name": "string",
    "end station latitude": "double",
    "end station longitude": "double",
    "bikeid": "bigint",
    "usertype": "string",
    "birth year": "bigint",
    "gender": "bigint",
}
DELIVERY_HEADER = tuple(DELIVERY_TYPES)

TRIP_MAPPING = tuple(
    FieldMapping(name, "string", name.replace(" ", "_"), data_type)
    for name, data_type in DELIVERY_TYPES.items()
)
TRIP_TYPES = {field.target: field.target_type for field in TRIP_MAPPING}
TRIP_COLUMNS = tuple(TRIP_TYPES)
TRIP_SCHEMA = ddl(TRIP_TYPES)

START_COORDINATE_COLUMNS = ("start_station_latitude", "start_station_longitude")
END_COORDINATE_COLUMNS = ("end_station_latitude", "end_station_longitude")
ROUTE_KEY = ("start_station_id", "end_station_id")
# Natural key: corrections match the trip they replace on bike id and the exact start time string.
TRIP_KEY = ("bikeid", "starttime")

ARRIVAL_SCHEMA = f"arrival_id bigint, received_at timestamp_ntz, {TRIP_SCHEMA}"
LINE_SCHEMA = (
    "file_path string, line_no bigint, landed_at timestamp_ntz, line_text string"
)

# The partition columns of a compacted folder.
MONTH_TYPES = {"trip_year": "int", "trip_month": "int"}

STATION_YEAR_KEY = ("start_station_name", "measurement_year")
STATISTICS_TYPES = {
    "start_station_name": "string",
    "measurement_year": "int",
    "min_trip_duration": "bigint",
    "avg_trip_duration": "double",
    "max_trip_duration": "bigint",
    "min_trip_distance": "double",
    "avg_trip_distance": "double",
    "max_trip_distance": "double",
}
STATISTICS_SCHEMA = ddl(STATISTICS_TYPES)
METRIC_COLUMNS = tuple(
    name for name in STATISTICS_TYPES if name not in STATION_YEAR_KEY
)
