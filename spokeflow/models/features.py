"""Trip features shared by the models. Unparseable or implausible values yield null, not errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.geo import is_valid_coordinate, trip_distance
from spokeflow.functions.names import with_pushdown_barrier
from spokeflow.functions.times import parse_timestamp_lenient
from spokeflow.schemas import END_COORDINATE_COLUMNS, START_COORDINATE_COLUMNS

_MAX_PLAUSIBLE_KM = 100
_CELLS_PER_DEGREE = 100


def with_trip_features(trips: DataFrame) -> DataFrame:
    """Add ``started_at``, ``hour``, ``weekend``, ``km``, ``is_loop`` and ``age``.

    None of these features depends on the duration, the stop time or the user type.
    """
    has_valid_coords = is_valid_coordinate(
        *START_COORDINATE_COLUMNS
    ) & is_valid_coordinate(*END_COORDINATE_COLUMNS)
    raw_km = F.when(has_valid_coords, trip_distance())
    base_features = with_pushdown_barrier(
        started_at=parse_timestamp_lenient("starttime"), any_km=raw_km
    )
    return (
        trips.select("*", base_features)
        .selectExpr(
            "*",
            "hour(started_at) AS hour",
            "weekday(started_at) >= 5 AS weekend",
            f"if(any_km <= {_MAX_PLAUSIBLE_KM}, any_km, NULL) AS km",
            "coalesce(start_station_id = end_station_id OR any_km = 0, false) AS is_loop",
            "try_subtract(year(started_at), birth_year) AS any_age",
            "if(any_age BETWEEN 10 AND 99, any_age, NULL) AS age",
        )
        .drop("any_km", "any_age")
    )


def log_bucket_sql(expr: str, unit: float = 1.0, per_doubling: int = 1) -> str:
    """Return SQL for a value's log-scale bucket index, preserving the value's sign."""
    magnitude = (
        f"ceil({per_doubling} * log2(1 + abs(double({expr})) / {float(unit)!r}D))"
    )
    return f"if({expr} < 0, -1, 1) * {magnitude}"


def map_cell_sql(endpoint: str) -> str:
    """Return SQL for the grid cell id of a trip's ``start`` or ``end``; null if out of range."""
    lat = f"{endpoint}_station_latitude"
    lon = f"{endpoint}_station_longitude"
    row, column = (f"floor({degrees} * {_CELLS_PER_DEGREE})" for degrees in (lat, lon))
    cell_id = f"{row} * {361 * _CELLS_PER_DEGREE} + {column}"
    return f"if(abs({lat}) <= 90 AND abs({lon}) <= 180, {cell_id}, NULL)"
