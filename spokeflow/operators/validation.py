"""Basic data quality rules for curated trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.geo import is_valid_coordinate
from spokeflow.functions.times import parse_iso_timestamp_prefix
from spokeflow.schemas import END_COORDINATE_COLUMNS, START_COORDINATE_COLUMNS

# The violation condition for each rule, in the order they appear in the ``reasons`` column.
RULES = {
    "bad_duration": "coalesce(tripduration, 0) <= 0",
    "bad_time": "_started IS NULL OR _stopped IS NULL",
    "stop_before_start": "_stopped < _started",
    "missing_station": """
        start_station_id IS NULL OR trim(coalesce(start_station_name, '')) = ''
        OR end_station_id IS NULL OR trim(coalesce(end_station_name, '')) = ''""",
    "bad_coordinates": "NOT _located",
    "missing_bike": "bikeid IS NULL",
}


def with_rule_violations(trips: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated names of all violated rules, null for a valid trip."""
    temp_columns = {
        "_started": parse_iso_timestamp_prefix("starttime"),
        "_stopped": parse_iso_timestamp_prefix("stoptime"),
        "_located": is_valid_coordinate(*START_COORDINATE_COLUMNS)
        & is_valid_coordinate(*END_COORDINATE_COLUMNS),
    }
    violations = F.concat_ws(
        ",", *(F.when(F.expr(condition), name) for name, condition in RULES.items())
    )
    reasons = F.nullif(violations, F.lit(""))
    return (
        trips.withColumns(temp_columns)
        .withColumn("reasons", reasons)
        .drop(*temp_columns)
    )
