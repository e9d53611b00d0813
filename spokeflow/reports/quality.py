"""Data quality reports on curated trips, for review before statistics are published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.geo import is_finite
from spokeflow.functions.times import parse_timestamp_strict, measurement_year
from spokeflow.operators.fields import HAS_VALUE, distinct_field_values
from spokeflow.operators.versions import count_copies
from spokeflow.schemas import STATION_YEAR_KEY, TRIP_COLUMNS


def with_normalized_times(trips: DataFrame) -> DataFrame:
    """Add ``started_at``, ``stopped_at`` and ``start_layout`` (the format of ``starttime``)."""
    start_format_sql = """
        CASE WHEN started_at IS NULL THEN 'unreadable'
             WHEN contains(starttime, '/') THEN 'slash' ELSE 'iso' END"""
    return trips.withColumns(
        {
            "started_at": parse_timestamp_strict("starttime"),
            "stopped_at": parse_timestamp_strict("stoptime"),
        }
    ).withColumn("start_layout", F.expr(start_format_sql))


def profile_columns(trips: DataFrame) -> DataFrame:
    """Profile columns by year: row, null and exact distinct counts, finite range and max length."""
    trips_with_year = trips.withColumn("measurement_year", measurement_year())
    value_counts = distinct_field_values(trips_with_year, by=["measurement_year"])
    numeric_value = F.expr("coalesce(double(long_value), double_value)")
    finite_value = F.when(is_finite(numeric_value), numeric_value)
    return value_counts.groupBy(
        "measurement_year", F.col("field_path").alias("column_name")
    ).agg(
        F.sum("cell_count").alias("row_count"),
        F.expr(f"sum(if({HAS_VALUE}, 0, cell_count)) AS null_count"),
        F.expr(f"count_if({HAS_VALUE}) AS distinct_count"),
        F.min(finite_value).alias("min_number"),
        F.max(finite_value).alias("max_number"),
        F.max(F.length("string_value")).alias("max_length"),
    )


def duplicate_bias(trips: DataFrame) -> DataFrame:
    """Compare average duration before and after deduplication for station-years with duplicates."""
    row_counts = count_copies(trips.select(*TRIP_COLUMNS))
    counts_with_year = row_counts.withColumn("measurement_year", measurement_year())
    duration_count = "sum(copies) FILTER (WHERE tripduration IS NOT NULL)"
    return (
        counts_with_year.groupBy(*STATION_YEAR_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_count"),
            F.expr(
                f"sum(double(tripduration) * copies) / {duration_count} AS avg_with_repeats"
            ),
            F.avg("tripduration").alias("avg_without_repeats"),
        )
        .filter("row_count > distinct_count")
    )
