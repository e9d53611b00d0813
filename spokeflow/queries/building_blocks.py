"""Queries that run individual pipeline steps over a full table.

They serve as usage examples and allow each step to be tested or benchmarked in isolation.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions import geo, times
from spokeflow.operators import fields, inference, mapping, statistics
from spokeflow.plans import daily
from spokeflow.queries import sql_terms as sql
from spokeflow.queries.tables import (
    YEAR_END,
    read_trip_arrivals,
    cataloged,
    create_delivery_folder,
    split_deliveries_by_landing_time,
    raw_trips,
    restore_deliveries,
    table_path,
    read_trips,
    with_archived_path,
)
from spokeflow.reports.raw import delivered_columns
from spokeflow.schemas import (
    ARRIVAL_SCHEMA,
    END_COORDINATE_COLUMNS,
    START_COORDINATE_COLUMNS,
    TRIP_MAPPING,
    TRIP_SCHEMA,
)
from spokeflow.sources import catalog, curated, landing, parquet, snapshots
from spokeflow.sources.replay import restore_files
from spokeflow.sources.scratch import create_scratch_folder


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and non-null bike IDs in each file accepted by the CSV scan."""
    raw_df = landing.scan_raw(spark, restore_deliveries(spark, data_dir).path)
    by_file = with_archived_path(raw_df).groupBy("file_path")
    return by_file.agg(
        F.count("*").alias("row_count"), F.count("bikeid").alias("rows_with_bike")
    )


SCAN_RAW_SQL = f"""
    SELECT file_path, count(*) AS row_count, count({sql.LANDED_CELLS["bikeid"]}) AS rows_with_bike
    FROM {sql.LANDED_ROWS} GROUP BY 1"""


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each source column in the raw table, with value counts per type."""
    raw_df = raw_trips(spark, data_dir)
    return inference.infer_schema(raw_df, delivered_columns(raw_df)).drop(
        "column_position"
    )


_RAW_COLUMNS = """(
    SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (source_file, landed_at) FROM raw_trips))"""
INFER_SCHEMA_SQL = f"""
    SELECT column_name, {sql.INFERRED_TYPE}, {sql.CLASS_COUNTS}
    FROM {_RAW_COLUMNS} LEFT JOIN {sql.RAW_CELLS} USING (column_name) GROUP BY 1"""


# These CSV options preserve quotes, line breaks, leading/trailing whitespace and microseconds.
_LOSSLESS_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the arrivals as CSV, register them as a catalog table and query it with SQL."""
    export_dir = create_scratch_folder(spark, "exports")
    # Spark reads the null marker as null even when quoted, so it must not match any real value.
    options = _LOSSLESS_CSV | {"nullValue": f"null-{uuid.uuid4().hex}"}
    read_trip_arrivals(spark, data_dir).write.format("csv").options(**options).save(
        f"{export_dir}/arrivals"
    )
    with catalog.scratch_database(spark) as database:
        table_name = f"{database}.arrivals"
        catalog.register_table(
            spark, table_name, export_dir.path, ARRIVAL_SCHEMA, **options
        )
        return spark.sql(f"SELECT * FROM {table_name}")


REGISTER_TABLE_SQL = (
    f"SELECT arrival_id, received_at, {sql.TRIP_FIELDS} FROM trip_arrivals"
)


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table from the catalog and summarize it by source file."""
    with cataloged(spark, data_dir, "raw_trips") as database:
        by_file = catalog.scan_catalog(spark, database, "raw_trips").groupBy(
            "source_file"
        )
        return by_file.agg(
            F.max("landed_at").alias("landed_at"), F.count("*").alias("row_count")
        )


SCAN_CATALOG_SQL = """
    SELECT source_file, max(landed_at) AS landed_at, count(*) AS row_count
    FROM raw_trips GROUP BY 1"""


def write_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append archived trips and then arrivals to a curated dataset, and read it back."""
    curated_path = create_scratch_folder(spark, "curated").path
    trips_df = read_trips(spark, data_dir)
    curated.write_curated(trips_df, curated_path, "archive")
    curated.write_curated(
        read_trip_arrivals(spark, data_dir).select(trips_df.columns),
        curated_path,
        "arrivals",
    )
    return curated.read_curated(spark, curated_path)


WRITE_CURATED_SQL = f"SELECT * FROM {sql.BOTH_TABLES}"


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived trips and arrivals in place as one table, despite their different schemas."""
    paths = [table_path(data_dir, name) for name in ("trips", "trip_arrivals")]
    return parquet.scan_parquet(spark, paths, TRIP_SCHEMA)


SCAN_PARQUET_SQL = f"SELECT * FROM {sql.BOTH_TABLES}"


def _arrivals_snapshot(spark: SparkSession, data_dir: str) -> str:
    stats_df = statistics.station_year_stats(read_trip_arrivals(spark, data_dir))
    return snapshots.write_snapshot(
        stats_df, create_scratch_folder(spark, "snapshots").path
    )


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish arrival statistics as a snapshot named for the current minute and read it back."""
    return snapshots.read_snapshot(spark, _arrivals_snapshot(spark, data_dir))


WRITE_SNAPSHOT_SQL = sql.station_year_statistics("trip_arrivals")


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the arrivals snapshot into a new warehouse table and read it back."""
    snapshot = _arrivals_snapshot(spark, data_dir)
    location = create_scratch_folder(spark, "warehouse")
    with catalog.scratch_database(spark) as database:
        catalog.load_table(
            spark, snapshot, f"{database}.station_years", location=location.path
        )
        return catalog.scan_catalog(spark, database, "station_years")


LOAD_TABLE_SQL = sql.station_year_statistics("trip_arrivals")

_YEARS_PER_STATION = """
    SELECT start_station_name,
           min(measurement_year) AS first_year,
           max(measurement_year) AS last_year,
           max(max_trip_duration) AS longest_duration
    FROM arrivals_snapshot GROUP BY start_station_name"""


def query_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the arrivals snapshot with SQL for each station's year range and longest duration."""
    snapshot = _arrivals_snapshot(spark, data_dir)
    return catalog.query_external(
        spark, snapshot, "arrivals_snapshot", _YEARS_PER_STATION
    )


QUERY_EXTERNAL_SQL = (
    f"WITH arrivals_snapshot AS ({WRITE_SNAPSHOT_SQL}) {_YEARS_PER_STATION}"
)


def apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard trip mapping to the raw table without writing the result."""
    raw_df = raw_trips(spark, data_dir)
    return mapping.apply_mapping(
        raw_df, mapping.match_sources(TRIP_MAPPING, raw_df.columns)
    )


APPLY_MAPPING_SQL = f"SELECT * FROM {sql.CURATED_RAW}"


def resolve_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw table's mixed-type columns and count non-null values per field."""
    raw_df = raw_trips(spark, data_dir)
    return fields.count_field_values(
        inference.resolve_choice(raw_df.select(delivered_columns(raw_df)))
    )


RESOLVE_CHOICE_SQL = f"""
    SELECT if(mixed, column_name || '.' || member, column_name) AS field_path,
           count(cell) AS value_count, (SELECT count(*) FROM raw_trips) AS row_count
    FROM {_RAW_COLUMNS} LEFT JOIN {sql.RESOLVED_CELLS} USING (column_name)
    WHERE cell IS NOT NULL OR mixed IS NOT true GROUP BY 1"""


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the measurement year and trip measures to each arrival."""
    return statistics.derive_features(read_trip_arrivals(spark, data_dir))


DERIVE_FEATURES_SQL = (
    f"SELECT * EXCLUDE (trip_date, started_at, stopped_at) FROM {sql.ARRIVALS}"
)


def project_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project archived trips to the four columns used to compute the statistics."""
    return statistics.project_measures(
        statistics.derive_features(read_trips(spark, data_dir))
    )


PROJECT_MEASURES_SQL = f"""
    SELECT start_station_name, measurement_year, trip_duration, trip_distance FROM {sql.TRIPS}"""


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics per station and year without reading coordinate columns."""
    return statistics.duration_stats(
        statistics.derive_features(read_trips(spark, data_dir))
    )


DURATION_STATS_SQL = f"""
    SELECT start_station_name, measurement_year, {sql.DURATION_AGGREGATES}
    FROM {sql.TRIPS} GROUP BY 1, 2"""


def distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance statistics per station and year."""
    return statistics.distance_stats(
        statistics.derive_features(read_trips(spark, data_dir))
    )


DISTANCE_STATS_SQL = f"""
    SELECT start_station_name, measurement_year, {sql.DISTANCE_AGGREGATES}
    FROM {sql.TRIPS} GROUP BY 1, 2"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten arrivals, ordered by time received."""
    return statistics.preview(
        read_trip_arrivals(spark, data_dir), 10, ["received_at", "arrival_id"]
    )


PREVIEW_SQL = """
    SELECT (row_number() OVER (ORDER BY received_at, arrival_id))::INTEGER AS row_no, *
    FROM trip_arrivals QUALIFY row_no <= 10"""


def central_angle_cos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arrival's central angle cosine, or null unless all coordinates are finite."""
    coordinate_cols = (*START_COORDINATE_COLUMNS, *END_COORDINATE_COLUMNS)
    cosine = F.when(
        geo.is_finite(*coordinate_cols), geo.central_angle_cos(*coordinate_cols)
    )
    return read_trip_arrivals(spark, data_dir).select(
        "arrival_id", cosine.alias("central_angle_cos")
    )


CENTRAL_ANGLE_COS_SQL = f"""
    SELECT arrival_id, CASE WHEN {sql.ALL_FINITE} THEN {sql.COSINE} END AS central_angle_cos
    FROM trip_arrivals"""


def great_circle_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arrival's great-circle distance in kilometres."""
    distance = geo.great_circle_km(*START_COORDINATE_COLUMNS, *END_COORDINATE_COLUMNS)
    return read_trip_arrivals(spark, data_dir).select(
        "arrival_id", distance.alias("distance_km")
    )


GREAT_CIRCLE_KM_SQL = (
    f"SELECT arrival_id, {sql.DISTANCE} AS distance_km FROM trip_arrivals"
)


def measurement_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived trips per measurement year, including those with a null year."""
    year = times.measurement_year("starttime").alias("measurement_year")
    return read_trips(spark, data_dir).groupBy(year).agg(statistics.trip_count())


MEASUREMENT_YEAR_SQL = f"""
    SELECT measurement_year, count(*) AS trip_count FROM {sql.TRIPS} GROUP BY 1"""


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics from a second daily run, which curates only newly landed files."""
    landing_root = create_delivery_folder(spark).parent
    work_dir = create_scratch_folder(spark, "daily")
    paths = landing_root.path, f"{work_dir}/curated", f"{work_dir}/snapshots"
    with catalog.scratch_database(spark) as database:
        for lines_df, run_time in zip(
            split_deliveries_by_landing_time(spark, data_dir),
            (YEAR_END, None),
            strict=True,
        ):
            restore_files(lines_df, landing_root.path)
            snapshot_df = daily.run_pipeline(spark, *paths, run_time, database)
    return snapshot_df


RUN_PIPELINE_SQL = sql.station_year_statistics(sql.CURATED_LANDED)
