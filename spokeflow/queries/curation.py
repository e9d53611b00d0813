"""Queries that curate the raw table and report on schema changes and data quality."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import measurement_year
from spokeflow.operators import curation, fields
from spokeflow.operators.inference import resolve_choice
from spokeflow.operators.mapping import apply_mapping
from spokeflow.operators.statistics import trip_count
from spokeflow.plans.curate import curate_table
from spokeflow.plans.runs import Run
from spokeflow.queries import sql_terms as sql
from spokeflow.queries.tables import cataloged, raw_trips, split_by_time
from spokeflow.reports import raw
from spokeflow.sources.curated import read_curated, write_curated
from spokeflow.sources.parquet import scan_parquet
from spokeflow.sources.scratch import materialize, create_scratch_folder

# Files delivered on or after this date omit the rider's birth year and gender.
RIDER_DETAILS_END = datetime(2021, 4, 1)

RIDE_MAPPING = (
    ("source_file", "string", "origin", "string"),
    ("bikeid", "string", "bike_id", "bigint"),
    ("starttime", "string", "started", "string"),
    ("tripduration", "string", "duration_seconds", "double"),
    ("startstationid", "string", "from_station", "bigint"),
    ("endstationid", "string", "to_station", "bigint"),
    ("birthyear", "string", "birth_year", "double"),
    ("birthyear", "string", "birth_year_text", "string"),
    ("ridetype", "string", "ride_type", "string"),
)


def _run_curate_job(spark: SparkSession, data_dir: str, on_conflict: str) -> str:
    """Register the raw table in the catalog, curate it into a new folder and return the path."""
    curated_path = create_scratch_folder(spark, "curated").path
    run = Run("raw-trips", task="curate")
    with cataloged(spark, data_dir, "raw_trips") as database:
        curate_table(
            spark, database, "raw_trips", curated_path, run, on_conflict=on_conflict
        )
    return curated_path


def curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the curate job on the raw table and return all rows with 15 typed columns."""
    return read_curated(spark, _run_curate_job(spark, data_dir, "null"))


CURATE_TRIPS_SQL = f"SELECT * FROM {sql.CURATED_RAW}"


def curate_trips_keep_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields written when numeric columns containing text are kept as structs."""
    curated_path = _run_curate_job(spark, data_dir, "struct")
    return raw.describe_fields(scan_parquet(spark, curated_path, recursive=True))


CURATE_TRIPS_KEEP_CONFLICTS_SQL = f"""
    WITH placed AS (
        SELECT cell, mixed AND expected_type != 'string' AS split,
               if(split, target || '.' || member, target) AS field_path,
               if(split, replace(member, 'long', 'bigint'), expected_type) AS field_type
        FROM {sql.RESOLVED_CELLS} JOIN {sql.EXPECTED_TYPES} USING (column_name)),
    valued AS (
        SELECT field_path, field_type,
               CASE field_type WHEN 'bigint' THEN ({sql.safe_cast("cell", "bigint")})::VARCHAR
                               WHEN 'double' THEN ({sql.safe_cast("cell", "double")} + 0.0)::VARCHAR
                               ELSE cell END AS value
        FROM placed)
    SELECT field_path, field_type, count(*) AS value_count, count(DISTINCT value) AS distinct_count
    FROM valued WHERE value IS NOT NULL GROUP BY 1, 2"""


def apply_custom_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast raw columns using a custom mapping that includes a missing source column."""
    return apply_mapping(raw_trips(spark, data_dir), RIDE_MAPPING)


APPLY_CUSTOM_MAPPING_SQL = f"""
    SELECT source_file AS origin, {sql.safe_cast("bikeid", "bigint")} AS bike_id, starttime AS started,
           {sql.safe_cast("tripduration", "double")} AS duration_seconds,
           {sql.safe_cast("startstationid", "bigint")} AS from_station,
           {sql.safe_cast("endstationid", "bigint")} AS to_station,
           {sql.safe_cast("birthyear", "double")} AS birth_year, birthyear AS birth_year_text,
           NULL::VARCHAR AS ride_type
    FROM raw_trips"""


def resolve_mixed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw columns that mix numbers and text into typed fields and count each value."""
    raw_df = raw_trips(spark, data_dir)
    return raw.count_resolved_values(
        resolve_choice(raw_df, raw.delivered_columns(raw_df))
    )


RESOLVE_MIXED_COLUMNS_SQL = f"""
    SELECT column_name,
           if(member = 'long', {sql.safe_cast("cell", "bigint")}, NULL) AS long_value,
           if(member = 'double', {sql.safe_cast("cell", "double")}, NULL) AS double_value,
           if(member = 'string', cell, NULL) AS string_value, count(*) AS cell_count
    FROM {sql.RESOLVED_CELLS} WHERE mixed GROUP BY ALL"""


def drop_null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report populated fields, including nested ones, before and after ``RIDER_DETAILS_END``."""
    struct_fields = {
        "rider": ["usertype", "birthyear", "gender"],
        "promo": ["promocode"],
    }
    nested_df = raw_trips(spark, data_dir)
    for struct_name, columns in struct_fields.items():
        nested_df = nested_df.withColumn(struct_name, F.struct(*columns)).drop(*columns)
    batches = split_by_time(nested_df, "landed_at", [RIDER_DETAILS_END])

    def profile_populated_fields(batch_name: str, batch_df: DataFrame) -> DataFrame:
        pruned_df = materialize(fields.drop_null_fields(batch_df), batch_name)
        return fields.count_field_values(pruned_df).select(
            F.lit(batch_name).alias("batch"), "*"
        )

    reports = map(profile_populated_fields, ("early", "late"), batches)
    return reduce(DataFrame.union, reports).filter("row_count > 0")


DROP_NULL_FIELDS_SQL = """
    WITH batched AS (
        SELECT * REPLACE (landed_at::VARCHAR AS landed_at),
               if(raw_trips.landed_at < '2021-04-01', 'early', 'late') AS batch
        FROM raw_trips)
    SELECT batch,
           CASE WHEN name IN ('usertype', 'birthyear', 'gender') THEN 'rider.' || name
                WHEN name = 'promocode' THEN 'promo.' || name ELSE name END AS field_path,
           count(cell) AS value_count, count(*) AS row_count
    FROM batched UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (batch))))
    GROUP BY ALL HAVING count(cell) > 0"""


def append_curated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append curated batches, some missing rider columns, and compute rider statistics."""
    curated_path = create_scratch_folder(spark, "curated").path
    cutoffs = [datetime(2021, 1, 1), RIDER_DETAILS_END]
    for batch_df in split_by_time(raw_trips(spark, data_dir), "landed_at", cutoffs):
        write_curated(curation.curate_trips(batch_df), curated_path)
    return (
        read_curated(spark, curated_path)
        .groupBy(measurement_year().alias("measurement_year"), "usertype")
        .agg(
            trip_count(),
            F.count("birth_year").alias("birth_year_count"),
            F.count("gender").alias("gender_count"),
            F.avg("birth_year").alias("avg_birth_year"),
        )
    )


APPEND_CURATED_BATCHES_SQL = f"""
    SELECT measurement_year, usertype, count(*) AS trip_count,
           count(birth_year) AS birth_year_count,
           count(gender) AS gender_count, avg(birth_year) AS avg_birth_year
    FROM {sql.with_features(sql.CURATED_RAW)} GROUP BY 1, 2"""


def schema_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per source file and flag drift from the mapping's expected types."""
    return raw.schema_drift(raw_trips(spark, data_dir))


SCHEMA_DRIFT_BY_FILE_SQL = f"""
    SELECT source_file, column_name, inferred_type, expected_type,
           CASE WHEN expected_type IS NULL THEN 'unmapped'
                WHEN value_count = 0 THEN 'empty'
                WHEN inferred_type = expected_type OR expected_type = 'string'
                  OR (inferred_type = 'bigint' AND expected_type = 'double') THEN 'none'
                ELSE 'mismatch' END AS drift,
           value_count
    FROM (SELECT source_file, column_name, {sql.INFERRED_TYPE}, count(cell) AS value_count
          FROM {sql.RAW_CELLS} GROUP BY 1, 2)
    LEFT JOIN {sql.EXPECTED_TYPES} USING (column_name)"""


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that curation silently casts to null, and where they came from."""
    return raw.find_cast_failures(raw_trips(spark, data_dir))


CAST_LOSS_REPORT_SQL = f"""
    SELECT column_name, cell AS raw_value, count(*) AS cell_count,
           count(DISTINCT source_file) AS file_count, min(landed_at) AS first_landed_at
    FROM {sql.RAW_CELLS} JOIN {sql.EXPECTED_TYPES} USING (column_name)
    WHERE cell IS NOT NULL
      AND (expected_type = 'bigint' AND {sql.safe_cast("cell", "bigint")} IS NULL
           OR expected_type = 'double' AND {sql.safe_cast("cell", "double")} IS NULL)
    GROUP BY 1, 2"""
