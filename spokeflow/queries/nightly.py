"""Consecutive daily runs that handle new files, re-uploads and type conflicts."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.operators import statistics
from spokeflow.plans import daily
from spokeflow.plans.runs import Run
from spokeflow.queries import sql_terms as sql
from spokeflow.queries import tables
from spokeflow.schemas import (
    END_COORDINATE_COLUMNS,
    START_COORDINATE_COLUMNS,
    STATION_YEAR_KEY,
    TRIP_COLUMNS,
    TRIP_TYPES,
)
from spokeflow.sources.catalog import scratch_database
from spokeflow.sources.curated import (
    LINEAGE_TYPES,
    read_curated,
    read_curated_with_metadata,
)
from spokeflow.sources.landing import LandingTable
from spokeflow.sources.replay import restore_files
from spokeflow.sources.scratch import create_scratch_folder

# Cutoff times for every run except the last, which processes all remaining data.
UPLOAD_RUNS = (datetime(2022, 11, 1), datetime(2023, 3, 1))
CRAWL_RUNS = (datetime(2021, 8, 15), datetime(2022, 1, 1))
KEEP_CONFLICTS_FROM = datetime(2021, 1, 1)

_MEASURE_COLUMNS = ("tripduration", *START_COORDINATE_COLUMNS, *END_COORDINATE_COLUMNS)


def _runs(
    spark: SparkSession,
    batches: Sequence[DataFrame],
    run_times: Sequence[datetime],
    curated_path: str,
) -> Iterator[LandingTable]:
    """Write each batch of lines as landing files, run the daily job, and yield its raw table."""
    landing_dir = tables.create_delivery_folder(spark).parent
    snapshots_dir = create_scratch_folder(spark, "snapshots")
    with scratch_database(spark) as database:
        table = daily.raw_table(spark, landing_dir.path, curated_path, database)
        table.refresh()
        for run_no, (lines, run_time) in enumerate(
            zip(batches, (*run_times, None), strict=True), 1
        ):
            restore_files(lines, landing_dir.path, replace=True)
            paths = landing_dir.path, curated_path, snapshots_dir.path
            daily.run_pipeline(spark, *paths, run_time, database, run_no=run_no)
            yield table


def restate_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated trips after three runs, with files re-uploaded between runs."""
    curated_path = create_scratch_folder(spark, "curated").path
    list(
        _runs(
            spark,
            tables.split_latest_uploads_by_time(spark, data_dir, UPLOAD_RUNS),
            UPLOAD_RUNS,
            curated_path,
        )
    )
    trips = read_curated_with_metadata(spark, curated_path).select(
        *LINEAGE_TYPES, *TRIP_COLUMNS
    )
    return tables.with_archived_path(trips)


_LATEST_UPLOADS = """(
    FROM upload_lines WHERE starts_with(file_path, 'data/')
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_path))"""
RESTATE_CHANGED_FILES_SQL = f"""
    SELECT file_path,
           CASE WHEN landed_at < '2022-11-01' THEN 1 WHEN landed_at < '2023-03-01' THEN 2
                ELSE 3 END AS run_no,
           {sql.TYPED_LANDED_FIELDS}
    FROM {sql.split_lines(_LATEST_UPLOADS)} WHERE {sql.IS_LOADABLE}"""


def daily_catalog_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's catalog types and the curated row count after each of three runs."""
    curated_path = create_scratch_folder(spark, "curated").path
    batches = tables.split_deliveries_by_landing_time(spark, data_dir, CRAWL_RUNS)
    rows, previous_types = [], {}
    for run_no, table in enumerate(_runs(spark, batches, CRAWL_RUNS, curated_path), 1):
        types = dict(table.read().dtypes)
        curated_count = read_curated(spark, curated_path).count()
        for name in table.header:
            type_changed = types[name] != previous_types.get(name, types[name])
            rows.append((run_no, name, types[name], type_changed, curated_count))
        previous_types = types
    schema = "run_no int, column_name string, catalog_type string, type_changed boolean"
    return spark.createDataFrame(rows, f"{schema}, curated_rows bigint")


DAILY_CATALOG_UPKEEP_SQL = f"""
    WITH runs(run_no, cut) AS (
        VALUES (1, TIMESTAMP '2021-08-15'), (2, TIMESTAMP '2022-01-01'), (3, TIMESTAMP 'infinity')),
    classified AS (
        SELECT run_no, n, {sql.infer_cell_type("nullif(cells[n], '')")} AS cell_class
        FROM (SELECT file_path, cells, unnest(range(1, 16)) AS n FROM {sql.LANDED_ROWS})
        JOIN (SELECT file_path, max(landed_at) AS landed FROM landing_lines GROUP BY 1)
            USING (file_path)
        JOIN runs ON landed < cut),
    profiles AS (
        SELECT run_no, n, {sql.INFERRED_TYPE}, count(cell_class) AS curated_rows,
               if(inferred_type IN ('bigint', 'double'), inferred_type, 'string') AS catalog_type
        FROM (FROM runs, range(1, 16) AS positions(n)) LEFT JOIN classified USING (run_no, n)
        GROUP BY 1, 2)
    SELECT run_no, {sql.STANDARD_HEADER}[n] AS column_name, catalog_type,
           coalesce(catalog_type != lag(catalog_type) OVER (PARTITION BY n ORDER BY run_no), false)
               AS type_changed,
           curated_rows
    FROM profiles"""


def daily_run_with_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics and type conflict counts after loading a batch in each conflict mode."""
    curated_path, snapshots_path = (
        create_scratch_folder(spark, name).path for name in ("curated", "snapshots")
    )
    periods = pairwise([None, KEEP_CONFLICTS_FROM, None])
    with tables.cataloged(spark, data_dir, "raw_trips") as database:
        for on_conflict, landing_period in zip(
            ("null", "struct"), periods, strict=True
        ):
            run = Run(f"conflicts-as-{on_conflict}", task="daily")
            locations = database, "raw_trips", curated_path, snapshots_path
            daily.run_daily_from_table(
                spark, *locations, run, landing_period, landing_period[1], on_conflict
            )
    has_conflict = F.arrays_overlap(
        F.map_keys("conflicts"), F.lit(list(_MEASURE_COLUMNS))
    )
    trips = statistics.derive_features(read_curated_with_metadata(spark, curated_path))
    return trips.groupBy(*STATION_YEAR_KEY).agg(
        *statistics.measure_aggregates(*statistics.MEASURES),
        F.count_if(has_conflict).alias("conflict_count"),
    )


def _measure_with_conflict_sql(name: str) -> str:
    """Build SQL for a measure column's typed value and a flag for values preserved as strings."""
    cell = name.replace("_", "")
    data_type = TRIP_TYPES[name]
    cell_type = sql.infer_cell_type(cell)
    as_double = sql.safe_cast(cell, "double")
    has_type = {
        t: f"bool_or({cell_type} = '{t}') OVER batch"
        for t in ("long", "double", "string")
    }
    is_mixed = f"(keeps AND {has_type['string']} AND ({has_type['long']} OR {has_type['double']}))"
    as_bigint = (
        f"if({as_double} = round({as_double}), TRY_CAST({as_double} AS BIGINT), NULL)"
    )
    return f"""CASE WHEN {is_mixed} AND {cell_type} = 'string' THEN NULL
                    WHEN {is_mixed} AND {has_type["double"]} THEN {as_bigint if data_type == "bigint" else as_double}
                    ELSE {sql.safe_cast(cell, data_type)} END AS typed_{name},
               {is_mixed} AND {cell_type} = 'string' AS text_in_{name}"""


_BOTH_BATCHES = f"""(
    SELECT startstationname AS start_station_name, starttime, stoptime,
           COLUMNS('typed_(.*)') AS '\\1',
           {" OR ".join(f"text_in_{name}" for name in _MEASURE_COLUMNS)} AS in_conflict
    FROM (SELECT *, {", ".join(map(_measure_with_conflict_sql, _MEASURE_COLUMNS))}
          FROM (SELECT *, landed_at >= '2021-01-01' AS keeps FROM raw_trips)
          WINDOW batch AS (PARTITION BY keeps)))"""
DAILY_RUN_WITH_CONFLICTS_SQL = f"""
    SELECT start_station_name, measurement_year, {sql.ALL_AGGREGATES},
           count(*) FILTER (in_conflict) AS conflict_count
    FROM {sql.with_features(_BOTH_BATCHES)} GROUP BY 1, 2"""
