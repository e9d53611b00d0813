"""Landing zone queries. Those that read physical files first restore them from the line archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.operators.lines import harmonize_layouts
from spokeflow.plans.crawl import crawl
from spokeflow.plans.daily import run_pipeline
from spokeflow.plans.screening import quarantine_lines
from spokeflow.queries import sql_terms as sql
from spokeflow.queries.tables import (
    read_delivery_lines,
    create_delivery_folder,
    landing_lines,
    split_deliveries_by_landing_time,
    restore_deliveries,
    with_archived_path,
)
from spokeflow.reports import deliveries
from spokeflow.schemas import TRIP_COLUMNS, TRIP_TYPES
from spokeflow.sources.catalog import scratch_database
from spokeflow.sources.curated import read_curated, write_curated
from spokeflow.sources.landing import LandingTable, scan_raw
from spokeflow.sources.parquet import scan_parquet
from spokeflow.sources.replay import restore_files
from spokeflow.sources.scratch import materialize, create_scratch_folder
from spokeflow.streaming import ingest


def daily_trip_statistics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on the landed CSV files and return the published snapshot."""
    landing_root = restore_deliveries(spark, data_dir).parent
    work_dir = create_scratch_folder(spark, "daily")
    paths = landing_root.path, f"{work_dir}/curated", f"{work_dir}/snapshots"
    with scratch_database(spark) as database:
        return run_pipeline(spark, *paths, database=database)


DAILY_TRIP_STATISTICS_RUN_SQL = sql.station_year_statistics(sql.CURATED_LANDED)


def scan_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV files as one table of string columns, with each row's source file."""
    landing_dir = restore_deliveries(spark, data_dir)
    return with_archived_path(scan_raw(spark, landing_dir.path)).toDF(
        "file_path", *TRIP_COLUMNS
    )


SCAN_RAW_FILES_SQL = f"""
    SELECT file_path, {", ".join(f"{expr} AS {name}" for name, expr in sql.LANDED_CELLS.items())}
    FROM {sql.LANDED_ROWS}"""


def crawl_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the landed files and return the inferred column types published to the catalog."""
    landing_dir = restore_deliveries(spark, data_dir)
    with scratch_database(spark) as database:
        ledger_path = create_scratch_folder(spark, "ledger").path
        return crawl(
            LandingTable(spark, database, "landed_trips", landing_dir.path, ledger_path)
        )


CRAWL_LANDING_FILES_SQL = f"""
    WITH classified AS (
        SELECT n, {sql.infer_cell_type("nullif(cells[n], '')")} AS cell_class
        FROM (SELECT cells, unnest(range(1, 16)) AS n FROM {sql.LANDED_ROWS}))
    SELECT {sql.STANDARD_HEADER}[n] AS column_name, n::INTEGER AS column_position,
           {sql.INFERRED_TYPE}, {sql.CLASS_COUNTS}
    FROM range(1, 16) AS positions(n) LEFT JOIN classified USING (n) GROUP BY n"""


def refresh_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog table's rows and bikes per file, before and after new files land."""
    landing_dir = create_delivery_folder(spark)
    stage_dfs = []
    batches = split_deliveries_by_landing_time(spark, data_dir)
    with scratch_database(spark) as database:
        ledger_path = create_scratch_folder(spark, "ledger").path
        table = LandingTable(
            spark, database, "landed_trips", landing_dir.path, ledger_path
        )
        for stage, lines_df in zip(("registered", "refreshed"), batches, strict=True):
            restore_files(lines_df, landing_dir.parent.path)
            table.refresh()
            by_file = with_archived_path(table.read()).groupBy("file_path")
            counts_df = by_file.agg(
                F.count("*").alias("row_count"),
                F.count_distinct("bikeid").alias("bike_count"),
            )
            stage_dfs.append(
                materialize(counts_df.select(F.lit(stage).alias("stage"), "*"), stage)
            )
        table.drop()
    return DataFrame.union(*stage_dfs)


REFRESH_CATALOG_TABLE_SQL = f"""
    WITH files AS (
        SELECT file_path, count(*) AS row_count,
               count(DISTINCT {sql.LANDED_CELLS["bikeid"]}) AS bike_count
        FROM {sql.LANDED_ROWS} GROUP BY 1)
    SELECT 'refreshed' AS stage, * FROM files
    UNION ALL
    SELECT 'registered', * FROM files WHERE file_path IN (
        SELECT file_path FROM landing_lines GROUP BY 1 HAVING max(landed_at) < '2022-01-01')"""


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream, resume from its checkpoint for new files and return curated rows."""
    landing_dir = create_delivery_folder(spark)
    work_dir = create_scratch_folder(spark, "ingest")
    for lines_df in split_deliveries_by_landing_time(spark, data_dir):
        restore_files(lines_df, landing_dir.parent.path)
        ingest.ingest_new_files(
            spark, landing_dir.path, f"{work_dir}/curated", f"{work_dir}/checkpoint"
        )
    return read_curated(spark, f"{work_dir}/curated")


INGEST_NEW_FILES_SQL = f"SELECT * FROM {sql.CURATED_LANDED}"


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines and return the quarantined ones with file, line number and reason."""
    output_dir = create_scratch_folder(spark, "screened") / "lines"
    return quarantine_lines(
        read_delivery_lines(spark, data_dir), output_dir.path
    ).quarantined


QUARANTINE_BAD_LINES_SQL = f"""
    SELECT file_path, line_no,
           CASE WHEN header IS DISTINCT FROM {sql.STANDARD_HEADER} THEN 'bad_header'
                WHEN trim(record, ' ') = '' THEN 'blank'
                WHEN cells = header THEN 'header_repeat'
                WHEN cells IS NULL OR len(cells) != 15 THEN 'malformed' END AS reason,
           line_text
    FROM {sql.SPLIT_LINES}
    WHERE starts_with(file_path, 'data/') AND NOT is_header AND reason IS NOT NULL"""


def harmonize_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all delivered files into one curated dataset, matching columns by normalized name."""
    curated_path = create_scratch_folder(spark, "curated").path
    harmonized_df = harmonize_layouts(read_delivery_lines(spark, data_dir))
    write_curated(harmonized_df, curated_path)
    return scan_parquet(spark, curated_path, harmonized_df.schema)


_BY_HEADER_NAME = ", ".join(
    sql.safe_cast(
        f"nullif(cells[list_position(names, '{name.replace('_', '')}')], '')", data_type
    )
    + f" AS {name}"
    for name, data_type in TRIP_TYPES.items()
)
HARMONIZE_FILE_LAYOUTS_SQL = f"""
    SELECT file_path, {_BY_HEADER_NAME}
    FROM (SELECT *, [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ _', 'abcdefghijklmnopqrstuvwxyz')
                     FOR name IN header] AS names
          FROM {sql.SPLIT_LINES})
    WHERE starts_with(file_path, 'data/') AND len(cells) = len(header) AND cells != header
      AND NOT is_header
      AND list_has_any(names, {[name.replace("_", "") for name in TRIP_COLUMNS]})"""


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delivered files that duplicate an earlier file, to avoid double-counting trips."""
    return deliveries.find_duplicate_files(read_delivery_lines(spark, data_dir))


FIND_RESENT_FILES_SQL = """
    SELECT file_path, line_count,
           first_value(file_path) OVER (PARTITION BY content ORDER BY landed, file_path)
               AS original_path,
           original_path != file_path AS is_copy
    FROM (SELECT file_path, count(*) AS line_count, max(landed_at) AS landed,
                 list(line_text ORDER BY line_no) AS content
          FROM landing_lines WHERE starts_with(file_path, 'data/') GROUP BY 1)"""


def reconcile_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's daily run date and its loaded and dropped line counts."""
    return deliveries.reconcile_files(landing_lines(spark, data_dir))


RECONCILE_LANDED_FILES_SQL = f"""
    WITH files AS (
        SELECT file_path, max(landed_at) AS landed, count(*) AS line_count,
               CASE WHEN NOT starts_with(file_path, 'data/') THEN 'ignored'
                    WHEN bool_or(header = {sql.STANDARD_HEADER}) THEN 'accepted'
                    ELSE 'refused' END AS file_status,
               count(*) FILTER (starts_with(file_path, 'data/') AND {sql.IS_LOADABLE}) AS loaded_rows
        FROM {sql.SPLIT_LINES} GROUP BY 1)
    SELECT file_path, file_status,
           if(file_status = 'ignored', NULL, landed::DATE + if(hour(landed) < 3, 0, 1)) AS run_date,
           line_count, loaded_rows,
           if(file_status = 'ignored', 0, line_count - 1 - loaded_rows) AS lost_lines
    FROM files"""
