"""The daily job: build a catalog table, curated Parquet and a statistics snapshot from CSVs."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators.curation import check_conflict_policy
from spokeflow.plans.aggregate import aggregate_trips
from spokeflow.plans.curate import LandingWindow, curate_table
from spokeflow.plans.restate import crawled_types, curate_changes
from spokeflow.plans.runs import Run
from spokeflow.schemas import DELIVERY_PREFIX, STATISTICS_SCHEMA
from spokeflow.sources.curated import list_recorded_batches, settle
from spokeflow.sources.folders import Folder
from spokeflow.sources.headers import list_files
from spokeflow.sources.landing import LandingTable
from spokeflow.sources.parquet import scan_parquet
from spokeflow.sources.snapshots import NAME_FORMAT, read_snapshot, snapshot_path

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "bike_share"
DEFAULT_TABLE = "raw_trips"

# Relative to the curated folder. The leading underscore hides it from readers.
_HEADER_LEDGER = "_landing/headers"


class NoLandedFilesError(FileNotFoundError):
    """Raised when no input files have landed. The scheduler should retry later."""


def raw_table(
    spark: SparkSession,
    raw_folder: str,
    curated_folder: str,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
) -> LandingTable:
    """Return the catalog table that the daily job maintains over the landed files."""
    landing_folder = Folder(spark, raw_folder) / DELIVERY_PREFIX
    ledger_path = f"{curated_folder}/{_HEADER_LEDGER}"
    return LandingTable(spark, database, table, landing_folder.path, ledger_path)


def _next_run_no(curated: Folder, requested: int | None) -> int:
    last = max(
        int(name.rpartition("-")[2]) for name in ["0", *list_recorded_batches(curated)]
    )
    if requested is not None and requested <= last:
        raise ValueError(f"run numbers must rise, and {curated} has had run {last}")
    return requested or last + 1


def run_daily(
    spark: SparkSession,
    raw_folder: str,
    curated_folder: str,
    output_base: str,
    run_time: datetime | None = None,
    run: Run | None = None,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    on_conflict: str = "null",
    run_no: int | None = None,
) -> str:
    """Crawl and curate the files under ``raw_folder/data`` and return the new snapshot path.

    A file is curated when first seen, and again when its modification time or size changes. Its
    previous rows are then deleted, even if the new upload is rejected. Each run therefore processes
    only changed files plus one scan of the curated Parquet, and reruns never double-count trips.
    Runs that detect changes are numbered from 1 unless ``run_no`` is given; see
    ``restate.read_run_files``.
    """
    check_conflict_policy(on_conflict)
    run_time = run_time or datetime.now(UTC)
    run = run or Run(run_time.strftime(NAME_FORMAT), task="daily")
    landing = raw_table(spark, raw_folder, curated_folder, database, table)
    if (
        not Folder(spark, landing.folder).exists()
        or list_files(spark, landing.folder).isEmpty()
    ):
        raise NoLandedFilesError(f"no file has landed under {landing.folder}")
    snapshot = Folder(spark, snapshot_path(output_base, run_time))
    if snapshot.exists():
        raise FileExistsError(f"{snapshot} already exists")

    curated = Folder(spark, curated_folder)
    settle(curated)
    run_no = _next_run_no(curated, run_no)
    with run.stage(spark, "catalog"):
        landed_files = landing.check_new_files()
    with run.stage(spark, "curate"):
        curate_changes(landing, landed_files, curated, run_no, on_conflict)
    with run.stage(spark, "crawl"):
        landing.publish(crawled_types(curated))
    return aggregate_trips(spark, curated.path, output_base, run, run_time)


def run_daily_from_table(
    spark: SparkSession,
    database: str,
    table: str,
    curated_folder: str,
    output_base: str,
    run: Run,
    landed: LandingWindow = (None, None),
    run_time: datetime | None = None,
    on_conflict: str = "null",
) -> str:
    """Curate the ``landed`` window of an externally managed raw table and publish a snapshot."""
    curate_table(
        spark,
        database,
        table,
        curated_folder,
        run,
        on_conflict=on_conflict,
        landed=landed,
    )
    return aggregate_trips(spark, curated_folder, output_base, run, run_time)


def run_pipeline(
    spark: SparkSession,
    raw_folder: str,
    curated_folder: str,
    output_base: str,
    run_time: datetime | None = None,
    database: str = DEFAULT_DATABASE,
    **options,
) -> DataFrame:
    """Call :func:`run_daily`, forwarding ``options``, and return the published statistics.

    If no files have landed, publish nothing and return an empty DataFrame.
    """
    folders = raw_folder, curated_folder, output_base
    try:
        snapshot = run_daily(spark, *folders, run_time, database=database, **options)
    except NoLandedFilesError as exc:
        log.warning("Nothing was published: %s", exc)
        return scan_parquet(spark, [], STATISTICS_SCHEMA)
    return read_snapshot(spark, snapshot)
