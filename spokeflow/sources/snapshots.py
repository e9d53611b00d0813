"""Immutable snapshots: one Parquet directory per run, named by run time to the minute."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.schemas import STATISTICS_SCHEMA
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import scan_parquet

# Snapshot directories are named yyyy-MM-dd-HH-mm.
NAME_FORMAT = "%Y-%m-%d-%H-%M"
_SNAPSHOT_NAME_PATTERN = re.compile(r"\d{4}(-\d\d){4}")
_RUN_METADATA_FILE = "_origin.json"


def snapshot_path(base: str, run_time: datetime | None = None) -> str:
    """Return the snapshot path for ``run_time``, which defaults to the current UTC time."""
    return f"{base.rstrip('/')}/{(run_time or datetime.now(UTC)).strftime(NAME_FORMAT)}"


def write_snapshot(
    df: DataFrame,
    base: str,
    run_time: datetime | None = None,
    run_id: str | None = None,
) -> str:
    """Publish ``df`` as a snapshot and return its path.

    Raises ``FileExistsError`` if a snapshot already exists for the same minute.
    """
    path = snapshot_path(base, run_time)
    with Folder(df.sparkSession, path).publishing() as staging_dir:
        df.write.parquet(staging_dir.path)
        if run_id is not None:
            staging_dir.write_json(_RUN_METADATA_FILE, {"run_id": run_id})
    return path


def snapshot_run_id(spark: SparkSession, path: str) -> str | None:
    """Return the ID of the run that wrote a snapshot, or ``None`` if it was not recorded."""
    folder = Folder(spark, path)
    return (
        folder.read_json(_RUN_METADATA_FILE)["run_id"]
        if folder.has(_RUN_METADATA_FILE)
        else None
    )


def read_snapshot(
    spark: SparkSession, path: str, schema: str | None = STATISTICS_SCHEMA
) -> DataFrame:
    """Read one snapshot, raising ``FileNotFoundError`` if it is missing or incomplete."""
    if not Folder(spark, path).is_complete():
        raise FileNotFoundError(f"no complete snapshot at {path}")
    return scan_parquet(spark, path, schema)


def list_snapshots(spark: SparkSession, base: str) -> list[str]:
    """List the paths of complete snapshots under ``base``, oldest first."""
    folder = Folder(spark, base)
    candidates = (
        folder / name
        for name in folder.names()
        if _SNAPSHOT_NAME_PATTERN.fullmatch(name)
    )
    return [snapshot.path for snapshot in candidates if snapshot.is_complete()]


def read_snapshots(
    spark: SparkSession, paths: Sequence[str], schema: str = STATISTICS_SCHEMA
) -> DataFrame:
    """Read snapshots into one DataFrame, adding each row's directory name as ``snapshot_name``."""
    folder_name = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return scan_parquet(spark, paths, schema).select(
        folder_name.alias("snapshot_name"), "*"
    )


def read_snapshot_history(
    spark: SparkSession, base: str, schema: str = STATISTICS_SCHEMA
) -> DataFrame:
    """Read all complete snapshots under ``base`` using :func:`read_snapshots`."""
    return read_snapshots(spark, list_snapshots(spark, base), schema)
