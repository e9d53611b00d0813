"""Helpers to read the tables in a data directory and replay them in arrival order."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import timestamp_ntz_literal
from spokeflow.operators.skew import lookup_join
from spokeflow.schemas import ARRIVAL_SCHEMA, DELIVERY_PREFIX, LINE_SCHEMA, TRIP_SCHEMA
from spokeflow.sources.catalog import register_table, scratch_database
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import scan_parquet
from spokeflow.sources.replay import decode_restored_path, restore_files
from spokeflow.sources.scratch import materialize, create_scratch_folder

# Default cutoff between the two batches in queries that replay files by landing time.
YEAR_END = datetime(2022, 1, 1)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    return scan_parquet(spark, table_path(data_dir, name), schema)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated trip archive."""
    return _read_table(spark, data_dir, "trips", TRIP_SCHEMA)


def read_trip_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed trips received after the archive cutoff, including duplicates and corrections."""
    return _read_table(spark, data_dir, "trip_arrivals", ARRIVAL_SCHEMA)


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trips with string values. No schema is declared, as suppliers control the columns."""
    return _read_table(spark, data_dir, "raw_trips")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all files received in the landing folder."""
    return _read_table(spark, data_dir, "landing_lines", LINE_SCHEMA)


def read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the landing lines that belong to trip delivery files."""
    return landing_lines(spark, data_dir).filter(
        F.col("file_path").startswith(DELIVERY_PREFIX)
    )


def split_deliveries_by_landing_time(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = (YEAR_END,)
) -> list[DataFrame]:
    """Split delivery lines into batches at the cutoffs, by when each file finished landing."""
    lines = read_delivery_lines(spark, data_dir)
    landing_times = lines.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at")
    )
    file_batches = split_by_time(
        materialize(landing_times, "files"), "landed_at", cutoffs
    )
    return [
        lookup_join(lines, files, ["file_path"], "left_semi") for files in file_batches
    ]


def split_latest_uploads_by_time(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split upload lines into batches at the cutoffs, keeping each path's latest upload per batch."""
    lines = _read_table(spark, data_dir, "upload_lines", LINE_SCHEMA)
    deliveries = lines.filter(F.col("file_path").startswith(DELIVERY_PREFIX))

    def get_latest_uploads(uploads: DataFrame) -> DataFrame:
        latest = uploads.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
        return lookup_join(
            uploads, materialize(latest, "uploads"), latest.columns, "left_semi"
        )

    return list(
        map(get_latest_uploads, split_by_time(deliveries, "landed_at", cutoffs))
    )


def create_delivery_folder(spark: SparkSession) -> Folder:
    """Create an empty delivery folder inside a new scratch landing folder."""
    return (create_scratch_folder(spark, "landing") / DELIVERY_PREFIX).create()


def restore_deliveries(spark: SparkSession, data_dir: str) -> Folder:
    """Restore all delivery files into a new landing folder and return its delivery subfolder."""
    delivery_dir = create_delivery_folder(spark)
    restore_files(read_delivery_lines(spark, data_dir), delivery_dir.parent.path)
    return delivery_dir


def with_archived_path(df: DataFrame) -> DataFrame:
    """Convert ``file_path`` from a path under the restored delivery folder to its archive path."""
    archived_path = F.concat(F.lit(DELIVERY_PREFIX), decode_restored_path("file_path"))
    return df.withColumn("file_path", archived_path)


@contextmanager
def cataloged(spark: SparkSession, data_dir: str, name: str) -> Iterator[str]:
    """Yield a scratch database with the named table registered as an external table."""
    path = table_path(data_dir, name)
    schema = scan_parquet(spark, path).schema.toDDL()
    with scratch_database(spark) as database:
        register_table(spark, f"{database}.{name}", path, schema, "parquet")
        yield database


def split_by_time(
    df: DataFrame, column: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into ``len(cutoffs) + 1`` time ranges, each including only its lower bound."""
    time_col = F.col(column)
    bounds = [timestamp_ntz_literal(cutoff) for cutoff in cutoffs]
    range_predicates = [
        (time_col >= low) & (time_col < high) for low, high in pairwise(bounds)
    ]
    return [
        df.filter(predicate)
        for predicate in (
            time_col < bounds[0],
            *range_predicates,
            time_col >= bounds[-1],
        )
    ]
