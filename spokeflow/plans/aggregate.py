"""The aggregate job: compute yearly or monthly station statistics from curated Parquet."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.operators import statistics
from spokeflow.plans.runs import Run
from spokeflow.schemas import MONTH_TYPES, TRIP_TYPES, ddl
from spokeflow.sources.curated import read_curated
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import scan_parquet
from spokeflow.sources.snapshots import write_snapshot

# An inclusive (first, last) range of months, each given as any date in that month.
MonthRange = tuple[date, date]


def read_months(
    spark: SparkSession, path: str, months: MonthRange | None = None
) -> DataFrame:
    """Read a folder partitioned by ``trip_year`` and ``trip_month``, pruning to ``months``."""
    folder = Folder(spark, path)
    if folder.count_matching("[^_.]*") > folder.count_matching("trip_year=*"):
        raise ValueError(
            f"{path} is not partitioned by year and month; compact it first"
        )
    trips = scan_parquet(spark, path, ddl(TRIP_TYPES | MONTH_TYPES))
    if months is None:
        return trips
    first, last = (12 * day.year + day.month for day in months)
    return trips.filter(
        (12 * F.col("trip_year") + F.col("trip_month")).between(first, last)
    )


def monthly_statistics(
    spark: SparkSession, path: str, months: MonthRange | None = None
) -> DataFrame:
    """Compute trip counts and statistics per month and start station from a partitioned folder."""
    features = statistics.derive_features(read_months(spark, path, months))
    return features.groupBy(*MONTH_TYPES, "start_station_name").agg(
        statistics.trip_count(), *statistics.measure_aggregates(*statistics.MEASURES)
    )


def aggregate_trips(
    spark: SparkSession,
    input_folder: str,
    output_base: str,
    run: Run,
    run_time: datetime | None = None,
    guard: bool = True,
    months: MonthRange | None = None,
) -> str:
    """Publish statistics for all curated trips, or only ``months``, and return the snapshot path.

    Raises ``FileExistsError`` without changing anything if a snapshot exists for the same minute.
    """
    if not input_folder or not output_base:
        raise ValueError("both an input folder and an output base are required")
    with run.stage(spark, "aggregate"):
        if months is None:
            trips = read_curated(spark, input_folder)
        else:
            trips = read_months(spark, input_folder, months)
        stats = statistics.station_year_stats(trips, guard)
        return write_snapshot(stats, output_base, run_time, run.run_id)
