"""The curate job: convert the raw catalog table to typed Parquet."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import timestamp_ntz_literal
from spokeflow.operators.curation import curate_trips
from spokeflow.operators.mapping import Mappings
from spokeflow.plans.runs import Run
from spokeflow.schemas import TRIP_MAPPING
from spokeflow.sources.catalog import scan_catalog
from spokeflow.sources.curated import was_published, write_curated
from spokeflow.sources.parquet import batch_folder

# A half-open [start, end) range of landing times. None leaves that end unbounded.
LandingWindow = tuple[datetime | None, datetime | None]


def curate_table(
    spark: SparkSession,
    database: str,
    table: str,
    output_folder: str,
    run: Run,
    mappings: Mappings = TRIP_MAPPING,
    on_conflict: str = "null",
    landed: LandingWindow = (None, None),
) -> str:
    """Curate a raw table into a new batch in the output folder and return the batch path.

    ``landed`` filters the table on its ``landed_at`` column. The batch is named after the run ID,
    so retrying a run that already published its batch is a no-op.
    """
    batch, (start, end) = batch_folder(spark, output_folder, run.run_id), landed
    if not was_published(batch):
        with run.stage(spark, "curate"):
            raw = scan_catalog(spark, database, table)
            raw = (
                raw.filter(F.col("landed_at") >= timestamp_ntz_literal(start))
                if start
                else raw
            )
            raw = (
                raw.filter(F.col("landed_at") < timestamp_ntz_literal(end))
                if end
                else raw
            )
            write_curated(
                curate_trips(raw, mappings, on_conflict), output_folder, run.run_id
            )
    return batch.path
