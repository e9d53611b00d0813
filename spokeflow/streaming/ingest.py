"""Incremental ingestion of CSV deliveries from the landing zone into the curated layer."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators.mapping import Mappings, apply_mapping, parse_mappings
from spokeflow.schemas import DELIVERY_HEADER, TRIP_MAPPING
from spokeflow.sources import landing
from spokeflow.sources.curated import write_curated
from spokeflow.sources.folders import Folder
from spokeflow.sources.headers import FILE_SCHEMA, TEXT_OPTIONS, HeaderValidationLog
from spokeflow.sources.parquet import scan_parquet
from spokeflow.sources.scratch import materialize
from spokeflow.sources.versioned import Batch
from spokeflow.streaming.batches import process_available_batches, file_stream_reader

_VALIDATION_LOG_DIR = "_landing/streamed"


def ingest_new_files(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    mappings: Mappings = TRIP_MAPPING,
    files_per_batch: int | None = None,
) -> None:
    """Append rows from files that have landed since the last run to a curated directory.

    Each path is processed once. Files with an unexpected header are skipped, logged and listed by
    :func:`ingested_files`. All mapped columns are written, even if they are entirely null.
    """
    field_mappings = parse_mappings(mappings)
    source_dir = Folder(spark, source)
    validation_log = HeaderValidationLog(
        source_dir, (Folder(spark, target) / _VALIDATION_LOG_DIR).create()
    )
    reader = file_stream_reader(spark, landing.TEXT_SCHEMA, files_per_batch)
    text_stream = reader.options(**TEXT_OPTIONS).text(source_dir.path)

    # The stream's file list is fixed at startup, so one validation pass after that covers all batches.
    @cache
    def validate_headers() -> DataFrame:
        return materialize(validation_log.check_new_files(), "headers")

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        raw_df = landing.parse_accepted_rows(
            batch_df, validate_headers(), DELIVERY_HEADER
        )
        write_curated(apply_mapping(raw_df, field_mappings), target, str(batch))

    process_available_batches(
        landing.select_lines_with_metadata(text_stream), checkpoint, ingest_batch
    )


def ingested_files(spark: SparkSession, target: str) -> DataFrame:
    """Return every file seen by the stream writing to ``target``, with its ``accepted`` status."""
    return scan_parquet(spark, f"{target}/{_VALIDATION_LOG_DIR}", FILE_SCHEMA)
