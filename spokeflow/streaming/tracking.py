"""Streaming jobs for bike position tracking and trip deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.times import (
    format_period,
    parse_iso_date_prefix,
    parse_iso_timestamp_prefix,
)
from spokeflow.operators.skew import lookup_join
from spokeflow.operators.versions import VERSION_ORDER
from spokeflow.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from spokeflow.sources.curated import read_curated
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import append_batch, scan_parquet
from spokeflow.sources.scratch import materialize
from spokeflow.sources.versioned import Batch, VersionedTable
from spokeflow.streaming.batches import process_available_batches


def keep_bike_positions(
    arrivals: DataFrame, path: str, checkpoint: str, state_partitions: int | None = None
) -> DataFrame:
    """Upsert each bike's last docking station into the table at ``path`` and return the table.

    Records are ordered by stop time, so a late-arriving older trip never overwrites a position. The
    state is one row per bike, and each batch emits only the bikes that appear in it.
    """
    stops = arrivals.withColumn(
        "stopped_at", parse_iso_timestamp_prefix("stoptime")
    ).filter("bikeid IS NOT NULL AND stopped_at IS NOT NULL")
    stop_event = F.struct(
        "stopped_at", *VERSION_ORDER, "end_station_id", "end_station_name"
    )
    positions = (
        stops.groupBy("bikeid")
        .agg(F.max(stop_event).alias("last"), F.count("*").alias("report_count"))
        .select(
            "bikeid",
            "last.arrival_id",
            "last.stopped_at",
            "last.end_station_id",
            "last.end_station_name",
            "report_count",
        )
    )
    table = VersionedTable(arrivals.sparkSession, path, positions.schema.toDDL())

    def upsert_positions(updates_df: DataFrame, batch: Batch) -> None:
        updates_df = materialize(updates_df, "moved")
        table.update(
            batch,
            lambda current: current.join(updates_df, "bikeid", "left_anti").unionByName(
                updates_df
            ),
        )

    process_available_batches(
        positions, checkpoint, upsert_positions, "update", state_partitions
    )
    return table.read()


def pass_on_new_trips(
    arrivals: DataFrame, path: str, checkpoint: str, period: str = "month"
) -> DataFrame:
    """Append deduplicated trips to ``path`` and return all stored trips.

    Duplicates are dropped however late they arrive. A state store would grow without bound, so
    batches are deduplicated against the existing output instead. The output is partitioned by start
    ``period``, and each batch reads only the matching partitions. Stored trips are filtered by hash
    to find candidate duplicates, which are then compared on all trip columns.
    """
    spark = arrivals.sparkSession
    start_period = format_period(parse_iso_date_prefix("starttime"), period).alias(
        "period"
    )
    row_hash = F.xxhash64(*TRIP_COLUMNS).alias("row_hash")
    folder = Folder(spark, path)
    folder.keep_setting("period", period)

    def append_new_trips(batch_df: DataFrame, batch: Batch) -> None:
        batch_hashes = materialize(
            batch_df.select(start_period, row_hash).distinct(), "offered"
        )
        periods = [
            name for (name,) in batch_hashes.select("period").distinct().collect()
        ]
        partition_dirs = folder.matching(f"batch=*/period={{{','.join(periods)}}}")
        existing_trips = scan_parquet(
            spark, [f"{folder}/{name}" for name in partition_dirs], TRIP_SCHEMA
        )
        existing_trips = existing_trips.select(
            "*", start_period, row_hash, F.lit(True).alias("stored")
        )
        candidate_duplicates = lookup_join(
            existing_trips, batch_hashes, batch_hashes.columns, "left_semi"
        )
        # Only stored rows are flagged, so one aggregation deduplicates within and across batches.
        new_trips = (
            batch_df.unionByName(candidate_duplicates, allowMissingColumns=True)
            .groupBy(*TRIP_COLUMNS)
            .agg(F.count("stored").alias("stored_copies"))
            .filter("stored_copies = 0")
            .select(*TRIP_COLUMNS, start_period)
        )
        append_batch(
            new_trips.hint("rebalance", "period"), folder.path, str(batch), ["period"]
        )

    process_available_batches(
        arrivals.select(*TRIP_COLUMNS), checkpoint, append_new_trips
    )
    return read_curated(spark, folder.path)
