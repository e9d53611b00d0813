"""Trip statistics maintained incrementally from the arrivals stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.times import (
    format_period,
    truncate_to_hour,
    parse_iso_date_prefix,
    parse_iso_timestamp_prefix,
)
from spokeflow.operators.statistics import (
    DURATION,
    MEASURES,
    derive_features,
    measure_aggregates,
    finalize_summaries,
    merge_summaries,
    summarize,
    summary_schema,
    trip_count,
)
from spokeflow.operators.versions import HAS_TRIP_KEY, VERSION_ORDER, latest_per_key
from spokeflow.schemas import STATION_YEAR_KEY, TRIP_KEY
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import append_batch
from spokeflow.sources.versioned import Batch, VersionedTable
from spokeflow.streaming.batches import process_available_batches

_STATION_HOUR_KEY = ("start_station_id", "hour_start")


def keep_station_year_stats(
    arrivals: DataFrame, path: str, checkpoint: str, state_partitions: int | None = None
) -> DataFrame:
    """Update and return the station-year statistics table at ``path``.

    Every arrival counts as a trip, however late. The state is one row per station and year, so it
    stays small without a watermark.
    """
    grouped = derive_features(arrivals).groupBy(*STATION_YEAR_KEY)
    statistics = grouped.agg(trip_count(), *measure_aggregates(*MEASURES))
    table = VersionedTable(arrivals.sparkSession, path, statistics.schema.toDDL())

    def write_statistics(batch_df: DataFrame, batch: Batch) -> None:
        if not table.replace(batch_df, batch):
            # Force evaluation of a replayed batch; otherwise the state store would not advance.
            batch_df.write.format("noop").mode("append").save()

    process_available_batches(
        statistics, checkpoint, write_statistics, "complete", state_partitions
    )
    return table.read()


def keep_corrected_station_stats(
    arrivals: DataFrame, path: str, checkpoint: str, period: str = "month"
) -> DataFrame:
    """Update and return duration statistics computed from the latest version of each trip.

    A correction can lower a maximum, so running aggregates are not enough. Three tables are stored
    under ``path``: the latest versions partitioned by start ``period``, per-period summaries, and
    the final statistics. Each batch rewrites the affected partitions and merges the summaries. If a
    run fails between table writes, the replay skips committed tables and updates the rest.
    """
    spark = arrivals.sparkSession
    group_keys = ["period", *STATION_YEAR_KEY]
    start_date = parse_iso_date_prefix("starttime")
    keyed_trips = arrivals.filter(HAS_TRIP_KEY).select(
        *TRIP_KEY,
        *VERSION_ORDER,
        "start_station_name",
        F.year(start_date).alias("measurement_year"),
        format_period(start_date, period).alias("period"),
        F.col("tripduration").alias(DURATION),
    )

    def summarize_by_period(latest_trips: DataFrame) -> DataFrame:
        return summarize(latest_trips, group_keys, [DURATION])

    def roll_up_to_year(summaries: DataFrame) -> DataFrame:
        merged = merge_summaries(summaries, STATION_YEAR_KEY, [DURATION])
        return finalize_summaries(merged, STATION_YEAR_KEY, [DURATION])

    def open_table(
        name: str, template_df: DataFrame, *partition_cols: str
    ) -> VersionedTable:
        return VersionedTable(
            spark,
            f"{path}/{name}",
            template_df.schema.toDDL(),
            *map(F.col, partition_cols),
        )

    Folder(spark, path).keep_setting("period", period)
    versions_table = open_table("versions", keyed_trips, "period")
    periods_table = open_table("periods", summarize_by_period(keyed_trips), "period")
    statistics_table = open_table(
        "statistics", roll_up_to_year(summarize_by_period(keyed_trips))
    )

    def upsert_and_recompute(batch_df: DataFrame, batch: Batch) -> None:
        versions_table.update(
            batch,
            lambda current: latest_per_key(current.unionByName(batch_df)),
            batch_df,
        )
        periods_table.replace(
            summarize_by_period(versions_table.read(touching=batch_df)), batch
        )
        statistics_table.replace(roll_up_to_year(periods_table.read()), batch)

    process_available_batches(keyed_trips, checkpoint, upsert_and_recompute)
    return statistics_table.read()


def keep_hourly_departures(
    arrivals: DataFrame,
    path: str,
    set_aside_folder: str,
    checkpoint: str,
    allowed_hours: int = 48,
) -> DataFrame:
    """Update and return departure counts and average duration per station and hour at ``path``.

    Arrivals received within ``allowed_hours`` after their start time are counted; the rest are
    quarantined in ``set_aside_folder``. Lateness is checked per row because a watermark would make
    the result depend on arrival order. The counts are merged into a table partitioned by month.
    """
    schema = f"start_station_id bigint, hour_start timestamp_ntz, {summary_schema([DURATION])}"
    table = VersionedTable(
        arrivals.sparkSession, path, schema, format_period("hour_start", "month")
    )
    started_at = parse_iso_timestamp_prefix("starttime")
    deadline = started_at + F.expr(f"INTERVAL {allowed_hours:d} HOURS")
    is_on_time = F.coalesce(
        F.col("received_at").between(started_at, deadline), F.lit(False)
    )

    def merge_departures(batch_df: DataFrame, batch: Batch) -> None:
        append_batch(batch_df.filter(~is_on_time), set_aside_folder, str(batch))
        on_time_df = batch_df.filter(is_on_time).withColumns(
            {
                "hour_start": truncate_to_hour(started_at),
                DURATION: F.col("tripduration"),
            }
        )
        batch_summary = summarize(on_time_df, _STATION_HOUR_KEY, [DURATION])
        table.update(
            batch,
            lambda current: merge_summaries(
                current.unionByName(batch_summary), _STATION_HOUR_KEY, [DURATION]
            ),
            on_time_df,
        )

    process_available_batches(arrivals, checkpoint, merge_departures)
    return finalize_summaries(table.read(), _STATION_HOUR_KEY, [DURATION]).selectExpr(
        *_STATION_HOUR_KEY, "trip_count AS departures", "avg_trip_duration"
    )
