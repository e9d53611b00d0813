"""Queries that compute, publish, serve and compare station-year statistics."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import timestamp_ntz_literal
from spokeflow.operators import statistics
from spokeflow.plans.aggregate import aggregate_trips
from spokeflow.plans.incremental import StatisticsTable, backfill
from spokeflow.plans.runs import Run
from spokeflow.plans.warehouse import load_new_snapshots
from spokeflow.queries import sql_terms as sql
from spokeflow.queries.tables import (
    read_trip_arrivals,
    split_by_time,
    table_path,
    read_trips,
)
from spokeflow.reports.yearly import compare_statistics
from spokeflow.schemas import STATION_YEAR_KEY, TRIP_COLUMNS
from spokeflow.sources.catalog import (
    load_table,
    query_external,
    scan_catalog,
    scratch_database,
)
from spokeflow.sources.scratch import materialize, create_scratch_folder
from spokeflow.sources.snapshots import (
    read_snapshot,
    read_snapshot_history,
    write_snapshot,
)
from spokeflow.sources.versioned import Batch

log = logging.getLogger(__name__)

# Times of the archive's final nightly run and of the later runs that snapshot the arrivals.
ARCHIVE_RUN = datetime(2020, 1, 1, 3)
ARRIVAL_RUNS = (
    datetime(2020, 3, 1, 3),
    datetime(2020, 5, 1, 3),
    datetime(2020, 8, 1, 3),
)


def archive_snapshot(
    spark: SparkSession, data_dir: str, base_path: str = "", guard: bool = True
) -> str:
    """Run the aggregate job over the archive and return the snapshot path."""
    base_path = base_path or create_scratch_folder(spark, "snapshots").path
    run = Run("archive", task="aggregate")
    return aggregate_trips(
        spark, table_path(data_dir, "trips"), base_path, run, ARCHIVE_RUN, guard
    )


def station_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published min, average and max duration and distance per station and year."""
    return read_snapshot(spark, archive_snapshot(spark, data_dir))


STATION_YEAR_STATS_SQL = sql.station_year_statistics("trips")


def station_year_stats_unguarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics with unguarded distances (possibly NaN) to compare with old snapshots."""
    return read_snapshot(spark, archive_snapshot(spark, data_dir, guard=False))


def derive_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trip's year and distance, and select the columns needed for statistics."""
    features = statistics.derive_features(read_trips(spark, data_dir))
    return statistics.project_measures(
        features, ["bikeid", "starttime", *STATION_YEAR_KEY]
    )


DERIVE_TRIP_FEATURES_SQL = f"""
    SELECT bikeid, starttime, start_station_name, measurement_year, trip_duration, trip_distance
    FROM {sql.TRIPS}"""


def preview_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten statistics rows by station and year, for review before publishing."""
    stats = statistics.station_year_stats(read_trips(spark, data_dir))
    return statistics.preview(stats, 10, STATION_YEAR_KEY)


PREVIEW_STATISTICS_SQL = f"""
    SELECT CAST(row_number() OVER (
        ORDER BY start_station_name NULLS LAST, measurement_year NULLS LAST
    ) AS INTEGER) AS row_no, *
    FROM ({STATION_YEAR_STATS_SQL}) QUALIFY row_no <= 10"""


def load_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive and arrivals snapshots into a warehouse table and return its rows."""
    base_path, location = (
        create_scratch_folder(spark, label).path for label in ("snapshots", "warehouse")
    )
    arrival_stats = statistics.station_year_stats(read_trip_arrivals(spark, data_dir))
    snapshot_paths = [
        archive_snapshot(spark, data_dir, base_path),
        write_snapshot(arrival_stats, base_path, ARRIVAL_RUNS[-1]),
    ]
    with scratch_database(spark) as database:
        for snapshot_path in snapshot_paths:
            load_table(
                spark, snapshot_path, f"{database}.station_years", location=location
            )
        return scan_catalog(spark, database, "station_years")


LOAD_WAREHOUSE_TABLE_SQL = f"""
    {STATION_YEAR_STATS_SQL} UNION ALL {sql.station_year_statistics("trip_arrivals")}"""


def replace_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warehouse table's state after each of an overwrite, a rejected load and a rollback."""
    base_path = create_scratch_folder(spark, "snapshots").path
    location = create_scratch_folder(spark, "warehouse")
    all_trips = read_trips(spark, data_dir).union(
        read_trip_arrivals(spark, data_dir).select(*TRIP_COLUMNS)
    )
    new_path = write_snapshot(
        statistics.station_year_stats(all_trips), base_path, ARRIVAL_RUNS[-1]
    )
    old_path = archive_snapshot(spark, data_dir, base_path)
    bad_schema_path = write_snapshot(
        read_snapshot(spark, old_path).drop("max_trip_distance"), base_path
    )
    table_states = []
    with scratch_database(spark) as database:
        table = f"{database}.station_years"
        for load_no, snapshot_path in enumerate(
            [new_path, bad_schema_path, old_path], 1
        ):
            try:
                load_table(
                    spark,
                    snapshot_path,
                    table,
                    location=f"{location}/table",
                    mode="overwrite",
                )
            except ValueError as exc:
                log.warning("Load %d was refused: %s", load_no, exc)
            loaded_df = spark.table(table).select(F.lit(load_no).alias("load_no"), "*")
            table_states.append(materialize(loaded_df, "loaded"))
    return reduce(DataFrame.union, table_states)


REPLACE_WAREHOUSE_TABLE_SQL = f"""
    SELECT unnest([1, 2]) AS load_no, * FROM ({sql.station_year_statistics(sql.BOTH_TABLES)})
    UNION ALL SELECT 3, * FROM ({STATION_YEAR_STATS_SQL})"""

_YEARLY_SUMMARY = """
    SELECT measurement_year,
           count(*) AS station_count,
           avg(avg_trip_duration) AS mean_station_duration,
           avg(avg_trip_distance) AS mean_station_distance,
           max(max_trip_duration) AS longest_duration,
           min_by(start_station_name,
                  struct(~max_trip_duration, start_station_name IS NULL, start_station_name))
               FILTER (WHERE max_trip_duration IS NOT NULL) AS longest_station
    FROM station_year_snapshot
    GROUP BY measurement_year"""


def query_snapshot_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly summary in SQL over the snapshot files without loading them into a table."""
    snapshot_path = archive_snapshot(spark, data_dir)
    return query_external(
        spark, snapshot_path, "station_year_snapshot", _YEARLY_SUMMARY
    )


QUERY_SNAPSHOT_IN_PLACE_SQL = f"""
    SELECT measurement_year, count(*) AS station_count,
           avg(avg_trip_duration) AS mean_station_duration,
           avg(avg_trip_distance) AS mean_station_distance,
           max(max_trip_duration) AS longest_duration,
           (list(start_station_name ORDER BY max_trip_duration DESC, start_station_name NULLS LAST)
               FILTER (max_trip_duration IS NOT NULL))[1] AS longest_station
    FROM ({STATION_YEAR_STATS_SQL}) GROUP BY 1"""


def _write_arrivals_snapshot(
    arrivals: DataFrame, base_path: str, run_time: datetime
) -> None:
    """Publish statistics for arrivals before ``run_time``. The last run includes all arrivals."""
    if run_time != ARRIVAL_RUNS[-1]:
        arrivals = arrivals.filter(
            F.col("received_at") < timestamp_ntz_literal(run_time)
        )
    write_snapshot(statistics.station_year_stats(arrivals), base_path, run_time)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the arrival statistics at each of three runs and return the combined history."""
    base_path = create_scratch_folder(spark, "snapshots").path
    for run_time in ARRIVAL_RUNS:
        _write_arrivals_snapshot(
            read_trip_arrivals(spark, data_dir), base_path, run_time
        )
    return read_snapshot_history(spark, base_path)


SNAPSHOT_HISTORY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS snapshot_name, * "
    f"FROM ({sql.station_year_statistics(f'(FROM trip_arrivals WHERE {predicate})')})"
    for name, predicate in {
        "2020-03-01-03-00": "received_at < '2020-03-01 03:00:00'",
        "2020-05-01-03-00": "received_at < '2020-05-01 03:00:00'",
        "2020-08-01-03-00": "true",
    }.items()
)


def sync_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a warehouse table after a missed run and summarize its rows by snapshot and year."""
    base_path, location = (
        create_scratch_folder(spark, label).path for label in ("snapshots", "warehouse")
    )
    with scratch_database(spark) as database:
        for run_times in (ARRIVAL_RUNS[:1], ARRIVAL_RUNS[1:]):
            for run_time in run_times:
                _write_arrivals_snapshot(
                    read_trip_arrivals(spark, data_dir), base_path, run_time
                )
            load_new_snapshots(spark, base_path, f"{database}.station_years", location)
        loaded_df = scan_catalog(spark, database, "station_years")
    return loaded_df.groupBy("snapshot_name", "measurement_year").agg(
        F.count("*").alias("station_count"),
        F.max("max_trip_duration").alias("longest_duration"),
    )


SYNC_WAREHOUSE_TABLE_SQL = f"""
    SELECT snapshot_name, measurement_year, count(*) AS station_count,
           max(max_trip_duration) AS longest_duration
    FROM ({SNAPSHOT_HISTORY_SQL}) GROUP BY 1, 2"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-years added or changed by arrivals, relative to the archive snapshot."""
    base_path = create_scratch_folder(spark, "snapshots").path
    old_path = archive_snapshot(spark, data_dir, base_path)
    all_trips = read_trips(spark, data_dir).union(
        read_trip_arrivals(spark, data_dir).select(*TRIP_COLUMNS)
    )
    new_path = write_snapshot(
        statistics.station_year_stats(all_trips), base_path, ARRIVAL_RUNS[-1]
    )
    return compare_statistics(
        read_snapshot(spark, old_path), read_snapshot(spark, new_path)
    )


_ANY_METRIC_CHANGED = " OR ".join(
    f"abs(o.{name}::DOUBLE - n.{name}) > 0.001 OR (o.{name} IS NULL) != (n.{name} IS NULL)"
    for name in (
        f"{agg}_trip_{measure}"
        for measure in ("duration", "distance")
        for agg in ("min", "avg", "max")
    )
)
SNAPSHOT_DIFF_SQL = f"""
    SELECT n.start_station_name, n.measurement_year,
           CASE WHEN o.trip_count IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
           o.avg_trip_duration AS old_avg_trip_duration,
           n.avg_trip_duration AS new_avg_trip_duration,
           o.avg_trip_distance AS old_avg_trip_distance,
           n.avg_trip_distance AS new_avg_trip_distance
    FROM ({sql.station_year_statistics(sql.BOTH_TABLES)}) n
    LEFT JOIN ({sql.station_year_statistics("trips", counted=True)}) o
      ON o.start_station_name IS NOT DISTINCT FROM n.start_station_name
     AND o.measurement_year IS NOT DISTINCT FROM n.measurement_year
    WHERE o.trip_count IS NULL OR {_ANY_METRIC_CHANGED}"""


def _archive_statistics_table(spark: SparkSession, data_dir: str) -> StatisticsTable:
    table = StatisticsTable(spark, create_scratch_folder(spark, "statistics").path)
    table.add(read_trips(spark, data_dir), Batch("archive"))
    return table


def incremental_station_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored archive statistics after merging in three batches of arrivals."""
    table = _archive_statistics_table(spark, data_dir)
    cutoffs = [datetime(2020, 3, 1), datetime(2020, 5, 1)]
    for batch_id, batch in enumerate(
        split_by_time(read_trip_arrivals(spark, data_dir), "received_at", cutoffs)
    ):
        table.add(batch, Batch("arrivals", batch_id))
    return table.read()


INCREMENTAL_STATION_YEAR_STATS_SQL = sql.station_year_statistics(
    sql.BOTH_TABLES, counted=True
)


def backfill_year_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored statistics with trips missing from the archive, flagging restated years."""
    table = _archive_statistics_table(spark, data_dir)
    archive = read_trips(spark, data_dir)
    arrivals = read_trip_arrivals(spark, data_dir)
    added_trips_path = create_scratch_folder(spark, "added").path
    return backfill(table, archive, arrivals, Batch("backfill"), added_trips_path).drop(
        "trip_count"
    )


BACKFILL_YEAR_PARTITIONS_SQL = f"""
    WITH missed AS (
        SELECT {sql.TRIP_FIELDS}
        FROM {sql.LATEST_ARRIVALS} ANTI JOIN trips USING (bikeid, starttime))
    SELECT *, EXISTS (SELECT 1 FROM {sql.with_features("missed")} m
                      WHERE m.measurement_year IS NOT DISTINCT FROM s.measurement_year) AS restated
    FROM ({sql.station_year_statistics("(FROM trips UNION ALL FROM missed)")}) s"""
