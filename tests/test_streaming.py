"""Streams give the same result however their input is cut, ordered, stopped and replayed."""

import os
from contextlib import contextmanager
from functools import partial

import pytest

from spokeflow import ingest_new_files, read_curated, scan_parquet
from spokeflow.queries import streams, tables
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import append_batch
from spokeflow.sources.scratch import materialize
from spokeflow.streaming import alerts, batches, statistics, tracking
from spokeflow.streaming.ingest import ingested_files
from tests.comparison import assert_matches_sql, assert_rows_equal, snapshot_file_stats
from tests.failures import stopping_at
from tests.made_up import (
    HEADER,
    REVERSED_HEADER,
    make_arrival,
    make_df,
    write_delivery_file,
    make_trip_line,
)

REFERENCE_SQL = {
    statistics.keep_station_year_stats: streams.STREAM_STATION_YEAR_STATS_SQL,
    statistics.keep_corrected_station_stats: streams.STREAM_CORRECTED_STATION_STATS_SQL,
    statistics.keep_hourly_departures: streams.STREAM_HOURLY_DEPARTURES_SQL,
    tracking.keep_bike_positions: streams.STREAM_BIKE_POSITIONS_SQL,
    tracking.pass_on_new_trips: streams.STREAM_DEDUPLICATE_ARRIVALS_SQL,
    alerts.raise_long_trip_alerts: streams.STREAM_LONG_TRIP_ALERTS_SQL,
}


@contextmanager
def stopping_before_the_checkpoint():
    """Let a batch write all of its output, and stop before Spark records it as done."""
    with stopping_at(batches.log, "info"):
        yield


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_shuffled_and_replayed_batches_change_nothing(spark, odd_dir, tmp_path, job):
    inbox = f"{tmp_path}/inbox"
    result = tmp_path / "result"
    run = partial(job, path=str(result), checkpoint=f"{tmp_path}/checkpoint")
    if job is statistics.keep_hourly_departures:
        run = partial(run, set_aside_folder=f"{tmp_path}/late")
    if job is alerts.raise_long_trip_alerts:
        limits = alerts.compute_duration_thresholds(tables.read_trips(spark, odd_dir))
        run = partial(run, limits=materialize(limits, "limits"))

    def deliver(remainder: int):
        part = tables.read_trip_arrivals(spark, odd_dir).filter(
            f"arrival_id % 2 = {remainder}"
        )
        append_batch(part, inbox, str(remainder))
        return batches.read_arrivals(spark, inbox)

    run(deliver(0))
    with stopping_before_the_checkpoint():
        run(deliver(1))
    assert_matches_sql(run(deliver(1)), REFERENCE_SQL[job], odd_dir)

    caught_up = snapshot_file_stats(result)
    run(deliver(1))
    assert snapshot_file_stats(result) == caught_up


def test_a_correction_that_is_stopped_between_tables_is_completed(spark, tmp_path):
    def catch_up():
        arrivals = batches.read_arrivals(spark, f"{tmp_path}/inbox")
        folders = f"{tmp_path}/result", f"{tmp_path}/checkpoint"
        kept = statistics.keep_corrected_station_stats(arrivals, *folders)
        return kept.select("start_station_name", "trip_count", "max_trip_duration")

    def deliver(row: dict):
        append_batch(
            make_df(spark, [row], "trip_arrivals"), f"{tmp_path}/inbox", row["usertype"]
        )

    deliver(make_arrival(1, tripduration=9_000))
    assert_rows_equal(catch_up(), [("A", 1, 9_000)])
    deliver(
        make_arrival(
            2, tripduration=90, start_station_name="Moved", usertype="Customer"
        )
    )
    with stopping_at(Folder, "write_json", after=1):
        catch_up()
    assert_rows_equal(catch_up(), [("Moved", 1, 90)])


def test_a_file_that_is_copied_in_with_its_old_time_is_still_read(spark, tmp_path):
    for bike in (1, 2):
        rows = make_df(spark, [make_arrival(bike, bikeid=bike)], "trip_arrivals")
        append_batch(rows, f"{tmp_path}/inbox", str(bike))
        for late_copy in tmp_path.glob("inbox/batch=2/*"):
            os.utime(late_copy, (1_000_000, 1_000_000))
        arrivals = batches.read_arrivals(spark, f"{tmp_path}/inbox")
        passed = tracking.pass_on_new_trips(
            arrivals, f"{tmp_path}/new", f"{tmp_path}/checkpoint"
        )
    assert_rows_equal(passed.select("bikeid"), [(1,), (2,)])


def test_state_partitions_leave_the_session_as_it_was(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    append_batch(
        make_df(spark, [make_arrival(1)], "trip_arrivals"), f"{tmp_path}/inbox", "all"
    )
    arrivals = batches.read_arrivals(spark, f"{tmp_path}/inbox")
    folders = f"{tmp_path}/result", f"{tmp_path}/checkpoint"
    tracking.keep_bike_positions(arrivals, *folders, state_partitions=2)
    assert Folder(spark, tmp_path / "checkpoint/state/0").names() == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_arrivals_that_do_not_count_are_set_aside(spark, tmp_path):
    rows = [
        make_arrival(1, "2019-06-03 08:00:00"),
        make_arrival(2, "2019-06-03 08:00:00.000001"),
        make_arrival(3, "2019-06-01 07:59:59"),
        make_arrival(4, starttime="soon"),
    ]
    append_batch(make_df(spark, rows, "trip_arrivals"), f"{tmp_path}/inbox", "all")
    folders = (f"{tmp_path}/{name}" for name in ("result", "late", "checkpoint"))
    arrivals = batches.read_arrivals(spark, f"{tmp_path}/inbox")
    assert_rows_equal(
        statistics.keep_hourly_departures(arrivals, *folders).select("departures"),
        [(1,)],
    )
    assert_rows_equal(
        scan_parquet(spark, f"{tmp_path}/late").select("arrival_id"), [(2,), (3,), (4,)]
    )


def test_ingest_takes_each_file_once_across_stops(spark, tmp_path, caplog):
    data = tmp_path / "data"
    curated = f"{tmp_path}/curated"
    ingest = partial(
        ingest_new_files, spark, str(data), curated, f"{tmp_path}/checkpoint"
    )
    write_delivery_file(
        data, "a.csv", HEADER, make_trip_line(bikeid=1), make_trip_line(bikeid=1)
    )
    write_delivery_file(data, "reversed.csv", REVERSED_HEADER, make_trip_line())
    with stopping_before_the_checkpoint():
        ingest()
    ingest()
    write_delivery_file(
        data, "late/b.csv", HEADER, make_trip_line(bikeid=2), days_old=30
    )
    ingest()
    ingest()

    assert_rows_equal(read_curated(spark, curated).select("bikeid"), [(1,), (1,), (2,)])
    assert_rows_equal(
        ingested_files(spark, curated).select("file_path", "accepted"),
        [("a.csv", True), ("reversed.csv", False), ("late/b.csv", True)],
    )
    assert "reversed.csv" in caplog.text
