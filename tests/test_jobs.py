"""Tests for batch job output after reruns, mid-run failures and late-arriving data."""

import gzip
import os
import time
from datetime import date, datetime, timedelta

import pytest

from spokeflow import (
    read_curated,
    read_snapshot,
    run_pipeline,
    station_year_stats,
    write_curated,
)
from spokeflow.plans import daily, restate
from spokeflow.plans.aggregate import aggregate_trips
from spokeflow.plans.corrections import TripTable
from spokeflow.plans.screening import quarantine_lines, validate_trips
from spokeflow.sources import curated as curated_folder
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import scan_parquet
from tests.comparison import assert_rows_equal, snapshot_file_stats
from tests.failures import stopping_at
from tests.made_up import (
    HEADER,
    REVERSED_HEADER,
    make_archive_rows,
    make_df,
    write_delivery_file,
    make_trip_line,
    make_trip,
)

NIGHTLY_RUN_TIMES = [datetime(2020, 3, 2, 3) + timedelta(days=day) for day in range(3)]


@pytest.fixture
def nightly(spark, database, tmp_path):
    """Provide a function that runs the daily job and returns the min, average and max durations."""

    def run(run_index: int, **options) -> list[tuple]:
        folders = (str(tmp_path / name) for name in ("raw", "curated", "snapshots"))
        published_df = run_pipeline(
            spark, *folders, NIGHTLY_RUN_TIMES[run_index], database, **options
        )
        return [row[2:5] for row in published_df.collect()]

    return run


def test_daily_runs_curate_each_file_once(spark, nightly, tmp_path):
    write_delivery_file(
        tmp_path / "raw",
        "data/a.csv",
        HEADER,
        make_trip_line(tripduration=100, gender=None),
    )
    write_delivery_file(
        tmp_path / "raw", "data/reversed.csv", REVERSED_HEADER, make_trip_line()
    )
    write_delivery_file(tmp_path / "raw", "staging/b.csv", HEADER, make_trip_line())
    assert nightly(0) == [(100, 100.0, 100)]
    assert "gender" not in scan_parquet(spark, str(tmp_path / "curated")).columns

    write_delivery_file(
        tmp_path / "raw",
        "data/late/b.csv",
        HEADER,
        make_trip_line(tripduration=400),
        days_old=30,
    )
    assert nightly(1) == [(100, 250.0, 400)]
    curated_stats = snapshot_file_stats(tmp_path / "curated")
    assert nightly(2) == [(100, 250.0, 400)]
    assert snapshot_file_stats(tmp_path / "curated") == curated_stats

    stats_before = snapshot_file_stats(tmp_path)
    with pytest.raises(FileExistsError):
        nightly(2)
    assert snapshot_file_stats(tmp_path) == stats_before


@pytest.mark.parametrize("days_old", [0, 30])
def test_daily_run_does_not_reread_unchanged_files(nightly, tmp_path, days_old):
    gzip_path = tmp_path / "raw/data/a.csv.gz"
    yesterday = int(time.time()) - 86_400
    gzip_path.parent.mkdir(parents=True)
    gzip_path.write_bytes(
        gzip.compress(f"{HEADER}\n{make_trip_line(tripduration=100)}".encode())
    )
    os.utime(gzip_path, (yesterday, yesterday))
    nightly(0)

    # Corrupt the file but preserve its size and mtime, so the run fails if it rereads the file.
    gzip_path.write_bytes(b"?" * gzip_path.stat().st_size)
    os.utime(gzip_path, (yesterday, yesterday))
    write_delivery_file(
        tmp_path / "raw",
        "data/b.csv",
        HEADER,
        make_trip_line(tripduration=400),
        days_old=days_old,
    )
    assert nightly(1) == [(100, 250.0, 400)]


def test_changed_files_are_restated_and_listed(spark, nightly, tmp_path):
    raw_dir = tmp_path / "raw/data"
    curated_dir = Folder(spark, tmp_path / "curated")
    for name in ("grown", "corrected", "spoilt", "settled"):
        write_delivery_file(
            raw_dir, f"{name}.csv", HEADER, make_trip_line(tripduration=100), days_old=1
        )
    nightly(0)
    write_delivery_file(
        raw_dir,
        "grown.csv",
        HEADER,
        make_trip_line(tripduration=100),
        make_trip_line(tripduration=700),
    )
    write_delivery_file(
        raw_dir, "corrected.csv", HEADER, make_trip_line(tripduration=300)
    )
    write_delivery_file(raw_dir, "spoilt.csv", REVERSED_HEADER, make_trip_line())
    assert nightly(1) == [(100, 300.0, 700)]

    assert_rows_equal(
        restate.read_run_files(curated_dir)
        .filter("run_no = 2")
        .select("file_path", "status", "row_count"),
        [
            ("grown.csv", "restated", 2),
            ("corrected.csv", "restated", 1),
            ("spoilt.csv", "refused", 0),
        ],
    )
    # A plain Parquet read, which does not filter out superseded batches, returns the same data.
    assert_rows_equal(
        spark.read.parquet(curated_dir.path).select("file_path", "run_no"),
        [("settled.csv", 1), ("corrected.csv", 2), ("grown.csv", 2), ("grown.csv", 2)],
    )


@pytest.mark.parametrize(
    ("owner", "step", "after"),
    [
        (curated_folder, "settle", 0),
        (restate, "curate_trips", 0),
        (curated_folder, "settle", 1),
        (daily, "aggregate_trips", 0),
    ],
)
def test_interrupted_daily_run_can_be_retried(
    spark, nightly, tmp_path, owner, step, after
):
    write_delivery_file(tmp_path / "raw", "data/a.csv", HEADER, make_trip_line())
    write_delivery_file(
        tmp_path / "raw", "data/b.csv", HEADER, make_trip_line(tripduration=1)
    )
    nightly(0)
    for name in ("b", "c"):
        write_delivery_file(
            tmp_path / "raw", f"data/{name}.csv", HEADER, make_trip_line()
        )
    with stopping_at(owner, step, after):
        nightly(1)
    assert nightly(1) == [(600, 600.0, 600)]
    assert read_curated(spark, str(tmp_path / "curated")).count() == 3


def test_daily_runs_update_table_schema_and_can_preserve_type_conflicts(
    spark, database, nightly, tmp_path
):
    write_delivery_file(
        tmp_path / "raw", "data/a.csv", HEADER, make_trip_line(tripduration=100)
    )
    nightly(0)
    assert dict(spark.table(f"{database}.raw_trips").dtypes)["tripduration"] == "bigint"

    durations = ["3e2", "1.5", "412 s", "1e30"]
    write_delivery_file(
        tmp_path / "raw",
        "data/b.csv",
        HEADER,
        *(make_trip_line(tripduration=text) for text in durations),
    )
    assert nightly(1, on_conflict="struct") == [(100, 200.0, 300)]
    dtypes = dict(spark.table(f"{database}.raw_trips").dtypes)
    assert (dtypes["tripduration"], dtypes["bikeid"]) == ("string", "bigint")
    curated_df = curated_folder.read_curated_with_metadata(spark, f"{tmp_path}/curated")
    assert_rows_equal(
        curated_df.selectExpr("explode(conflicts)"), [("tripduration", "412 s")]
    )


def test_daily_run_raises_and_writes_nothing_when_no_files_have_landed(spark, tmp_path):
    write_delivery_file(tmp_path, "logs/upload.log", "started")
    with pytest.raises(daily.NoLandedFilesError):
        daily.run_daily(
            spark, str(tmp_path), f"{tmp_path}/curated", f"{tmp_path}/snapshots"
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["logs"]


def test_trip_table_cannot_be_reopened_with_different_partition_period(spark, tmp_path):
    TripTable(spark, str(tmp_path), period="month")
    with pytest.raises(ValueError, match="laid out with period 'month'"):
        TripTable(spark, str(tmp_path), period="day")


def test_validation_splits_trips_into_passed_and_quarantined(spark, tmp_path):
    valid_df = make_df(spark, [make_trip()])
    invalid_df = make_df(spark, [make_trip(tripduration=0, bikeid=None)] * 2)
    result = validate_trips(valid_df.union(invalid_df), f"{tmp_path}/screened")
    assert_rows_equal(result.passed, valid_df)
    assert_rows_equal(
        result.quarantined, invalid_df.selectExpr("*", "'bad_duration,missing_bike'")
    )
    violation_counts = {
        rule: count for rule, count in result.reason_counts.items() if count
    }
    assert violation_counts == {"bad_duration": 2, "missing_bike": 2}


def test_every_line_is_either_loaded_or_quarantined(spark, tmp_path):
    rows = make_archive_rows(
        "data/a.csv", HEADER, '1,"cut', make_trip_line(), " ", HEADER
    )
    rows += make_archive_rows("data/b.csv", REVERSED_HEADER, make_trip_line())
    result = quarantine_lines(
        make_df(spark, rows, "landing_lines"), f"{tmp_path}/screened"
    )
    assert_rows_equal(
        result.passed.select("file_path", "line_no", "bikeid"), [("data/a.csv", 3, "7")]
    )
    reasons = ["bad_header", "blank", "header_repeat", "malformed"]
    assert result.reason_counts == dict.fromkeys(reasons, 1)
