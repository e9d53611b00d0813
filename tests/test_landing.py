"""Tests for reading the landing zone. All files are synthetic, and several are deliberately malformed."""

import gzip
import zlib

import pytest

from spokeflow import scan_raw
from spokeflow.plans.crawl import crawl
from spokeflow.queries.landing import reconcile_landed_files, scan_raw_files
from spokeflow.schemas import DELIVERY_HEADER, DELIVERY_TYPES
from spokeflow.sources import headers, landing
from spokeflow.sources.headers import list_files
from spokeflow.sources.landing import LandingTable, read_lines
from spokeflow.sources.replay import decode_restored_path, restore_files
from tests.comparison import assert_rows_equal, snapshot_file_stats
from tests.conditions import NO_BROADCAST, SMALL_SPLITS
from tests.made_up import (
    HEADER,
    REVERSED_HEADER,
    make_archive_rows,
    csv_line,
    make_df,
    write_delivery_file,
    make_trip_line,
)


@pytest.fixture
def data(tmp_path):
    return tmp_path / "landing zone" / "data"


@pytest.fixture
def table(spark, database, data, tmp_path):
    return LandingTable(spark, database, "landed", str(data), str(tmp_path / "ledger"))


def test_scan_loads_valid_rows_and_logs_files_with_invalid_headers(spark, data, caplog):
    unclosed_quote = make_trip_line(bikeid=9)[:-1] + '"1'
    write_delivery_file(
        data,
        "2021/07/a b.csv",
        HEADER,
        unclosed_quote,
        make_trip_line(bikeid=1),
        "",
        HEADER,
        make_trip_line() + ",,",
    )
    write_delivery_file(
        data,
        "dos.csv",
        csv_line(DELIVERY_HEADER, True),
        make_trip_line(bikeid=2),
        line_end="\r\n",
    )
    write_delivery_file(data, "marked.csv", "﻿" + HEADER, make_trip_line(bikeid=3))
    (data / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{make_trip_line(bikeid=4)}".encode())
    )
    write_delivery_file(data, "reversed.csv", REVERSED_HEADER, make_trip_line())

    assert_rows_equal(
        scan_raw(spark, str(data)).select("file_path", "bikeid", "gender"),
        [
            ("2021/07/a b.csv", "1", "1"),
            ("dos.csv", "2", "1"),
            ("marked.csv", "3", "1"),
            ("packed.csv.gz", "4", "1"),
        ],
    )
    assert "Skipped 1 file(s) for their header: reversed.csv" in caplog.text


def test_header_validation_applies_to_every_split_of_large_file(spark, configure, data):
    configure(SMALL_SPLITS)
    body = [make_trip_line(bikeid=bike_id) for bike_id in range(1_000)]
    write_delivery_file(data, "sound.csv", HEADER, *body)
    write_delivery_file(
        data,
        "reversed.csv",
        REVERSED_HEADER,
        *(line for row in body for line in (HEADER, row)),
    )

    raw_df = scan_raw(spark, str(data)).select("file_path", "bikeid")
    assert_rows_equal(raw_df, [("sound.csv", str(bike_id)) for bike_id in range(1_000)])
    lines_df = read_lines(spark, str(data)).filter("file_path = 'sound.csv'")
    assert_rows_equal(
        lines_df.select("line_no", "line_text"), enumerate([HEADER, *body], start=1)
    )


def test_refresh_discovers_new_files_and_drop_preserves_them(
    spark, database, data, table
):
    write_delivery_file(data, "a.csv", HEADER, make_trip_line(bikeid=1))
    table.refresh()
    assert_rows_equal(table.read().select("bikeid"), [("1",)])

    write_delivery_file(
        data, "nested/b.csv", HEADER, make_trip_line(bikeid=2), days_old=30
    )
    table.refresh()
    catalog_df = spark.newSession().sql(f"SELECT bikeid FROM {database}.landed")
    assert_rows_equal(catalog_df, [("1",), ("2",)])

    stats_before = snapshot_file_stats(data)
    table.drop()
    assert not spark.catalog.tableExists(f"{database}.landed")
    assert snapshot_file_stats(data) == stats_before


def test_refresh_revalidates_header_of_replaced_file(data, table):
    write_delivery_file(data, "a.csv", HEADER, make_trip_line(), days_old=1)
    table.refresh()
    write_delivery_file(data, "a.csv", REVERSED_HEADER, make_trip_line())
    table.refresh()
    assert table.read().isEmpty()


def test_recrawl_updates_published_schema(data, table):
    write_delivery_file(data, "a.csv", HEADER, make_trip_line(gender=None))
    crawl(table)
    assert table.read().dtypes[:15] == list(
        (DELIVERY_TYPES | {"gender": "string"}).items()
    )

    write_delivery_file(
        data, "b.csv", HEADER, make_trip_line(birth_year="\\N", tripduration=1.5)
    )
    inferred_types = dict(crawl(table).select("column_name", "inferred_type").collect())
    assert inferred_types == DELIVERY_TYPES | {
        "birth year": "choice",
        "tripduration": "double",
    }
    published_df = table.read().select("tripduration", "birth year", "gender")
    assert_rows_equal(published_df, [(600.0, "1985", None), (1.5, "\\N", 1)])


def test_restore_reproduces_original_files_and_does_not_overwrite(spark, tmp_path):
    lines_df = make_df(
        spark,
        make_archive_rows("data/depot_1/a.csv", "x", "", '"é')[::-1],
        "landing_lines",
    )
    restore_files(lines_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        restore_files(lines_df.limit(1), str(tmp_path))
    assert (tmp_path / "data/depot_1/a.csv").read_bytes() == 'x\n\n"é\n'.encode()


def test_restore_round_trips_multipart_files_and_edge_case_paths(spark, data):
    paths = [
        "../up.csv",
        "/root.csv",
        "a//b/",
        "_x/.y",
        "a.csv",
        "a.csv~1",
        "z.gz",
        "é *:+%.csv",
    ]
    paths.append("Λυμμάδον 霧輪/" * 20 + "long.csv")
    body = [make_trip_line(bikeid=bike_id) for bike_id in range(5)]
    rows = [
        row
        for path in paths
        for row in make_archive_rows(path, HEADER, *body, step=1_000)
    ]
    restore_files(make_df(spark, rows, "landing_lines"), str(data), piece_lines=4)

    actual_df = scan_raw(spark, str(data)).select(
        decode_restored_path("file_path"), "bikeid"
    )
    assert_rows_equal(
        actual_df, [(path, str(bike_id)) for path in paths for bike_id in range(5)]
    )
    assert [entry.name for entry in data.parent.iterdir()] == ["data"]
    assert list_files(spark, str(data)).count() == 2 * len(paths)


def test_all_skipped_files_are_listed_in_log_and_report(spark, data, tmp_path, caplog):
    names = [f"refused-{index:02d}.csv" for index in range(25)]
    for name in names:
        write_delivery_file(data, name, REVERSED_HEADER, make_trip_line())
    assert scan_raw(spark, str(data), report=f"{tmp_path}/report").isEmpty()
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert_rows_equal(
        report_df.select("file_path", "accepted"), [(name, False) for name in names]
    )
    assert f"Skipped 25 file(s) for their header: {', '.join(names)}" in caplog.text


def test_refresh_logs_only_newly_rejected_files(data, table, caplog):
    write_delivery_file(data, "monday.csv", REVERSED_HEADER)
    table.refresh()
    caplog.clear()
    write_delivery_file(data, "tuesday.csv", REVERSED_HEADER)
    table.refresh()
    assert "Skipped 1 file(s) for their header: tuesday.csv" in caplog.text


def test_large_file_is_restored_in_balanced_parts_and_read_as_one_file(
    spark, data, caplog
):
    rows = make_archive_rows("bad.csv", REVERSED_HEADER, *[make_trip_line()] * 12_000)
    rows[-1]["line_no"] = 10**15
    restore_files(make_df(spark, rows, "landing_lines"), str(data))

    sizes = [size for size, _ in snapshot_file_stats(data).values()]
    assert len(sizes) == 3 and max(sizes) < 1.5 * min(sizes)
    assert scan_raw(spark, str(data)).isEmpty()
    assert "Skipped 1 file(s) for their header: bad.csv (" in caplog.text
    lines_df = read_lines(spark, str(data)).select("file_path", "line_no", "line_text")
    assert_rows_equal(
        lines_df, [("bad.csv", n, row["line_text"]) for n, row in enumerate(rows, 1)]
    )


def test_replacing_with_shorter_upload_removes_stale_parts(spark, data):
    for bike_ids in (range(12), [99]):
        rows = make_archive_rows(
            "a.csv", HEADER, *(make_trip_line(bikeid=bike_id) for bike_id in bike_ids)
        )
        restore_files(
            make_df(spark, rows, "landing_lines"),
            str(data),
            piece_lines=4,
            replace=True,
        )
        assert_rows_equal(
            scan_raw(spark, str(data)).select("bikeid"),
            [(str(bike_id),) for bike_id in bike_ids],
        )


def test_header_validation_does_not_read_entire_file(data, table):
    lines = [
        HEADER,
        *(make_trip_line(bikeid=7919**3 * index % 10**12) for index in range(100_000)),
    ]
    data.mkdir(parents=True)
    # Truncate the gzip stream so that reading the whole file fails.
    (data / "cut.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode())[:-1_000])
    table.refresh()
    assert_rows_equal(
        table.files().select("file_path", "accepted"), [("cut.csv.gz", True)]
    )


@pytest.mark.parametrize("reachable", [True, False])
def test_header_validation_is_consistent_for_files_only_spark_can_read(
    spark, data, monkeypatch, reachable
):
    monkeypatch.setattr(headers, "is_reachable", lambda path: reachable)
    write_delivery_file(
        data, "plain.csv", HEADER, make_trip_line(bikeid=1), line_end="\r\n"
    )
    for name, header in (("sound", HEADER), ("reversed", REVERSED_HEADER)):
        content = f"{header}\n{make_trip_line(bikeid=2)}\n{HEADER}"
        (data / f"{name}.csv.deflate").write_bytes(zlib.compress(content.encode()))
    assert_rows_equal(scan_raw(spark, str(data)).select("bikeid"), [("1",), ("2",)])


def test_large_file_does_not_skew_partitions_when_broadcast_is_disabled(
    configure, monkeypatch, data, table
):
    configure(NO_BROADCAST | SMALL_SPLITS | {"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(landing, "SLICE_BYTES", 16 * 1024)
    write_delivery_file(data, "large.csv", HEADER, *[make_trip_line()] * 5_000)
    table.refresh()
    partition_counts_df = (
        table.read().selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(counts) == 5_000 and max(counts) < 2_000


def test_reconciliation_row_counts_match_scan(spark, odd_dir):
    reconciliation_df = reconcile_landed_files(spark, odd_dir).filter("loaded_rows > 0")
    loaded_counts = dict(reconciliation_df.select("file_path", "loaded_rows").collect())
    assert {"data/marked.csv", "data/returns.csv"} <= loaded_counts.keys()
    assert_rows_equal(
        scan_raw_files(spark, odd_dir).groupBy("file_path").count(),
        loaded_counts.items(),
    )
