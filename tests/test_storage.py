"""Tests for folders, snapshots, versioned tables, the catalog and scratch storage."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spokeflow import station_year_stats
from spokeflow.plans.warehouse import load_new_snapshots
from spokeflow.queries import building_blocks
from spokeflow.queries.tables import read_trip_arrivals
from spokeflow.schemas import TRIP_TYPES
from spokeflow.sources import catalog, snapshots
from spokeflow.sources.curated import read_curated, write_curated
from spokeflow.sources.folders import Folder
from spokeflow.sources.scratch import materialize, create_scratch_folder, workspace
from tests.comparison import assert_rows_equal, snapshot_file_stats
from tests.made_up import (
    make_arrival,
    make_df,
    write_delivery_file,
    make_trip,
    write_data_folder,
)

MONDAY = datetime(2020, 3, 2, 3, 0)
TUESDAY = datetime(2020, 3, 3, 3, 0)


@pytest.fixture
def figures(spark):
    return station_year_stats(
        make_df(spark, [make_trip(), make_trip(start_station_name=None)])
    )


def test_failed_write_publishes_nothing(spark, tmp_path):
    failing_df = spark.range(0, 10, 1, 2).selectExpr(
        "if(id = 9, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        snapshots.write_snapshot(failing_df, str(tmp_path), MONDAY)
    assert Folder(spark, tmp_path).names() == []


def test_concurrent_publish_fails_without_overwriting_first_commit(spark, tmp_path):
    target = Folder(spark, tmp_path / "result")
    with pytest.raises(FileExistsError), target.publishing() as slow_staging:
        slow_staging.write_json("who.json", {"who": "slower"})
        with target.publishing() as fast_staging:
            fast_staging.write_json("who.json", {"who": "faster"})
    assert target.names() == ["who.json"]
    assert target.read_json("who.json") == {"who": "faster"}


def test_read_curated_merges_batches_with_different_schemas(spark, tmp_path):
    trips_df = make_df(spark, [make_trip()])
    write_curated(
        trips_df.drop("gender"), str(tmp_path), "scheduled__2020-03-02T03:00:00+00:00"
    )
    files_before = snapshot_file_stats(tmp_path)
    assert write_curated(trips_df, str(tmp_path), "second")
    assert not write_curated(trips_df, str(tmp_path), "second")

    curated_df = read_curated(spark, str(tmp_path))
    assert curated_df.dtypes == list(TRIP_TYPES.items())
    assert_rows_equal(curated_df.select("gender"), [(None,), (1,)])
    assert files_before.items() <= snapshot_file_stats(tmp_path).items()


def test_curated_overwrite_supersedes_existing_batches(spark, tmp_path):
    old_df = make_df(spark, [make_trip()])
    new_df = make_df(spark, [make_trip(bikeid=8)])
    curated_dir = str(tmp_path / "trips")
    write_curated(old_df, curated_dir, "old")
    write_curated(new_df, curated_dir, "new", mode="overwrite")
    assert not write_curated(old_df, curated_dir, "old")
    assert_rows_equal(read_curated(spark, curated_dir), new_df)
    with pytest.raises(ValueError, match="mode"):
        write_curated(old_df, curated_dir, mode="upsert")


def test_second_snapshot_in_same_minute_is_rejected(spark, figures, tmp_path):
    path = snapshots.write_snapshot(figures, str(tmp_path), MONDAY)
    files_before = snapshot_file_stats(tmp_path)
    with pytest.raises(FileExistsError):
        snapshots.write_snapshot(
            figures.limit(1), str(tmp_path), MONDAY.replace(second=59)
        )
    assert path == f"{tmp_path}/2020-03-02-03-00"
    assert snapshot_file_stats(tmp_path) == files_before


def test_snapshot_without_success_marker_is_not_read(spark, figures, tmp_path):
    snapshots.write_snapshot(figures, str(tmp_path), MONDAY)
    incomplete_path = snapshots.snapshot_path(str(tmp_path), TUESDAY)
    figures.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).save(incomplete_path)
    history_df = snapshots.read_snapshot_history(spark, str(tmp_path))
    assert_rows_equal(history_df.select("snapshot_name"), [("2020-03-02-03-00",)] * 2)
    with pytest.raises(FileNotFoundError):
        snapshots.read_snapshot(spark, incomplete_path)


def test_external_table_picks_up_new_files_and_unregister_keeps_them(
    spark, database, tmp_path
):
    def register_and_scan(schema="n int"):
        catalog.register_table(
            spark, f"{database}.t", str(tmp_path), schema, header="true"
        )
        return catalog.scan_catalog(spark, database, "t")

    (tmp_path / "a.csv").write_text("n\n1\n")
    assert_rows_equal(register_and_scan(), [(1,)])
    (tmp_path / "b.csv").write_text("n\n2\n")
    assert_rows_equal(register_and_scan(), [(1,), (2,)])
    with pytest.raises(ValueError, match="other columns"):
        register_and_scan("n string")

    catalog.unregister_table(spark, f"{database}.t")
    assert not spark.catalog.tableExists(f"{database}.t")
    assert len(snapshot_file_stats(tmp_path)) == 2


def test_registered_arrivals_preserve_schema_and_values(spark, tmp_path):
    # Synthetic station names covering CSV edge cases.
    station_names = [
        None,
        "",
        " ",
        " a ",
        'Pier "9", North',
        '"',
        '""',
        "a\\",
        '\\"',
        "\\N",
        "NULL",
    ]
    station_names += ["a\nb", "a\r\nb", "a\r", "\n", "\ufeffa", "a\x00b", "#1"]
    rows = [
        make_arrival(
            i, "2020-03-08 02:30:00.123456", start_station_name=name, usertype=name
        )
        for i, name in enumerate(station_names)
    ]
    data_dir = write_data_folder(tmp_path, trip_arrivals=rows)
    actual_df = building_blocks.register_table(spark, data_dir)
    expected_df = read_trip_arrivals(spark, data_dir)
    assert len(actual_df.columns) == 17 and actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, expected_df)


def test_csv_table_rejects_file_with_reordered_columns(spark, database, tmp_path):
    def register_and_scan():
        schema = "tripduration int, bikeid int, name string"
        catalog.register_table(spark, f"{database}.t", str(tmp_path), schema)
        return catalog.scan_catalog(spark, database, "t")

    write_delivery_file(
        tmp_path,
        "nested/a.csv",
        "tripduration,bikeid,name",
        '600,7,"Pier ""9"", North"',
    )
    assert_rows_equal(register_and_scan(), [(600, 7, 'Pier "9", North')])
    write_delivery_file(tmp_path, "b.csv", "bikeid,tripduration,name", "7,600,A")
    with pytest.raises(Exception, match="header does not conform"):
        register_and_scan().collect()


@pytest.mark.parametrize("url", [None, "jdbc:derby:memory:replaced"])
def test_load_table_overwrite_is_atomic(spark, database, figures, tmp_path, url):
    # Derby ships with Spark and runs as an embedded in-memory database in the driver JVM.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    table, properties = (
        ("latest", {"create": "true"}) if url else (f"{database}.latest", {})
    )
    snapshot_times = (MONDAY.replace(hour=hour) for hour in range(9))

    def load(df, mode="overwrite", damage=lambda path: None):
        path = snapshots.write_snapshot(df, str(tmp_path), next(snapshot_times))
        damage(Path(path))
        catalog.load_table(spark, path, table, url, mode=mode, **properties)

    load(figures)
    load(non_null_df := figures.dropna())
    with pytest.raises(ValueError, match="do not match"):
        load(figures.drop("max_trip_distance"))
    with pytest.raises(ValueError, match="mode"):
        load(figures, mode="merge")
    with pytest.raises(Exception, match="part-z"):
        # Inject a corrupt Parquet file so the load fails after it has started.
        load(
            figures, damage=lambda path: (path / "part-z.parquet").write_text("damaged")
        )
    assert_rows_equal(
        spark.read.jdbc(url, table) if url else spark.table(table), non_null_df
    )


def test_load_table_appends_snapshot_and_rejects_schema_mismatch(
    spark, database, figures, tmp_path
):
    table = f"{database}.station_years"
    valid_path = snapshots.write_snapshot(figures, str(tmp_path), MONDAY)
    missing_column_path = snapshots.write_snapshot(
        figures.drop("max_trip_distance"), str(tmp_path), TUESDAY
    )
    catalog.load_table(spark, valid_path, table)
    catalog.load_table(spark, valid_path, table)
    with pytest.raises(ValueError, match="do not match"):
        catalog.load_table(spark, missing_column_path, table)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.unregister_table(spark, table)
    assert_rows_equal(spark.table(table), figures.union(figures))


def test_jdbc_load_appends_snapshot_and_rejects_unknown_columns(
    spark, figures, tmp_path
):
    # Derby ships with Spark and runs as an embedded in-memory database in the driver JVM.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:warehouse;create=true"
    valid_path = snapshots.write_snapshot(figures, str(tmp_path), MONDAY)
    extra_column_path = snapshots.write_snapshot(
        figures.withColumn("extra", F.lit(1)), str(tmp_path), TUESDAY
    )
    catalog.load_table(spark, valid_path, "station_years", url)
    catalog.load_table(spark, valid_path, "station_years", url)
    with pytest.raises(AnalysisException, match="extra"):
        catalog.load_table(spark, extra_column_path, "station_years", url)
    assert_rows_equal(spark.read.jdbc(url, "station_years"), figures.union(figures))


def test_sync_loads_each_snapshot_once(spark, database, figures, tmp_path):
    def sync():
        return load_new_snapshots(spark, str(tmp_path), f"{database}.history")

    assert sync() == []
    snapshots.write_snapshot(figures, str(tmp_path), TUESDAY)
    assert sync() == ["2020-03-03-03-00"]
    snapshots.write_snapshot(figures, str(tmp_path), MONDAY)
    assert sync() == ["2020-03-02-03-00"]
    assert sync() == []
    assert spark.table(f"{database}.history").count() == 4


def test_query_external_reads_snapshot_in_place(spark, figures, tmp_path):
    path = snapshots.write_snapshot(figures, str(tmp_path), MONDAY)
    result_df = catalog.query_external(
        spark, path, "monday", "SELECT count(*) FROM monday"
    )
    assert_rows_equal(result_df, [(2,)])
    assert {Path(file_path).parent.name for file_path in result_df.inputFiles()} == {
        "2020-03-02-03-00"
    }


def test_scratch_tables_are_stored_in_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        create_scratch_folder(spark, "any").parent.path
        == Folder(spark, checkpoint_dir).path
    )
    assert all(
        Folder(spark, checkpoint_dir).path in Folder(spark, f).path
        for f in materialized_df.inputFiles()
    )
    assert_rows_equal(materialized_df, spark.range(3))


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark, "test") as ws:
        temp_df = ws.store(spark.range(3), "numbers")
        result_df = materialize(temp_df, "numbers")
    assert not any(
        Folder(spark, file_path).exists() for file_path in temp_df.inputFiles()
    )
    assert_rows_equal(result_df, spark.range(3))
