"""Test station-year statistics and upstream data repairs against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from spokeflow import derive_features, preview, station_year_stats
from spokeflow.operators.repair import repair_trips
from spokeflow.operators.statistics import (
    finalize_summaries,
    merge_summaries,
    summarize,
)
from spokeflow.queries import statistics
from spokeflow.schemas import END_COORDINATE_COLUMNS, METRIC_COLUMNS, STATISTICS_TYPES
from tests.comparison import assert_rows_equal
from tests.made_up import LONG_MAX, make_df, make_trip, write_data_folder

TRIPS = [
    make_trip(starttime="2019-01-01 00:01:47.4010", tripduration=300),
    make_trip(
        tripduration=900, end_station_latitude=40.75, end_station_longitude=-73.98
    ),
    make_trip(starttime="2020-01-01 00:00:00", end_station_latitude=None),
    make_trip(start_station_name="B", tripduration=120, end_station_latitude=40.70),
    make_trip(start_station_name="B", tripduration=None, start_station_id=99),
    make_trip(start_station_name=None, starttime="1/1/2015 0:01", tripduration=-60),
]
EXPECTED = [
    ("A", 2019, 300, 600.0, 900, 1.1119, 3.4608, 5.8096),
    ("A", 2020, 600, 600.0, 600, None, None, None),
    ("B", 2019, 120, 120.0, 120, 0.0, 0.556, 1.1119),
    (None, None, -60, -60.0, -60, 1.1119, 1.1119, 1.1119),
]


def round_metrics(df):
    return df.withColumns({name: F.round(name, 4) for name in METRIC_COLUMNS})


@pytest.mark.parametrize("partitions", [1, 5])
def test_stats_are_grouped_by_station_name_and_year(spark, partitions):
    actual = station_year_stats(make_df(spark, TRIPS).repartition(partitions))
    assert actual.dtypes == list(STATISTICS_TYPES.items())
    assert_rows_equal(round_metrics(actual), EXPECTED)


def test_merged_summaries_match_full_aggregation(spark):
    first, second = (
        summarize(derive_features(make_df(spark, TRIPS[n::2]))) for n in (0, 1)
    )
    merged = finalize_summaries(merge_summaries(first.union(second)))
    assert_rows_equal(round_metrics(merged.drop("trip_count")), EXPECTED)


def test_extreme_durations_do_not_overflow(spark):
    actual = station_year_stats(
        make_df(spark, [make_trip(tripduration=LONG_MAX)] * 3)
    ).first()
    assert actual.avg_trip_duration == pytest.approx(LONG_MAX)


def test_unguarded_stats_propagate_nan_and_skip_nulls(spark, tmp_path):
    rows = [row for row in TRIPS if row["start_station_name"] != "B"]
    rows += [
        make_trip(start_station_name="B", end_station_latitude=x)
        for x in (40.71, math.nan)
    ]
    actual = statistics.station_year_stats_unguarded(
        spark, write_data_folder(tmp_path, trips=rows)
    )
    nan_row = ("B", 2019, 600, 600.0, 600, 1.1119, math.nan, math.nan)
    assert_rows_equal(
        round_metrics(actual), [nan_row if row[0] == "B" else row for row in EXPECTED]
    )


def test_unguarded_stats_match_guarded_within_tolerance_except_for_nan(
    spark, sample_dir
):
    guarded, unguarded = (
        {row[:2]: row[2:] for row in query(spark, sample_dir).collect()}
        for query in (
            statistics.station_year_stats,
            statistics.station_year_stats_unguarded,
        )
    )
    assert unguarded.keys() == guarded.keys()
    nan_keys = {
        key for key, metrics in unguarded.items() if math.isnan(metrics[-1] or 0)
    }
    assert nan_keys
    for key in unguarded.keys() - nan_keys:
        assert unguarded[key] == pytest.approx(guarded[key], abs=2e-4)


def test_preview_orders_by_bytes_with_nulls_last(spark):
    df = spark.createDataFrame([(None,), ("é",), ("a",), ("Z",)], "name string")
    assert preview(df, 3, ["name"]).collect() == [(1, "Z"), (2, "a"), (3, "é")]
    assert preview(df, 3).count() == 3


def test_repair_fixes_invalid_values_and_preserves_station_relocations(spark):
    dirty_rows = [
        make_trip(bikeid=1, starttime="6/1/2019 8:00", start_station_name=" "),
        make_trip(bikeid=2, end_station_latitude=-74.0, end_station_longitude=40.71),
        make_trip(bikeid=3, end_station_latitude=40.712),
        make_trip(
            bikeid=4,
            end_station_id=99,
            end_station_latitude=0.0,
            end_station_longitude=0.0,
        ),
    ]
    repaired = repair_trips(make_df(spark, [make_trip(), *dirty_rows])).filter(
        "bikeid < 5"
    )
    expected_start = "2019-06-01 08:00:00", "A"
    assert_rows_equal(
        repaired.select(
            "bikeid",
            "starttime",
            "start_station_name",
            *END_COORDINATE_COLUMNS,
            "repairs"
        ),
        [
            (1, *expected_start, 40.71, -74.0, "starttime,start_name"),
            (2, *expected_start, 40.71, -74.0, "end_position"),
            (3, *expected_start, 40.712, -74.0, None),
            (4, *expected_start, 0.0, 0.0, None),
        ],
    )
