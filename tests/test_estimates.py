"""Tests that sketches and samples match exact results within their documented error bounds."""

import math
from collections import Counter

import pytest

from spokeflow.queries import estimates, tables
from spokeflow.queries import sql_terms as sql
from spokeflow.reports.estimates import (
    estimate_distinct_bikes,
    build_bike_sketches,
    frequent_routes,
)
from tests.comparison import fetch_rows


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_bikes(spark, data_dir):
    exact_rows = fetch_rows(
        f"""SELECT if(grouping(measurement_year) = 1, 'station', 'station_year'),
                   start_station_name, measurement_year, count(*), count(DISTINCT bikeid)
            FROM {sql.TRIPS} WHERE bikeid IS NOT NULL
            GROUP BY start_station_name, ROLLUP (measurement_year)""",
        data_dir,
    )
    actual = {
        row[:4]: row[4]
        for row in estimates.approx_distinct_bikes(spark, data_dir).collect()
    }
    assert actual == pytest.approx(
        {row[:4]: row[4] for row in exact_rows}, rel=0.03, abs=1
    )


def test_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    trips_df = spark.range(400_000).selectExpr(
        "'A' AS start_station_name",
        "concat(2018 + id DIV 200000, '-01-01') AS starttime",
        "id % 300000 AS bikeid",
    )
    sketches_df = build_bike_sketches(trips_df)
    header_bytes = 40
    assert {len(row.bikes) for row in sketches_df.collect()} == {header_bytes + 2**14}
    actual = dict(
        estimate_distinct_bikes(sketches_df)
        .select("measurement_year", "bike_estimate")
        .collect()
    )
    assert actual == pytest.approx(
        {2018: 200_000, 2019: 200_000, None: 300_000}, rel=0.03
    )


def _is_within_one_percent_in_rank(estimate, sorted_values, quantile) -> bool:
    if not sorted_values:
        return estimate is None
    low = sorted_values[max(math.floor((quantile - 0.01) * len(sorted_values)), 1) - 1]
    high = sorted_values[
        min(math.ceil((quantile + 0.01) * len(sorted_values)), len(sorted_values) - 1)
    ]
    return float(low) - 1e-6 <= estimate <= float(high) + 1e-6


def test_quantiles(spark, data_dir):
    groups = fetch_rows(
        f"""SELECT start_station_name, measurement_year, count(*),
                   list_sort(list(trip_duration) FILTER (trip_duration IS NOT NULL)),
                   list_sort(list(trip_distance) FILTER (trip_distance IS NOT NULL))
            FROM {sql.TRIPS} GROUP BY 1, 2""",
        data_dir,
    )
    actual = {
        row[:3]: row
        for row in estimates.approx_trip_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for *key, durations, distances in groups:
        for measure, values in {"duration": durations, "distance": distances}.items():
            for percentile in (50, 95):
                estimate = actual[tuple(key)][f"p{percentile}_{measure}"]
                assert _is_within_one_percent_in_rank(
                    estimate, values, percentile / 100
                )


def _assert_frequent_routes(actual_df, exact_counts: dict) -> None:
    estimated_counts = {row[:2]: row[2] for row in actual_df.collect()}
    total = sum(exact_counts.values())
    assert {
        route for route, count in exact_counts.items() if count >= 0.0005 * total
    } <= estimated_counts.keys()
    for route, estimate in estimated_counts.items():
        assert exact_counts[route] >= 0.0004 * total
        assert abs(estimate - exact_counts[route]) <= 0.0001 * total


def test_frequent_routes(spark, data_dir):
    routes = fetch_rows("SELECT start_station_id, end_station_id FROM trips", data_dir)
    exact_counts = Counter(route for route in routes if None not in route)
    _assert_frequent_routes(estimates.frequent_routes(spark, data_dir), exact_counts)


def test_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = {(0, end_id): 100 + end_id for end_id in range(200)} | {
        (1, end_id): 1 for end_id in range(400_000)
    }
    frequent_df = (
        spark.range(200)
        .selectExpr("0L", "id", "explode(sequence(1, 100 + id))")
        .drop("col")
    )
    trips_df = frequent_df.union(
        spark.range(0, 400_000, 1, 4).selectExpr("1L", "id")
    ).repartition(4)
    _assert_frequent_routes(
        frequent_routes(trips_df.toDF("start_station_id", "end_station_id")),
        exact_counts,
    )


def test_stratified_sample_covers_every_station_and_is_subset_of_source(
    spark, data_dir
):
    sample_df = estimates.stratified_trip_sample(spark, data_dir)
    station_counts = fetch_rows(
        "SELECT start_station_name, count(*) FROM trips GROUP BY 1", data_dir
    )
    expected_counts = {
        (name, n / math.ceil(n / 100)): math.ceil(n / 100) for name, n in station_counts
    }
    assert (
        Counter(sample_df.select("start_station_name", "sample_weight").collect())
        == expected_counts
    )
    assert (
        sample_df.drop("sample_weight")
        .exceptAll(tables.read_trips(spark, data_dir))
        .isEmpty()
    )
