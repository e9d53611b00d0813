"""Evaluate models on held-out data and check that they return a prediction for every row."""

import math
import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokeflow.models import duration, forecast, oddness, profiles, user_type
from spokeflow.queries import estimates, tables
from spokeflow.queries import sql_terms as sql
from spokeflow.sources.scratch import materialize
from tests.comparison import assert_rows_equal, fetch_rows
from tests.made_up import make_df, make_trip


@pytest.fixture(params=["sample_dir", "city_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_arrival_column(column: str, data_dir: str) -> dict:
    return dict(fetch_rows(f"SELECT arrival_id, {column} FROM trip_arrivals", data_dir))


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank()[labels]
    n_pos = sum(labels)
    return (ranks.sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (len(scores) - n_pos))


def test_duration_model_beats_median_baseline_without_target_leakage(
    spark, data_dir, tmp_path
):
    def predict(arrivals):
        predicted = duration.predict_durations(arrivals, f"{tmp_path}/model")
        return dict(predicted.select("arrival_id", "predicted_seconds").collect())

    duration.train_duration_model(
        tables.read_trips(spark, data_dir), f"{tmp_path}/model"
    )
    arrivals = tables.read_trip_arrivals(spark, data_dir)
    predicted = predict(arrivals)
    valid_filter = "tripduration BETWEEN 60 AND 10800"
    [(median,)] = fetch_rows(
        f"SELECT median(tripduration) FROM trips WHERE {valid_filter}", data_dir
    )
    actual = fetch_rows(
        f"SELECT arrival_id, tripduration FROM trip_arrivals WHERE {valid_filter}",
        data_dir,
    )
    error = sum(abs(predicted[arrival_id] - seconds) for arrival_id, seconds in actual)
    assert error <= 0.7 * sum(abs(median - seconds) for _, seconds in actual)
    assert (
        predict(arrivals.drop("tripduration", "stoptime", "received_at")) == predicted
    )


def test_user_type_model_meets_auc_threshold_without_label_leakage(
    spark, data_dir, tmp_path
):
    user_type.train_user_type_model(
        tables.read_trips(spark, data_dir), f"{tmp_path}/model"
    )
    unlabelled_df = tables.read_trip_arrivals(spark, data_dir).drop("usertype")
    labels = fetch_arrival_column("usertype", data_dir)
    rows = [
        (row.customer_probability, labels[row.arrival_id] == "Customer")
        for row in user_type.predict_user_types(
            unlabelled_df, f"{tmp_path}/model"
        ).collect()
        if labels[row.arrival_id] in ("Customer", "Subscriber")
    ]
    assert area_under_roc(*map(list, zip(*rows, strict=True))) >= 0.8


def test_destination_model_beats_top_five_baseline(spark, data_dir):
    predicted = {
        row[::2] for row in estimates.predict_destinations(spark, data_dir).collect()
    }
    actual = fetch_arrival_column("end_station_id", data_dir)
    top_five = fetch_rows(
        """SELECT end_station_id FROM trips WHERE end_station_id IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5""",
        data_dir,
    )
    assert len(predicted & actual.items()) >= 1.4 * sum(
        (dst,) in top_five for dst in actual.values()
    )


@pytest.mark.parametrize("data_dir", ["odd_dir", "empty_dir"], indirect=True)
@pytest.mark.parametrize(
    "query, is_sound",
    [
        (
            estimates.predict_trip_duration,
            lambda row: 0 < row.predicted_seconds < math.inf,
        ),
        (estimates.classify_user_type, lambda row: 0 <= row.customer_probability <= 1),
        (estimates.score_unusual_trips, lambda row: 0 <= row.oddness < math.inf),
    ],
    ids=["duration", "user_type", "oddness"],
)
def test_every_arrival_gets_one_valid_prediction(spark, data_dir, query, is_sound):
    rows = query(spark, data_dir).collect()
    assert sorted(row.arrival_id for row in rows) == sorted(
        fetch_arrival_column("NULL", data_dir)
    )
    assert all(map(is_sound, rows))


def test_every_arrival_gets_five_distinct_known_destinations(spark, odd_dir):
    predictions = defaultdict(dict)
    for arrival_id, rank, station in estimates.predict_destinations(
        spark, odd_dir
    ).collect():
        predictions[arrival_id][station] = rank
    known_stations = {
        dst for (dst,) in fetch_rows("SELECT end_station_id FROM trips", odd_dir)
    } - {None}
    assert predictions.keys() == fetch_arrival_column("NULL", odd_dir).keys()
    for ranks in predictions.values():
        assert (
            sorted(ranks.values()) == [1, 2, 3, 4, 5] and ranks.keys() <= known_stations
        )


def test_injected_anomalies_rank_high_with_correct_reason(spark, sample_dir, tmp_path):
    # Inject anomalies that pass every rule-based check: a station 30 km off and a stop time a day late.
    shifted_lat = F.col("start_station_latitude") + F.expr(
        "if(arrival_id % 100 = 0, 0.27, 0)"
    )
    next_day_sql = "string(try_cast(stoptime AS timestamp_ntz) + INTERVAL 1 DAY)"
    shifted_stoptime = F.expr(f"if(arrival_id % 100 = 1, {next_day_sql}, stoptime)")
    anomalies = {"start_station_latitude": shifted_lat, "stoptime": shifted_stoptime}
    oddness.train_anomaly_model(
        tables.read_trips(spark, sample_dir), f"{tmp_path}/model"
    )
    arrivals = tables.read_trip_arrivals(spark, sample_dir).withColumns(anomalies)
    rows = oddness.rank_by_anomaly_score(arrivals, f"{tmp_path}/model").collect()

    scores = [row.oddness for row in rows]
    assert area_under_roc(scores, [row.arrival_id % 100 < 2 for row in rows]) >= 0.85
    for remainder, reason in enumerate(["start_position", "clock_mismatch"]):
        reasons = (row.main_reason for row in rows if row.arrival_id % 100 == remainder)
        assert statistics.mode(reasons) == reason
    ranks = pd.Series(scores).rank(method="min", ascending=False)
    assert [row.oddness_rank for row in rows] == list(ranks)


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    counts = fetch_rows(
        f"SELECT start_station_id, trip_date, count(*) FROM {sql.TRIPS} GROUP BY ALL",
        data_dir,
    )
    demand = {row[:2]: row[2] for row in counts if None not in row}
    rows = estimates.forecast_station_demand(spark, data_dir).collect()
    start_date = date(2019, 10, 1)
    active_stations = {
        station for station, day in demand if (day.year, day.month) == (2019, 9)
    }
    days = [start_date + timedelta(days=offset) for offset in range(92)]
    assert_rows_equal(
        [row[:2] for row in rows],
        [(station, day) for station in active_stations for day in days],
    )

    predicted = [row.predicted_departures for row in rows]
    actual = [demand.get(row[:2], 0) for row in rows]
    baseline = [
        demand.get(
            (station, start_date + timedelta(days=(day - start_date).days % 7 - 7)), 0
        )
        for station, day, _ in rows
    ]
    assert min(predicted) >= 0
    assert math.dist(predicted, actual) <= 0.9 * math.dist(baseline, actual)
    assert 1 / 1.5 <= sum(predicted) / sum(actual) <= 1.5


def test_forecast_has_no_lookahead_bias(spark, odd_dir):
    demand = materialize(
        forecast.daily_demand(tables.read_trips(spark, odd_dir)), "demand"
    )
    start_date, end_date = estimates.FORECAST_DAYS
    history_df = demand.where(F.col("day") < start_date)
    expected = forecast.forecast_departures(history_df, start_date, end_date).collect()
    assert expected and all(
        0 <= row.predicted_departures < math.inf for row in expected
    )
    assert_rows_equal(
        forecast.forecast_departures(demand, start_date, end_date), expected
    )


def test_forecast_is_robust_to_spikes_from_duplicates(spark):
    demand = spark.range(1, 400).selectExpr(
        "1L AS start_station_id",
        "date_sub(DATE '2019-10-01', int(id)) AS day",
        "if(id IN (20, 330), 50000, 10) AS departures",
    )
    rows = forecast.forecast_departures(demand, *estimates.FORECAST_DAYS).collect()
    assert [row.predicted_departures for row in rows] == pytest.approx(
        [10] * 92, rel=0.05
    )


def _make_poisson_demand(spark, rate_fn):
    """Generate four years of synthetic demand for five stations, including the forecast horizon."""
    rng = np.random.default_rng(0)
    days = pd.date_range("2016-01-01", "2019-12-31").date
    rows = [
        (station, day, int(rng.poisson(rate_fn(station, day))))
        for station in range(5)
        for day in days
    ]
    schema = "start_station_id bigint, day date, departures bigint"
    return materialize(
        spark.createDataFrame(rows, schema).where("departures > 0"), "demand"
    )


def test_forecast_adapts_to_level_shift_and_writes_error_metrics(spark, tmp_path):
    start_date, end_date = estimates.FORECAST_DAYS
    shift_date = start_date - timedelta(days=300)
    demand = _make_poisson_demand(
        spark, lambda station, day: 10 if station else 40 if day >= shift_date else 1.5
    )
    forecast_df = forecast.write_forecast(
        demand, start_date, end_date, f"{tmp_path}/model"
    )
    station_mean = (
        forecast_df.where("start_station_id = 0")
        .agg(F.avg("predicted_departures"))
        .first()[0]
    )
    errors = spark.read.parquet(f"{tmp_path}/model/errors").first()
    assert station_mean == pytest.approx(40, rel=0.15)
    assert errors.forecast_rmse <= 0.9 * errors.baseline_rmse


def test_forecast_predicts_annual_closure_and_ignores_one_off_gap(spark):
    def get_rate(station, day):
        return 0 if day.month == 12 or (day.year, day.month) == (2017, 11) else 20

    forecast_df = forecast.forecast_departures(
        _make_poisson_demand(spark, get_rate), *estimates.FORECAST_DAYS
    )
    monthly_means = dict(
        forecast_df.groupBy(F.month("forecast_date"))
        .avg("predicted_departures")
        .collect()
    )
    assert monthly_means == pytest.approx({10: 20, 11: 20, 12: 0}, abs=1)


def test_forecast_errors_include_seasonal_naive_baseline(spark):
    day1, day2 = date(2019, 10, 1), date(2019, 10, 2)
    demand = spark.createDataFrame(
        [(1, day1 - timedelta(days=7), 9), (1, day1, 5), (2, day1, 99)],
        "start_station_id bigint, day date, departures bigint",
    )
    predicted = spark.createDataFrame(
        [(1, day1, 4.0), (1, day2, 1.0)],
        "start_station_id bigint, forecast_date date, predicted_departures double",
    )
    assert_rows_equal(
        forecast.forecast_errors(predicted, demand, day1), [(1.0, math.sqrt(8), 5.0, 5)]
    )


def _best_k_means_cost(points: np.ndarray, k: int, restarts: int = 300) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(20):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_clustering_cost_is_close_to_reference_k_means(spark, data_dir):
    profiles_df = profiles.build_hourly_profiles(
        tables.read_trips(spark, data_dir)
    ).drop("departures")
    points = {station: np.array(profile) for station, profile in profiles_df.collect()}
    rows = estimates.cluster_station_profiles(spark, data_dir).collect()
    members = defaultdict(list)
    for row in rows:
        members[row.cluster_id].append(row.start_station_id)

    assert len(rows) == len(points) and len(members) == 3
    for row in rows:
        centroid = np.mean(
            [points[station] for station in members[row.cluster_id]], axis=0
        )
        assert row.cluster_id == min(members[row.cluster_id])
        assert row.centre_distance == pytest.approx(math.dist(points[row[0]], centroid))
    cost = sum(row.centre_distance**2 for row in rows)
    assert cost <= 1.1 * _best_k_means_cost(np.array(list(points.values())), 3)


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    rows = [
        make_trip(start_station_id=station, starttime=f"2019-06-01 {hour}:00:00")
        for station, hour in {1: "08", 2: "08", 3: "17"}.items()
    ]
    actual = profiles.cluster_profiles(
        profiles.build_hourly_profiles(make_df(spark, rows * 20))
    )
    assert_rows_equal(actual, [(1, 20, 1, 0.0), (2, 20, 1, 0.0), (3, 20, 3, 0.0)])
