"""Approximate queries based on sketches, sampling and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeflow.models import (
    destinations,
    duration,
    forecast,
    oddness,
    profiles,
    user_type,
)
from spokeflow.operators.sampling import stratified_sample
from spokeflow.queries.tables import read_trip_arrivals, read_trips
from spokeflow.reports import estimates
from spokeflow.sources.scratch import materialize, create_scratch_folder

# Hold out the last quarter of archived trips to evaluate the forecast.
FORECAST_DAYS = (date(2019, 10, 1), date(2019, 12, 31))


def _model_folder(spark: SparkSession) -> str:
    return (create_scratch_folder(spark, "models") / "model").path


def approx_distinct_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and all-time distinct bike counts per start station from stored sketches."""
    sketches_df = materialize(
        estimates.build_bike_sketches(read_trips(spark, data_dir)), "sketches"
    )
    return estimates.estimate_distinct_bikes(sketches_df)


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 95th-percentile duration and distance per station and year."""
    return estimates.trip_quantiles(read_trips(spark, data_dir))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent routes and their counts without counting every station pair."""
    return estimates.frequent_routes(read_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% stratified sample that covers every start station."""
    return stratified_sample(
        read_trips(spark, data_dir), ["start_station_name"], one_in=100
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on archived trips and predict each arrival's duration in seconds."""
    model_path = _model_folder(spark)
    duration.train_duration_model(read_trips(spark, data_dir), model_path)
    predictions_df = duration.predict_durations(
        read_trip_arrivals(spark, data_dir), model_path
    )
    return predictions_df.select("arrival_id", "predicted_seconds")


def classify_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on archived trips and predict user type and casual customer probability per arrival."""
    model_path = _model_folder(spark)
    user_type.train_user_type_model(read_trips(spark, data_dir), model_path)
    predictions_df = user_type.predict_user_types(
        read_trip_arrivals(spark, data_dir), model_path
    )
    return predictions_df.select(
        "arrival_id", "customer_probability", "predicted_usertype"
    )


def predict_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on archived trips and predict the five most likely end stations for each arrival."""
    model_path = _model_folder(spark)
    destinations.train_destination_model(read_trips(spark, data_dir), model_path)
    predictions_df = destinations.predict_destinations(
        read_trip_arrivals(spark, data_dir), model_path
    )
    return predictions_df.select("arrival_id", "choice_rank", "predicted_station_id")


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on archived trips and rank all arrivals by anomaly score, each with its main reason."""
    model_path = _model_folder(spark)
    oddness.train_anomaly_model(read_trips(spark, data_dir), model_path)
    return oddness.rank_by_anomaly_score(
        read_trip_arrivals(spark, data_dir), model_path
    )


def forecast_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily departures per station for the holdout quarter; store and log the error."""
    demand_df = materialize(
        forecast.daily_demand(read_trips(spark, data_dir)), "demand"
    )
    return forecast.write_forecast(demand_df, *FORECAST_DAYS, _model_folder(spark))


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by hourly usage profile."""
    return profiles.cluster_profiles(
        profiles.build_hourly_profiles(read_trips(spark, data_dir))
    )
