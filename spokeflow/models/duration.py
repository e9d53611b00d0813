"""Predict trip duration.

A linear regression on log duration generalizes to unseen stations. Predictions for known routes
are then corrected by the route's mean residual, which captures detours, hills and bridges.
Fitting in log space targets the median, which minimizes absolute error.

Because the model is linear, both parts can be fitted from group means. Training therefore scans
the trips once, and the solver sees a few thousand feature buckets regardless of the trip count.
"""

import logging
import math
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.models.features import with_trip_features
from spokeflow.operators.skew import lookup_join
from spokeflow.schemas import ROUTE_KEY
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import scan_parquet
from spokeflow.sources.scratch import materialize

log = logging.getLogger(__name__)

MIN_SECONDS, MAX_SECONDS = 60, 10_800

# Shrink each route's correction as if it had this many extra trips with zero residual.
_PRIOR_TRIPS = 10
_ROUTE_SCHEMA = "start_station_id bigint, end_station_id bigint, correction double"
_WEIGHTS = "weights.json"

# Null features are imputed as 0. An expression may reference the features defined above it.
_FEATURES = {
    "log_km": "if(is_loop, 0, ln(km + 0.1))",
    "log_km_squared": "log_km * log_km",
    "loop": "is_loop",
    "unlocated": "km IS NULL AND NOT is_loop",
    "customer": "lower(trim(usertype)) = 'customer'",
    "customer_log_km": "customer * log_km",
    "gender_1": "gender = 1",
    "gender_2": "gender = 2",
    "decades_over_40": "age DIV 10 - 4",
    "on_weekend": "weekend",
    "rush_hour": "NOT weekend AND hour IN (7, 8, 9, 16, 17, 18)",
    "at_night": "hour < 6",
}


def _with_features(trips: DataFrame) -> DataFrame:
    return with_trip_features(trips).selectExpr(
        "*",
        *(
            f"coalesce(double({expr}), 0D) AS {name}"
            for name, expr in _FEATURES.items()
        ),
    )


def _group_means(trips: DataFrame) -> DataFrame:
    """Count trips and average ``label`` and features per feature bucket (``kind``) and per route."""
    discrete_features = (name for name in _FEATURES if "log_km" not in name)
    examples = _with_features(trips).selectExpr(
        "*",
        "ln(tripduration) AS label",
        f"xxhash64(floor(10 * log_km), {', '.join(discrete_features)}) AS kind",
    )
    return examples.groupingSets([["kind"], ROUTE_KEY], "kind", *ROUTE_KEY).agg(
        F.count("*").alias("trips"),
        *(
            F.expr(f"sum({name}) / count(1) AS {name}")
            for name in ("label", *_FEATURES)
        ),
    )


def _fit(bucket_means: DataFrame) -> dict[str, float]:
    """Fit the regression and return the ``intercept`` and the weight of each feature."""
    if bucket_means.isEmpty():
        log.warning(
            "No trip has a usable duration, so every prediction will be the same"
        )
        log_midpoint = math.log(MIN_SECONDS * MAX_SECONDS) / 2
        return {"intercept": log_midpoint} | dict.fromkeys(_FEATURES, 0.0)
    examples = bucket_means.withColumn("features", array_to_vector(F.array(*_FEATURES)))
    model = LinearRegression(solver="normal", regParam=1e-4, weightCol="trips").fit(
        examples
    )
    weights = dict(zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True))
    return {"intercept": model.intercept} | weights


def _log_seconds_sql(weights: Mapping[str, float]) -> str:
    terms = (f"{weights[name]!r}D * {name}" for name in _FEATURES)
    return f"({weights['intercept']!r}D + {' + '.join(terms)})"


def train_duration_model(trips: DataFrame, path: str) -> None:
    """Train on all trips lasting one minute to three hours and save the model to a new folder."""
    valid_trips = trips.filter(F.col("tripduration").between(MIN_SECONDS, MAX_SECONDS))
    means = materialize(_group_means(valid_trips), "means")
    weights = _fit(means.filter("kind IS NOT NULL"))
    correction = (
        f"(label - {_log_seconds_sql(weights)}) * trips / (trips + {_PRIOR_TRIPS})"
    )
    routes = means.dropna(subset=ROUTE_KEY).selectExpr(
        *ROUTE_KEY, f"{correction} AS correction"
    )
    with Folder(trips.sparkSession, path).publishing() as staging:
        routes.write.parquet(f"{staging}/routes")
        staging.write_json(_WEIGHTS, weights)


def predict_durations(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_seconds`` to every trip using the model saved at ``path``."""
    spark = trips.sparkSession
    base_log_seconds = _log_seconds_sql(Folder(spark, path).read_json(_WEIGHTS))
    routes = scan_parquet(spark, f"{path}/routes", _ROUTE_SCHEMA)
    seconds = f"exp({base_log_seconds} + coalesce(correction, 0))"
    return lookup_join(_with_features(trips), routes, ROUTE_KEY, "left").select(
        *trips.columns,
        F.expr(
            f"least(greatest({seconds}, {MIN_SECONDS}), {MAX_SECONDS}) AS predicted_seconds"
        ),
    )
