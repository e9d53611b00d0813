"""Predict the most likely end stations of a trip.

The model stores the top-k end stations for each start context. A trip takes its candidates from
the most specific context seen in training and backs off to more general contexts for the remaining
slots, so a new or unnamed station still gets predictions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.times import measurement_year
from spokeflow.models.features import map_cell_sql
from spokeflow.operators.skew import lookup_join
from spokeflow.schemas import START_COORDINATE_COLUMNS
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import scan_parquet
from spokeflow.sources.scratch import materialize

TOP_K = 5

# Ordered from most specific to most general.
_CONTEXTS = {
    "station": "string(start_station_id)",
    "name": "nullif(lower(trim(start_station_name)), '')",
    "area": f"string({map_cell_sql('start')})",
    "anywhere": "''",
}
# Pseudocount added to each context, following the global distribution, to smooth sparse contexts.
_PRIOR_TRIPS = 20
_MODEL_SCHEMA = "kind string, context string, choices array<bigint>"


def _recency_weighted_flows(trips: DataFrame) -> DataFrame:
    """Count trips per context and destination. Weights halve yearly, as stations open and close."""
    start_cols = ("start_station_id", "start_station_name", *START_COORDINATE_COLUMNS)
    context_exprs = (f"{expr} AS {kind}" for kind, expr in _CONTEXTS.items())
    yearly_counts = (
        trips.filter("end_station_id IS NOT NULL")
        .groupBy(*start_cols, "end_station_id", measurement_year().alias("year"))
        .count()
        .selectExpr(*context_exprs, "end_station_id", "year", "count")
    )
    yearly_counts = materialize(yearly_counts, "flows")
    # Use a high percentile because a single mistyped date could distort the maximum.
    latest_year = (
        yearly_counts.selectExpr("ceil(percentile(year, 0.95, count))").first()[0] or 0
    )
    age_years = f"least(abs({latest_year} - coalesce(year, {latest_year} - 2)), 10)"
    return yearly_counts.withColumn("weight", F.expr(f"count * pow(0.5, {age_years})"))


def train_destination_model(trips: DataFrame, path: str) -> None:
    """Train on all trips with an end station and save the model to a new folder."""
    flows = _recency_weighted_flows(trips)
    total_weight = flows.agg(F.sum("weight")).scalar()
    popularity = flows.groupBy("end_station_id").agg(F.sum("weight").alias("overall"))
    stack_args = ", ".join(f"'{kind}', {kind}" for kind in _CONTEXTS)
    scored = (
        flows.selectExpr(
            f"stack({len(_CONTEXTS)}, {stack_args}) AS (kind, context)", "*"
        )
        .filter("context IS NOT NULL")
        .groupBy("kind", "context", "end_station_id")
        .agg(F.sum("weight").alias("weight"))
        .join(popularity, "end_station_id")
        .withColumn(
            "score", F.col("weight") + _PRIOR_TRIPS * F.col("overall") / total_weight
        )
    )
    context_window = Window.partitionBy("kind", "context")
    rank_window = context_window.orderBy(F.desc("score"), "end_station_id")
    ranked_stations = F.sort_array(F.collect_list(F.struct("place", "end_station_id")))
    model = (
        scored.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= TOP_K)
        .groupBy("kind", "context")
        .agg(ranked_stations["end_station_id"].alias("choices"))
    )
    with Folder(trips.sparkSession, path).publishing() as staging:
        model.write.parquet(staging.path)


def predict_destinations(trips: DataFrame, path: str) -> DataFrame:
    """Return one row per trip and ``predicted_station_id``, with a 1-based ``choice_rank``."""
    model = scan_parquet(trips.sparkSession, path, _MODEL_SCHEMA)
    with_candidates = trips
    for kind, context_expr in _CONTEXTS.items():
        lookup = model.filter(F.col("kind") == kind).selectExpr(
            "context", f"choices AS by_{kind}"
        )
        with_context = with_candidates.withColumn("context", F.expr(context_expr))
        with_candidates = lookup_join(with_context, lookup, ["context"], "left")
    candidate_arrays = ", ".join(f"coalesce(by_{kind}, array())" for kind in _CONTEXTS)
    ranked = with_candidates.selectExpr(
        *trips.columns,
        f"posexplode(slice(array_distinct(concat({candidate_arrays})), 1, {TOP_K}))",
    )
    prediction_exprs = "pos + 1 AS choice_rank", "col AS predicted_station_id"
    return ranked.selectExpr(*trips.columns, *prediction_exprs)
