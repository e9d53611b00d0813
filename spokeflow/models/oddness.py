"""Score trips for anomalies by how rare their feature values are in the archive.

This is a histogram-based outlier score (Goldstein and Dengel, 2012) with conditional histograms:
duration is conditioned on the distance bucket, and position on the station. Each feature adds
``log2(mode count / observed value count)`` bits, so a typical trip scores near 0 and the feature
with the largest contribution explains the score.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.times import parse_timestamp_lenient, seconds_between
from spokeflow.models.features import log_bucket_sql, map_cell_sql, with_trip_features
from spokeflow.operators.ordered import Ordering, with_running_total
from spokeflow.operators.skew import lookup_join
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import scan_parquet
from spokeflow.sources.scratch import materialize

_DISTANCE = f"if(is_loop, -1, {log_bucket_sql('km', unit=0.25)})"

# Each feature maps to an observed value and the context it is conditioned on. Both are integer
# category codes, and null is treated as its own category.
_ANOMALY_FEATURES = {
    "duration_for_distance": (
        log_bucket_sql("tripduration", per_doubling=2),
        _DISTANCE,
    ),
    "distance": (_DISTANCE, "NULL"),
    "clock_mismatch": (
        log_bucket_sql("bigint((elapsed - double(tripduration)) / 120)"),
        "NULL",
    ),
    "start_position": (map_cell_sql("start"), "start_station_id"),
    "end_position": (map_cell_sql("end"), "end_station_id"),
    "start_hour": ("hour", "weekend"),
    "rider_age": (
        "coalesce(age DIV 10, -int(birth_year IS NULL))",
        "usertype = 'Customer'",
    ),
}
# Bad coordinates also distort the distance, so report the position instead if clearly anomalous.
_MAIN_REASON = """
    if(endswith(top.aspect, 'distance') AND position.bits >= 3, position.aspect, top.aspect)"""
_CONTEXT_KEYS = ["aspect", "context"]
_COUNT_SCHEMA = "aspect string, context bigint, observed bigint, seen bigint"
_MODE_SCHEMA = "aspect string, context bigint, commonest bigint"
# Count assigned to values not seen in training, to keep their scores finite.
_UNSEEN_PSEUDOCOUNT = 0.5


def _extract_observations(trips: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per trip and feature (``aspect``), with ``context`` and ``observed``."""
    elapsed = seconds_between("started_at", parse_timestamp_lenient("stoptime"))
    structs = ", ".join(
        f"struct('{feature}' AS aspect, bigint({context}) AS context, bigint({value}) AS observed)"
        for feature, (value, context) in _ANOMALY_FEATURES.items()
    )
    features = with_trip_features(trips).withColumn("elapsed", elapsed)
    return features.selectExpr(*id_cols, f"inline(array({structs}))")


def train_anomaly_model(trips: DataFrame, path: str) -> None:
    """Build the histograms in one scan of all trips and save them to a new folder."""
    spark = trips.sparkSession
    counts = (
        _extract_observations(trips)
        .groupBy(*_CONTEXT_KEYS, "observed")
        .agg(F.count("*").alias("seen"))
    )
    with Folder(spark, path).publishing() as staging:
        counts.write.parquet(f"{staging}/counts")
        by_context = scan_parquet(spark, f"{staging}/counts", _COUNT_SCHEMA).groupBy(
            *_CONTEXT_KEYS
        )
        by_context.agg(F.max("seen").alias("commonest")).write.parquet(
            f"{staging}/modes"
        )


def _rank_distinct_scores(scores: DataFrame) -> DataFrame:
    """Rank the distinct scores to avoid a global sort of the arrivals."""
    counts = (
        scores.groupBy("oddness").count().withColumn("plainness", -F.col("oddness"))
    )
    by_score_desc = Ordering([], ["plainness"], F.floor("plainness"))
    ranked = with_running_total(counts, by_score_desc, "count", "through")
    return materialize(
        ranked.selectExpr("oddness", "through - count + 1 AS oddness_rank"), "ranks"
    )


def rank_by_anomaly_score(arrivals: DataFrame, path: str) -> DataFrame:
    """Return each arrival's ``oddness`` score in bits, ``main_reason`` and 1-based ``oddness_rank``.

    Tied scores share a rank. A context not seen in training, such as a new station, contributes
    nothing to the score.
    """
    spark = arrivals.sparkSession
    id_cols = ("arrival_id", "bikeid", "start_station_id", "end_station_id")
    counts = scan_parquet(spark, f"{path}/counts", _COUNT_SCHEMA)
    modes = scan_parquet(spark, f"{path}/modes", _MODE_SCHEMA)
    with_counts = lookup_join(
        _extract_observations(arrivals, *id_cols),
        counts,
        [*_CONTEXT_KEYS, "observed"],
        "left",
    )
    bits = F.expr(
        f"log2(coalesce(commonest, {_UNSEEN_PSEUDOCOUNT}D) / coalesce(seen, {_UNSEEN_PSEUDOCOUNT}D))"
    )
    contribution = F.struct("bits", "aspect")
    scores = (
        lookup_join(with_counts, modes, _CONTEXT_KEYS, "left")
        .withColumn("bits", bits)
        .groupBy(*id_cols)
        .agg(
            F.expr("round(sum(bits), 3) AS oddness"),
            F.max(F.when(F.col("bits") > 0, contribution)).alias("top"),
            F.max(F.when(F.col("aspect").endswith("position"), contribution)).alias(
                "position"
            ),
        )
        .selectExpr(*id_cols, "oddness", f"{_MAIN_REASON} AS main_reason")
    )
    scores = materialize(scores, "scores")
    return lookup_join(scores, _rank_distinct_scores(scores), ["oddness"])
