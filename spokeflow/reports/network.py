"""Station graph reports. Trips are always aggregated into weighted edges before any iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.aggregates import best_by
from spokeflow.functions.times import measurement_year
from spokeflow.operators.communities import find_communities
from spokeflow.operators.graph import (
    symmetrize_edges,
    connected_components,
    page_rank,
    shortest_paths,
)
from spokeflow.operators.percentiles import exact_percentiles
from spokeflow.operators.skew import lookup_join
from spokeflow.operators.statistics import (
    DURATION,
    finalize_summaries,
    merge_summaries,
    summarize,
)
from spokeflow.sources.scratch import materialize


def _as_edges(trips: DataFrame, *columns: str) -> DataFrame:
    return trips.selectExpr(
        "start_station_id AS src", "end_station_id AS dst", *columns
    )


def _build_weighted_edges(trips: DataFrame) -> DataFrame:
    """Count trips per route as ``weight``. A trip with only one known endpoint is a self-loop."""
    edges = _as_edges(trips).selectExpr(
        "coalesce(src, dst) AS src", "coalesce(dst, src) AS dst"
    )
    return (
        edges.filter("src IS NOT NULL")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )


def station_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Run PageRank over the routes to estimate where bikes end up under the observed flows."""
    return page_rank(_build_weighted_edges(trips).filter("src != dst"), damping).toDF(
        "station_id", "flow_score"
    )


def service_areas(trips: DataFrame) -> DataFrame:
    """Group stations into connected components, which have no trips between them."""
    return connected_components(_build_weighted_edges(trips)).withColumnRenamed(
        "node", "station_id"
    )


def physical_station_stats(trips: DataFrame) -> DataFrame:
    """Return yearly duration statistics per station, merging ids transitively linked by name."""
    durations = trips.filter("start_station_id IS NOT NULL").select(
        F.col("start_station_id").alias("node"),
        F.expr("if(trim(start_station_name) = '', NULL, start_station_name) AS name"),
        measurement_year().alias("measurement_year"),
        F.col("tripduration").alias(DURATION),
    )
    summaries = summarize(durations, ["node", "name", "measurement_year"], [DURATION])
    summaries = materialize(summaries, "summaries")
    # Link each id to the smallest id with the same name to avoid building all pairwise edges.
    min_id_by_name = summaries.groupBy("name").agg(F.min("node").alias("anchor"))
    min_id_by_name = materialize(min_id_by_name.filter("name IS NOT NULL"), "anchors")
    edges = lookup_join(summaries, min_id_by_name, ["name"], "left").selectExpr(
        "node AS src", "coalesce(anchor, node) AS dst"
    )
    stations = connected_components(edges).toDF("node", "station_key", "id_count")
    group_keys = ["station_key", "measurement_year", "id_count"]
    merged = merge_summaries(summaries.join(stations, "node"), group_keys, [DURATION])
    return finalize_summaries(merged, group_keys, [DURATION])


def travel_times_from_hub(
    trips: DataFrame,
    min_trips: int = 3,
    min_seconds: int = 60,
    max_seconds: int = 86_400,
) -> DataFrame:
    """Compute shortest paths from the busiest station, weighting routes by median duration."""
    rides = _as_edges(trips, "tripduration").filter(
        F.expr("src != dst") & F.col("tripduration").between(min_seconds, max_seconds)
    )
    routes = exact_percentiles(rides, ["src", "dst"], "tripduration", {"cost": 50})
    routes = materialize(routes, "routes")
    departures = routes.groupBy("src").agg(F.sum("value_count").alias("trips"))
    hub = departures.agg(best_by(["trips"], ["src"])["src"].alias("node")).dropna()
    paths = shortest_paths(routes.filter(F.col("value_count") >= min_trips), hub)
    return paths.toDF("station_id", "travel_seconds", "leg_count")


def detect_districts(trips: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Use community detection to group all stations into districts with mostly internal trips.

    ``community_id`` is the district's smallest station id. ``exchanged_trips`` counts a station's
    trips to and from other stations. ``internal_share`` is the fraction of those trips within its
    district, or null if ``exchanged_trips`` is zero.
    """
    edges = materialize(_build_weighted_edges(trips), "flows")
    labels = materialize(find_communities(edges, resolution), "labels")
    communities = labels.groupBy("label").agg(
        F.min("node").alias("community_id"), F.count("node").alias("community_size")
    )
    station_flows = (
        symmetrize_edges(edges)
        .join(labels.selectExpr("node AS src", "label"), "src")
        .join(labels.selectExpr("node AS dst", "label AS far_label"), "dst")
        .groupBy("src", "label")
        .agg(
            F.expr("sum(if(src != dst, weight, 0)) AS exchanged_trips"),
            F.expr(
                "sum(if(src != dst AND label = far_label, weight, 0)) AS internal_trips"
            ),
        )
    )
    communities = materialize(communities, "communities")
    return lookup_join(
        station_flows, communities, ["label"], uses="community_size"
    ).selectExpr(
        "src AS station_id",
        "community_id",
        "community_size",
        "exchanged_trips",
        "try_divide(internal_trips, exchanged_trips) AS internal_share",
    )
