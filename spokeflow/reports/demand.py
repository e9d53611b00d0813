"""Trip demand reports by time and location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.geo import is_valid_coordinate, trip_distance
from spokeflow.functions.names import with_pushdown_barrier
from spokeflow.functions.times import (
    parse_timestamp_strict,
    measurement_year,
    parse_iso_date_prefix,
    parse_iso_timestamp_prefix,
)
from spokeflow.operators.calendar import with_missing_days
from spokeflow.operators.statistics import trip_count
from spokeflow.schemas import (
    END_COORDINATE_COLUMNS,
    START_COORDINATE_COLUMNS,
    TRIP_COLUMNS,
)
from spokeflow.sources.scratch import materialize

_DAYS_PER_WEEK = 7
_HALF_YEAR_WEEKS = 26
_SPARSE_DAY_RATIO = 0.125


def duration_distance_histogram(trips: DataFrame) -> DataFrame:
    """Count trips per user type in bins of five minutes (capped at 120) and 1 km (capped at 10)."""
    binned = trips.withColumn("km", trip_distance()).selectExpr(
        "usertype",
        "if(tripduration >= 0, int(least(tripduration DIV 300 * 5, 120)), NULL) AS minutes_from",
        "if(km IS NULL, NULL, int(least(km, 10))) AS km_from",
    )
    counts = binned.groupBy(*binned.columns).agg(trip_count())
    usertype_total = F.sum("trip_count").over(Window.partitionBy("usertype"))
    return counts.withColumn("trip_share", F.col("trip_count") / usertype_total)


def demand_grid(trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count departures and arrivals per year and grid cell, excluding invalid coordinates."""

    def to_grid_cell(lat: str, lon: str, is_departure: bool) -> Column:
        cell = F.struct(
            F.floor(F.col(lat) * cells_per_degree).cast("int").alias("cell_y"),
            F.floor(F.col(lon) * cells_per_degree).cast("int").alias("cell_x"),
            F.lit(is_departure).alias("departs"),
        )
        return F.when(is_valid_coordinate(lat, lon), cell)

    endpoints = trips.select(
        measurement_year().alias("measurement_year"),
        F.inline(
            F.array(
                to_grid_cell(*START_COORDINATE_COLUMNS, is_departure=True),
                to_grid_cell(*END_COORDINATE_COLUMNS, is_departure=False),
            )
        ),
    )
    return (
        endpoints.filter("departs IS NOT NULL")
        .groupBy("measurement_year", "cell_y", "cell_x")
        .agg(
            F.count_if("departs").alias("departures"),
            F.expr("count_if(NOT departs) AS arrivals"),
        )
    )


def _dense_daily_stats(trips: DataFrame, date_expr: Column) -> DataFrame:
    """Return ``trip_count`` and ``avg_trip_duration`` per ``trip_date``, filling date gaps."""
    daily_stats = (
        trips.select("tripduration", with_pushdown_barrier(trip_date=date_expr))
        .filter("trip_date IS NOT NULL")
        .groupBy("trip_date")
        .agg(trip_count(), F.avg("tripduration").alias("avg_trip_duration"))
    )
    return with_missing_days(materialize(daily_stats, "days"), "trip_date").fillna(
        {"trip_count": 0}
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Return gap-filled daily trip counts with a 7-day moving average and a year-to-date total."""
    daily_stats = _dense_daily_stats(trips, parse_iso_date_prefix("starttime"))
    # Explode each day into the seven averages it contributes to, avoiding an unpartitioned window.
    exploded = daily_stats.selectExpr(
        "*", f"explode(sequence(0, {_DAYS_PER_WEEK - 1})) AS ahead"
    )
    moving_averages = exploded.groupBy(
        F.expr("date_add(trip_date, ahead) AS trip_date")
    ).agg(
        F.expr("max(trip_count) FILTER (WHERE ahead = 0) AS trip_count"),
        F.expr("max(avg_trip_duration) FILTER (WHERE ahead = 0) AS avg_trip_duration"),
        F.avg("trip_count").alias("trips_7day_avg"),
    )
    ytd_window = Window.partitionBy(F.year("trip_date")).orderBy("trip_date")
    return moving_averages.filter("trip_count IS NOT NULL").withColumn(
        "trips_year_to_date", F.sum("trip_count").over(ytd_window)
    )


def low_volume_days(
    trips: DataFrame, weeks: int = 3, min_ratio: float = 0.25
) -> DataFrame:
    """Find days below ``min_ratio`` of their baseline trip count, which may be missing a delivery.

    The baseline is the median of the ``weeks`` nearest delivered days of the same weekday on each
    side, so weekly and annual seasonality is not flagged and a missing month does not lower its
    own baseline. A day counts as delivered unless it has no trips, or only the few included in
    other days' files. Both start time formats are supported.
    """
    daily_stats = _dense_daily_stats(
        trips, parse_timestamp_strict("starttime").cast("date")
    )
    weekday_window = Window.partitionBy("weekday").orderBy("trip_date")
    annual_median = F.percentile(F.nullif("trip_count", F.lit(0)), 0.5).over(
        weekday_window.rowsBetween(-_HALF_YEAR_WEEKS, _HALF_YEAR_WEEKS)
    )
    ranked = (
        daily_stats.withColumn("weekday", F.weekday("trip_date"))
        .withColumn(
            "delivered", F.col("trip_count") > _SPARSE_DAY_RATIO * annual_median
        )
        .withColumn("rank", F.count_if("delivered").over(weekday_window))
    )
    delivered_days = ranked.filter("delivered").selectExpr(
        "weekday", "rank AS near", "trip_count AS usual"
    )
    prev_rank = "rank - if(delivered, 1, 0)"
    nearest_ranks = f"sequence({prev_rank} - {weeks - 1:d}, {prev_rank}) || sequence(rank + 1, rank + {weeks:d})"
    return (
        ranked.withColumn("near", F.explode(F.expr(nearest_ranks)))
        .join(delivered_days, ["weekday", "near"])
        .groupBy("trip_date", "trip_count")
        .agg(F.median("usual").alias("usual_count"))
        .filter(F.col("trip_count") < min_ratio * F.col("usual_count"))
    )


def valid_departures(trips: DataFrame) -> DataFrame:
    """Return ``start_station_id`` and ``started_at`` for trips where both are non-null."""
    return (
        trips.filter("start_station_id IS NOT NULL")
        .select(
            "start_station_id",
            with_pushdown_barrier(started_at=parse_iso_timestamp_prefix("starttime")),
        )
        .filter("started_at IS NOT NULL")
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Count each station's departures by day of week (Monday is 1) and hour, flagging its peak."""
    counts = (
        valid_departures(trips)
        .groupBy(
            "start_station_id",
            F.expr("weekday(started_at) + 1 AS day_of_week"),
            F.hour("started_at").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("departures"))
    )
    station_window = Window.partitionBy("start_station_id")
    rank_window = station_window.orderBy(
        F.desc("departures"), "day_of_week", "hour_of_day"
    )
    return counts.withColumns(
        {
            "station_share": F.col("departures")
            / F.sum("departures").over(station_window),
            "is_peak": F.row_number().over(rank_window) == 1,
        }
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Return each station's daily net inflow, and the bikes and free docks it needed at midnight.

    Rows are deduplicated first. Events are aggregated per second before computing the running
    balance, which limits each station-day partition to 86,400 rows.
    """

    def build_event(
        station_column: str, time_column: str, is_departure: bool
    ) -> Column:
        return F.struct(
            F.col(station_column).alias("station_id"),
            parse_iso_timestamp_prefix(time_column).alias("second"),
            F.lit(is_departure).alias("departs"),
        )

    events = F.array(
        build_event("start_station_id", "starttime", is_departure=True),
        build_event("end_station_id", "stoptime", is_departure=False),
    )
    counts_per_second = (
        trips.select(*TRIP_COLUMNS)
        .distinct()
        .select(F.inline(events))
        .filter("station_id IS NOT NULL AND second IS NOT NULL")
        .groupBy("station_id", "second")
        .agg(
            F.count_if("departs").alias("taken"),
            F.expr("count_if(NOT departs) AS returned"),
        )
        .withColumn("flow_date", F.col("second").cast("date"))
    )
    day_window = Window.partitionBy("station_id", "flow_date").orderBy("second")
    balances = counts_per_second.withColumn(
        "balance", F.sum(F.expr("returned - taken")).over(day_window)
    )
    return balances.groupBy("station_id", "flow_date").agg(
        F.sum("taken").alias("departures"),
        F.sum("returned").alias("arrivals"),
        F.expr("sum(returned - taken) AS net_flow"),
        F.expr("greatest(-min(balance), 0) AS bikes_needed"),
        F.expr("greatest(max(balance), 0) AS docks_needed"),
    )
