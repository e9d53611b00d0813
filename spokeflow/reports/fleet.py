"""Reports on per-bike activity and fleet usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.aggregates import best_by
from spokeflow.functions.geo import trip_distance
from spokeflow.functions.names import with_pushdown_barrier
from spokeflow.functions.times import (
    parse_timestamp_strict,
    seconds_between,
    parse_iso_date_prefix,
    parse_iso_timestamp_prefix,
)
from spokeflow.operators.calendar import with_missing_days
from spokeflow.operators.ordered import (
    Ordering,
    assign_range_blocks,
    with_max_before,
    with_previous,
    with_running_total,
)
from spokeflow.operators.skew import find_hot_keys
from spokeflow.operators.statistics import trip_count
from spokeflow.schemas import ROUTE_KEY, TRIP_COLUMNS, TRIP_KEY
from spokeflow.sources.scratch import materialize

_BIKE_KEY = ["bikeid"]
_INTERVAL_COLUMNS = ("started_at", "stopped_at")


def _select_bike_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Select ``bikeid``, ``columns``, ``started_at`` and ``stopped_at``, dropping null bike ids."""
    timestamps = with_pushdown_barrier(
        started_at=parse_iso_timestamp_prefix("starttime"),
        stopped_at=parse_iso_timestamp_prefix("stoptime"),
    )
    return trips.filter("bikeid IS NOT NULL").select("bikeid", *columns, timestamps)


def _distinct_ride_intervals(trips: DataFrame) -> DataFrame:
    """Return each bike's distinct ride intervals with a positive duration."""
    return _select_bike_trips(trips).filter("stopped_at > started_at").distinct()


def _partition_by_bike(
    rides: DataFrame, order_by: Sequence[str], trips: DataFrame
) -> tuple[DataFrame, Ordering]:
    """Order rides per bike, splitting hot keys in ``trips`` (e.g. a default id) into ranges."""
    is_hot = find_hot_keys(trips.filter("bikeid IS NOT NULL"), _BIKE_KEY)
    return assign_range_blocks(rides, _BIKE_KEY, order_by, is_hot)


def overlapping_rides(trips: DataFrame) -> DataFrame:
    """Find rides that start while an earlier ride of the same bike is still in progress."""
    rides, bike_ordering = _partition_by_bike(
        _distinct_ride_intervals(trips), _INTERVAL_COLUMNS, trips
    )
    rides_with_prior_stop = with_max_before(
        rides, bike_ordering, "stopped_at", "busy_until"
    )
    overlap = seconds_between("started_at", F.least("stopped_at", "busy_until"))
    return rides_with_prior_stop.filter("started_at < busy_until").select(
        "bikeid", *_INTERVAL_COLUMNS, "busy_until", overlap.alias("overlap_seconds")
    )


def relocations(trips: DataFrame) -> DataFrame:
    """Count how often bikes ended a ride at one station and started the next at another."""
    order_by = ("started_at", *ROUTE_KEY)
    parsed_trips = trips.select(
        "bikeid",
        *ROUTE_KEY,
        with_pushdown_barrier(started_at=parse_iso_timestamp_prefix("starttime")),
    )
    rides = parsed_trips.dropna(subset=["bikeid", "started_at"]).distinct()
    rides, bike_ordering = _partition_by_bike(rides, order_by, trips)
    rides_with_previous = with_previous(rides, bike_ordering, "before")
    moves = rides_with_previous.selectExpr(
        "bikeid",
        "before.end_station_id AS from_station_id",
        "start_station_id AS to_station_id",
    ).filter("from_station_id != to_station_id")
    return moves.groupBy("from_station_id", "to_station_id").agg(
        F.count("*").alias("move_count"), F.count_distinct("bikeid").alias("bike_count")
    )


def chained_rides(trips: DataFrame, max_pause_seconds: int = 120) -> DataFrame:
    """Sessionize rides into multi-leg journeys, where a bike was docked and promptly taken again.

    The first pass keeps only the few legs that continue the previous one. Such a continuation
    starts a new journey unless the previous leg is also a continuation.
    """
    order_by = (*_INTERVAL_COLUMNS, *ROUTE_KEY)
    legs = (
        _select_bike_trips(trips.dropna(subset=ROUTE_KEY), *ROUTE_KEY)
        .filter("stopped_at >= started_at")
        .distinct()
    )
    legs, bike_ordering = _partition_by_bike(legs, order_by, trips)
    pause_seconds = seconds_between("before.stopped_at", "started_at")
    continuations = with_previous(legs, bike_ordering, "before").filter(
        F.expr("before.end_station_id = start_station_id")
        & pause_seconds.between(0, max_pause_seconds)
    )
    continuations = with_previous(
        materialize(continuations, "links"), bike_ordering, "link_before"
    )
    new_journey_flag = F.expr("int(NOT link_before <=> before)")
    sessionized = with_running_total(
        continuations, bike_ordering, new_journey_flag, "journey_no"
    )
    journeys = sessionized.groupBy("bikeid", "journey_no").agg(
        F.min("before").alias("first"),
        F.max(F.struct(*order_by)).alias("last"),
        F.expr("count(1) + 1 AS leg_count"),
    )
    return journeys.selectExpr(
        "bikeid",
        "int(journey_no) AS journey_no",
        "first.started_at",
        "last.stopped_at",
        "first.start_station_id",
        "last.end_station_id",
        "leg_count",
    )


def mileage(
    trips: DataFrame, max_seconds: int = 86_400, max_km: float = 100.0
) -> DataFrame:
    """Return each bike's monthly trips, hours and kilometres, plus its cumulative kilometres.

    Rows are deduplicated, and out-of-range durations and distances are excluded from the totals.
    """
    month = F.trunc(parse_iso_date_prefix("starttime"), "month")
    rides = (
        trips.select(*TRIP_COLUMNS)
        .filter("bikeid IS NOT NULL")
        .distinct()
        .select(
            "bikeid",
            "tripduration",
            with_pushdown_barrier(month_start=month, km=trip_distance()),
        )
        .filter("month_start IS NOT NULL")
    )
    valid_seconds = f"if(tripduration BETWEEN 1 AND {max_seconds:d}, tripduration, 0)"
    monthly_stats = rides.groupBy("bikeid", "month_start").agg(
        trip_count(),
        F.expr(f"sum({valid_seconds}) / 3600 AS ride_hours"),
        F.expr(f"sum(if(km <= {max_km!r}, km, 0)) AS distance_km"),
    )
    lifetime_window = Window.partitionBy("bikeid").orderBy("month_start")
    return monthly_stats.withColumn(
        "lifetime_km", F.sum("distance_km").over(lifetime_window)
    )


def false_starts(trips: DataFrame, max_seconds: int = 120) -> DataFrame:
    """Count each bike's immediate returns to the start station, which suggest a faulty bike.

    ``expected`` is the count at the fleet-wide rate. ``excess_score`` is the Freeman-Tukey
    deviate: roughly a z-score against that count, but less sensitive to one or two events.
    Rows are deduplicated by bike and start time, or by all trip columns if the time is unparseable.
    """
    is_false_start = f"start_station_id = end_station_id AND tripduration BETWEEN 1 AND {max_seconds:d}"
    fallback_key = F.when(
        F.isnull(parse_timestamp_strict("starttime")), F.struct(*TRIP_COLUMNS)
    )
    bike_stats = (
        trips.filter("bikeid IS NOT NULL")
        .groupBy(*TRIP_KEY, fallback_key)
        .agg(F.expr(f"bool_or({is_false_start}) AS put_back"))
        .groupBy("bikeid")
        .agg(
            F.count("*").alias("ride_count"),
            F.count_if("put_back").alias("false_starts"),
        )
    )
    bike_stats = materialize(bike_stats, "bikes")
    fleet_rate = bike_stats.selectExpr("sum(false_starts) / sum(ride_count)").scalar()
    return bike_stats.withColumn("rate", fleet_rate).selectExpr(
        *bike_stats.columns,
        "ride_count * rate AS expected",
        "sqrt(false_starts) + sqrt(false_starts + 1) - sqrt(4 * expected + 1) AS excess_score",
    )


def _daily_concurrency_deltas(trips: DataFrame) -> DataFrame:
    """Return each day's net and peak change in concurrent rides, relative to its opening count.

    Only days with a start or stop are included. Events are aggregated per second first, which
    limits each day's partition to 86,400 rows.
    """
    deltas_per_second = (
        _distinct_ride_intervals(trips)
        .selectExpr("stack(2, started_at, 1, stopped_at, -1) AS (second, change)")
        .groupBy("second")
        .agg(F.sum("change").alias("change"))
        .withColumn("trip_date", F.col("second").cast("date"))
    )
    cumulative_delta = F.sum("change").over(
        Window.partitionBy("trip_date").orderBy("second")
    )
    return (
        deltas_per_second.withColumn("rise", cumulative_delta)
        .groupBy("trip_date")
        .agg(
            F.sum("change").alias("net_change"),
            F.min("second").alias("first_change_at"),
            F.max("rise").alias("top_rise"),
            best_by(["rise"], ["second"])["second"].alias("top_at"),
        )
    )


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent rides and when it was first reached.

    A day's opening count is the sum of the net changes of all previous days, so the cost of
    processing a ride does not depend on how many days it spans.
    """
    daily_deltas = with_missing_days(
        materialize(_daily_concurrency_deltas(trips), "days"), "trip_date"
    )
    date_ordering = Ordering([], ["trip_date"], F.year("trip_date"))
    running_totals = with_running_total(
        daily_deltas.fillna({"net_change": 0}), date_ordering, "net_change", "closing"
    )
    peaks = running_totals.selectExpr(
        "trip_date",
        "CAST(trip_date AS timestamp_ntz) AS midnight",
        # A change at 00:00:00 replaces the opening count, so that count never applies on that day.
        "top_rise > 0 OR first_change_at = midnight AS peaks_at_change",
        "closing - net_change + if(peaks_at_change, top_rise, 0) AS peak_trips",
        "if(peaks_at_change, top_at, midnight) AS peak_at",
    )
    return peaks.filter("peak_trips > 0").select("trip_date", "peak_trips", "peak_at")
