"""Trip duration and distance statistics, computed directly or merged from partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.geo import trip_distance
from spokeflow.functions.times import measurement_year
from spokeflow.schemas import STATION_YEAR_KEY

DURATION = "trip_duration"
DISTANCE = "trip_distance"
MEASURES = (DURATION, DISTANCE)
_MEASURE_TYPES = {DURATION: "bigint", DISTANCE: "double"}


def derive_features(trips: DataFrame, guard: bool = True) -> DataFrame:
    """Add ``measurement_year`` and the measures ``trip_duration`` and ``trip_distance``."""
    return trips.withColumns(
        {
            "measurement_year": measurement_year(),
            DURATION: F.col("tripduration"),
            DISTANCE: trip_distance(guard),
        }
    )


def project_measures(
    features: DataFrame, keys: Sequence[str] = STATION_YEAR_KEY
) -> DataFrame:
    """Select the keys and both measures, keeping rows with null values."""
    return features.select(*keys, *MEASURES)


def trip_count() -> Column:
    """Return an aggregate that counts all rows in a group, including those with null measures."""
    return F.count("*").alias("trip_count")


def measure_aggregates(*measures: str) -> list[Column]:
    """Return min, avg and max aggregates for each measure, ignoring nulls."""
    return [
        F.expr(f"{agg_func}({measure}) AS {agg_func}_{measure}")
        for measure in measures
        for agg_func in ("min", "avg", "max")
    ]


def duration_stats(
    features: DataFrame, keys: Sequence[str] = STATION_YEAR_KEY
) -> DataFrame:
    """Compute the min, avg and max trip duration in seconds per group."""
    return features.groupBy(*keys).agg(*measure_aggregates(DURATION))


def distance_stats(
    features: DataFrame, keys: Sequence[str] = STATION_YEAR_KEY
) -> DataFrame:
    """Compute the min, avg and max straight-line distance in kilometres per group."""
    return features.groupBy(*keys).agg(*measure_aggregates(DISTANCE))


def station_year_stats(trips: DataFrame, guard: bool = True) -> DataFrame:
    """Compute the published duration and distance statistics per start station name and year.

    No trips are filtered out, and null keys form their own groups. Map-side aggregation emits one
    row per station and year from each task before the only shuffle, so busy stations cause no skew.
    """
    measures = project_measures(derive_features(trips, guard))
    return measures.groupBy(*STATION_YEAR_KEY).agg(*measure_aggregates(*MEASURES))


def summary_schema(measures: Sequence[str] = MEASURES) -> str:
    """Return the DDL schema of the non-key columns produced by :func:`summarize`."""
    return "trip_count bigint, " + ", ".join(
        f"min_{name} {_MEASURE_TYPES[name]}, max_{name} {_MEASURE_TYPES[name]}, "
        f"sum_{name} double, count_{name} bigint"
        for name in measures
    )


def summarize(
    features: DataFrame,
    keys: Sequence[str] = STATION_YEAR_KEY,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute a mergeable summary per group, storing sums and counts instead of averages."""
    agg_exprs = [
        F.expr(agg_sql)
        for name in measures
        for agg_sql in (
            f"min({name}) AS min_{name}",
            f"max({name}) AS max_{name}",
            f"sum(double({name})) AS sum_{name}",
            f"count({name}) AS count_{name}",
        )
    ]
    return features.groupBy(*keys).agg(trip_count(), *agg_exprs)


def summary_merge_aggregates(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return the aggregates that merge multiple summary rows into one."""
    merge_funcs = {"min": "min", "max": "max", "sum": "sum", "count": "sum"}
    return [F.sum("trip_count").alias("trip_count")] + [
        F.expr(f"{agg_func}({stat}_{name}) AS {stat}_{name}")
        for name in measures
        for stat, agg_func in merge_funcs.items()
    ]


def merge_summaries(
    summaries: DataFrame,
    keys: Sequence[str] = STATION_YEAR_KEY,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Merge the summary rows that share ``keys``."""
    return summaries.groupBy(*keys).agg(*summary_merge_aggregates(measures))


def finalize_summaries(
    summaries: DataFrame,
    keys: Sequence[str] = STATION_YEAR_KEY,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Convert summaries to ``trip_count`` and the min, avg and max of each measure."""
    columns = [
        column
        for name in measures
        for column in (
            f"min_{name}",
            f"try_divide(sum_{name}, count_{name}) AS avg_{name}",
            f"max_{name}",
        )
    ]
    return summaries.selectExpr(*keys, "trip_count", *columns)


def preview(
    df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return any ``n`` rows, or the first ``n`` by ``order_by`` (nulls last) with a ``row_no``."""
    if not order_by:
        return df.limit(n)
    sort_key = F.struct(
        *(expr for name in order_by for expr in (F.isnull(name), F.col(name)))
    )
    top_n = (
        df.select(sort_key.alias("place"), F.struct("*").alias("row"))
        .orderBy("place")
        .limit(n)
    )
    collected = top_n.agg(
        F.expr("sort_array(collect_list(struct(place, row))) AS rows")
    )
    return collected.selectExpr("posexplode(rows)").selectExpr(
        "pos + 1 AS row_no", "col.row.*"
    )
