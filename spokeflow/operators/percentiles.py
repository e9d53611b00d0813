"""Exact percentiles of integer columns, without collecting a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.ordered import Ordering, with_running_total

# A block spans 2**14 consecutive values, so no window partition has more rows than that.
_BLOCK_BITS = 14


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of each non-null value per group, pre-aggregated before the shuffle."""
    return df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()


def percentiles_of_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute :func:`exact_percentiles` from the output of :func:`value_counts`."""
    ordering = Ordering(keys, [value_col], F.shiftright(value_col, _BLOCK_BITS))
    ranked = with_running_total(
        counts, ordering, "count", "up_to_here", total_name="value_count"
    )
    return ranked.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"),
        *(
            F.min(
                F.when(
                    F.expr(f"up_to_here * 100 >= value_count * {percent:d}"),
                    F.col(value_col),
                )
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``value_count`` and the named percentiles for each group with non-null values.

    Uses the nearest-rank method: percentile ``p`` of ``n`` values is the value at position
    ``ceil(p * n / 100)`` in ascending order. There is no interpolation, so every result occurs in
    the input.
    """
    return percentiles_of_counts(
        value_counts(df, keys, value_col), keys, value_col, percentiles
    )
