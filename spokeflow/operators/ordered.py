"""Running aggregates over ordered groups that are too large for one task.

A standard window sends a whole group to one task. Here each group is split into consecutive blocks
in sort order. The window runs within each block, and a second, much smaller window over the block
aggregates supplies the contribution of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokeflow.functions.names import ColumnOrName
from spokeflow.sources.scratch import materialize

_SCAN_COLUMNS = ("_within", "_earlier", "_overall")


@dataclass(frozen=True, eq=False)
class Ordering:
    """Window spec that partitions by ``keys`` and sorts by ``order``, ascending with nulls first.

    ``order`` must have no ties within a group, and ``block`` must be non-decreasing in that order,
    e.g. a timestamp truncated to the hour or a number divided by a constant. ``split_only`` is an
    optional predicate on the keys; when set, only matching groups are split into blocks.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column
    split_only: Column | None = None


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], is_hot: Column | None
) -> tuple[DataFrame, Ordering]:
    """Add a ``block`` column by range partitioning and return the result with its ordering.

    Use this when no expression gives evenly sized blocks. Groups matching ``is_hot`` are split into
    ranges of roughly equal size regardless of their value distribution. Range bounds are sampled,
    so the split rows are materialized to keep their block numbers stable.
    """
    unsplit_df = df.withColumn("block", F.lit(None).cast("int"))
    if is_hot is None:
        return unsplit_df, Ordering(
            keys, order, F.col("block"), split_only=F.lit(False)
        )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_df = df.filter(is_hot).repartitionByRange(4 * num_partitions, *keys, *order)
    split_df = materialize(hot_df.withColumn("block", F.spark_partition_id()), "ranges")
    ordering = Ordering(keys, order, F.col("block"), split_only=F.isnotnull("block"))
    return unsplit_df.filter(~is_hot).union(split_df), ordering


def _prefix_scan(
    df: DataFrame,
    ordering: Ordering,
    value: ColumnOrName,
    agg_fn: Callable[[ColumnOrName], Column],
    window_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Apply ``window_fn`` per block; aggregate ``value`` over preceding blocks and all blocks."""
    is_split = F.lit(True) if ordering.split_only is None else ordering.split_only
    block = F.when(is_split, ordering.block).alias("_block")
    # Use one struct as both the window partition key and the join key so they share a shuffle.
    keyed_df = df.withColumn("_place", F.struct(*ordering.keys, block))
    block_window = Window.partitionBy("_place").orderBy(*ordering.order)
    group_window = Window.partitionBy(*(f"_place.{key}" for key in ordering.keys))
    group_window = group_window.orderBy("_place._block")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    block_aggregates = (
        keyed_df.filter(is_split)
        .groupBy("_place")
        .agg(agg_fn(value).alias("_own"))
        .select(
            "_place",
            agg_fn("_own").over(group_window.rowsBetween(start, -1)).alias("_earlier"),
            agg_fn("_own").over(group_window.rowsBetween(start, end)).alias("_overall"),
        )
    )
    windowed_df = keyed_df.withColumn("_within", window_fn(block_window))
    return windowed_df.join(block_aggregates, "_place", "left").drop("_place")


def with_running_total(
    df: DataFrame,
    ordering: Ordering,
    value: ColumnOrName,
    name: str,
    total_name: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row. Nulls count as zero.

    If ``total_name`` is set, also add the group total. This requires splitting every group.
    """
    if total_name and ordering.split_only is not None:
        raise ValueError("group totals need an ordering without split_only")
    new_cols = {name: F.expr("coalesce(_within, 0) + coalesce(_earlier, 0)")}
    if total_name:
        new_cols[total_name] = F.col("_overall")
    return (
        _prefix_scan(df, ordering, value, F.sum, F.sum(value).over)
        .withColumns(new_cols)
        .drop(*_SCAN_COLUMNS)
    )


def with_row_number(df: DataFrame, ordering: Ordering, name: str) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_total(df, ordering, F.lit(1), name)


def with_max_before(
    df: DataFrame, ordering: Ordering, value: ColumnOrName, name: str
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows, or null for the first row."""

    def max_preceding(window: WindowSpec) -> Column:
        return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    scanned = _prefix_scan(df, ordering, value, F.max, max_preceding)
    return scanned.withColumn(name, F.greatest("_within", "_earlier")).drop(
        *_SCAN_COLUMNS
    )


def with_previous(df: DataFrame, ordering: Ordering, name: str) -> DataFrame:
    """Add the previous row's order columns as a struct, or null for the first row."""
    sort_key = F.struct(*ordering.order)
    # For a block's first row, the previous sort key is the maximum over all preceding blocks.
    scanned = _prefix_scan(df, ordering, sort_key, F.max, F.lag(sort_key).over)
    return scanned.withColumn(name, F.coalesce("_within", "_earlier")).drop(
        *_SCAN_COLUMNS
    )
