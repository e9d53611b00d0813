"""Fill date gaps in daily tables so that days without events are included."""

from pyspark.sql import DataFrame


def with_missing_days(df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each missing date between the minimum and maximum dates.

    ``df`` is read twice, so pass a stored or materialized table with one row per date.
    """
    bounds = df.selectExpr(f"min({date_col}) AS first", f"max({date_col}) AS last")
    offsets = bounds.selectExpr(
        "first", "explode(sequence(0, datediff(last, first))) AS offset"
    )
    return offsets.selectExpr(f"date_add(first, offset) AS {date_col}").join(
        df, date_col, "left"
    )
