"""Infer the types of string columns and split mixed-type columns into structs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.cells import CELL_CLASSES, cell_class_sql, is_number_sql
from spokeflow.functions.names import quoted, sql_text

_INFERRED_TYPE = """
    CASE WHEN n_long + n_double + n_string = 0 THEN 'null'
         WHEN n_double + n_string = 0 THEN 'bigint'
         WHEN n_string = 0 THEN 'double'
         WHEN n_long + n_double = 0 THEN 'string'
         ELSE 'choice' END"""


def infer_schema(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the inferred type and per-type value counts for each column and ``by`` group.

    ``inferred_type`` is ``null`` for no values, ``bigint`` for integers only, ``double`` for
    numbers only, ``string`` for text only and ``choice`` for a mix. A single value can change the
    result, so every row is read, in one scan for all columns.
    """
    columns = (
        [name for name in df.columns if name not in by] if columns is None else columns
    )
    group_cols = [quoted(name) for name in by]
    casts_sql = ", ".join(f"string({quoted(name)})" for name in columns)
    # Classifying after the explode keeps the generated code small regardless of table width.
    cells = df.selectExpr(
        *group_cols, f"posexplode(array({casts_sql})) AS (place, cell)"
    ).selectExpr(*group_cols, "place", f"{cell_class_sql('cell')} AS cell_class")
    if not by:
        # Emit a row for every column even when the input is empty.
        positions = df.sparkSession.range(0, len(columns), 1, 1)
        cells = cells.union(positions.selectExpr("int(id)", "int(NULL)"))
    counts = cells.groupBy(*group_cols, "place").agg(
        *(
            F.expr(f"count_if(cell_class = {code}) AS n_{cell_class}")
            for code, cell_class in enumerate(CELL_CLASSES)
        )
    )
    return counts.selectExpr(
        *group_cols,
        f"array({', '.join(map(sql_text, columns))})[place] AS column_name",
        "place + 1 AS column_position",
        f"{_INFERRED_TYPE} AS inferred_type",
        *(f"n_{cell_class}" for cell_class in CELL_CLASSES),
    )


def find_choices(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, str]:
    """Map each column that mixes numbers and text to its numeric type, ``long`` or ``double``."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    candidates = (
        string_cols
        if columns is None
        else [name for name in columns if name in string_cols]
    )
    if not candidates:
        return {}
    mixed = infer_schema(df, candidates).filter("inferred_type = 'choice'").collect()
    mixed.sort(key=lambda column: column.column_position)
    return {
        column.column_name: "double" if column.n_double else "long" for column in mixed
    }


def split_choices(df: DataFrame, choices: Mapping[str, str]) -> DataFrame:
    """Convert each column from :func:`find_choices` to a struct with exactly one field set."""

    def to_struct_sql(col: str, dtype: str) -> str:
        return f"""
            CASE WHEN {is_number_sql(col)}
                 THEN named_struct('{dtype}', try_cast({col} AS {dtype}), 'string', string(NULL))
                 WHEN {col} IS NOT NULL
                 THEN named_struct('{dtype}', CAST(NULL AS {dtype}), 'string', {col})
            END"""

    return df.withColumns(
        {
            name: F.expr(to_struct_sql(quoted(name), dtype))
            for name, dtype in choices.items()
        }
    )


def resolve_choice(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Convert mixed-type columns to ``struct<long|double, string>``, keeping numbers and text.

    Nulls stay null. Other columns and the row count are unchanged.
    """
    return split_choices(df, find_choices(df, columns))
