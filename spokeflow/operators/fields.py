"""Count values in the leaf fields of a nested schema and drop all-null fields."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.functions.names import quoted, sql_text

FieldPath = tuple[str, ...]

_PROBE_ROWS = 1_000
_VALUE_COLUMNS = {
    "long_value": "bigint",
    "double_value": "double",
    "string_value": "string",
}
# Matches the rows of distinct_field_values that represent a non-null value.
HAS_VALUE = f"({' OR '.join(f'{name} IS NOT NULL' for name in _VALUE_COLUMNS)})"


def leaf_fields(schema: StructType, prefix: FieldPath = ()) -> dict[FieldPath, str]:
    """Map the path of every non-struct field, including nested ones, to its data type."""
    leaves = {}
    for field in schema:
        path = (*prefix, field.name)
        if isinstance(field.dataType, StructType):
            leaves |= leaf_fields(field.dataType, path)
        else:
            leaves[path] = field.dataType.simpleString()
    return leaves


def _find_null_leaves(df: DataFrame) -> set[FieldPath]:
    """Return the paths of leaf fields that are null in every row.

    A single non-null value rules a field out, and one nearly always appears in the first rows.
    Only fields that are entirely null in that sample are counted over the whole table.
    """
    leaves = leaf_fields(df.schema)
    non_null_flags = df.selectExpr(*(f"{quoted(*path)} IS NOT NULL" for path in leaves))
    sample = non_null_flags.take(_PROBE_ROWS)
    if not sample:
        return {path for path, dtype in leaves.items() if dtype == "void"}
    candidates = [
        path for i, path in enumerate(leaves) if not any(row[i] for row in sample)
    ]
    if not candidates or len(sample) < _PROBE_ROWS:
        return set(candidates)
    counts = df.selectExpr(*(f"count({quoted(*path)})" for path in candidates)).first()
    return {path for path, count in zip(candidates, counts, strict=True) if count == 0}


def _non_null_field_exprs(
    schema: StructType, prefix: FieldPath, null_paths: set[FieldPath]
) -> Iterator[tuple[str, str]]:
    """Yield the name and SQL expression of each field left after pruning ``null_paths``."""
    for field in schema:
        path = (*prefix, field.name)
        leaves = set(leaf_fields(StructType([field]), prefix))
        if leaves <= null_paths:
            continue
        if leaves.isdisjoint(null_paths):
            yield field.name, quoted(*path)
            continue
        children = _non_null_field_exprs(field.dataType, path, null_paths)
        struct_args = ", ".join(f"{sql_text(name)}, {expr}" for name, expr in children)
        yield field.name, f"if({quoted(*path)} IS NULL, NULL, named_struct({struct_args}))"


def drop_null_fields(df: DataFrame) -> DataFrame:
    """Drop all-null columns and struct fields, along with any structs left empty.

    Rows are never dropped. Empty strings and NaN count as values, and array and map contents are
    not inspected. An empty DataFrame has no values to check, so only NullType fields are dropped.
    """
    field_exprs = _non_null_field_exprs(df.schema, (), _find_null_leaves(df))
    return df.selectExpr(*(f"{expr} AS {quoted(name)}" for name, expr in field_exprs))


def count_field_values(df: DataFrame) -> DataFrame:
    """Return the dotted ``field_path``, non-null ``value_count`` and ``row_count`` per leaf."""
    entries = ", ".join(
        f"named_struct('field_path', {sql_text('.'.join(path))}, "
        f"'value_count', count({quoted(*path)}), 'row_count', count(1))"
        for path in leaf_fields(df.schema)
    )
    return df.selectExpr(f"array({entries}) AS fields").selectExpr("inline(fields)")


def _value_columns_sql(path: FieldPath, dtype: str) -> str:
    """Build SQL that fills the value column for ``dtype`` (default string) and nulls the others."""
    value_type = dtype if dtype in _VALUE_COLUMNS.values() else "string"
    return ", ".join(
        f"CAST({quoted(*path) if t == value_type else 'NULL'} AS {t})"
        for t in _VALUE_COLUMNS.values()
    )


def distinct_field_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct value of each leaf field, including null, with its ``cell_count``.

    The value is stored in ``long_value``, ``double_value`` or ``string_value``, depending on
    ``field_type``. All fields share one scan and one shuffle, which is partitioned by value.
    """
    leaves = {
        path: dtype
        for path, dtype in leaf_fields(df.schema).items()
        if path[0] not in by
    }
    entries = ", ".join(
        f"{index}, {_value_columns_sql(path, dtype)}"
        for index, (path, dtype) in enumerate(leaves.items())
    )
    cells = df.selectExpr(
        *by, f"stack({len(leaves)}, {entries}) AS (place, {', '.join(_VALUE_COLUMNS)})"
    )
    counts = cells.groupBy(*cells.columns).agg(F.count("*").alias("cell_count"))
    meta = {
        "field_path": [".".join(path) for path in leaves],
        "field_type": list(leaves.values()),
    }
    meta_cols = (
        F.lit(values)[F.col("place")].alias(name) for name, values in meta.items()
    )
    return counts.select(*by, *meta_cols, *_VALUE_COLUMNS, "cell_count")
