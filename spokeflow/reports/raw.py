"""Reports that profile the raw text table and show how curation would affect it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.cells import cast_cell_sql
from spokeflow.functions.names import quoted, sql_text
from spokeflow.operators.fields import HAS_VALUE, distinct_field_values
from spokeflow.operators.inference import infer_schema
from spokeflow.operators.mapping import Mappings, match_sources
from spokeflow.schemas import TRIP_MAPPING

# Metadata columns of the raw table that record a row's origin and are not delivered data.
PROVENANCE_COLUMNS = ("source_file", "landed_at")
_CHOICE_TYPES = ("long", "double", "string")


def delivered_columns(raw: DataFrame) -> list[str]:
    return [name for name in raw.columns if name not in PROVENANCE_COLUMNS]


def find_cast_failures(raw: DataFrame, mappings: Mappings = TRIP_MAPPING) -> DataFrame:
    """Return raw values that the mapping casts to null, with counts and earliest landing time."""
    cast_fields = [
        field
        for field in match_sources(mappings, raw.columns)
        if field.target_type != "string" and field.source in raw.columns
    ]
    stack_args = ", ".join(
        f"{sql_text(field.source)}, {quoted(field.source)}, "
        f"{cast_cell_sql(quoted(field.source), field.target_type)} IS NULL"
        for field in cast_fields
    )
    failures = raw.selectExpr(
        *PROVENANCE_COLUMNS,
        f"stack({len(cast_fields)}, {stack_args}) AS (column_name, raw_value, becomes_null)",
    ).filter("becomes_null AND raw_value IS NOT NULL")
    return failures.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("cell_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.min("landed_at").alias("first_landed_at"),
    )


def schema_drift(raw: DataFrame, mappings: Mappings = TRIP_MAPPING) -> DataFrame:
    """Compare each column's inferred type with its expected type, per delivered file.

    ``drift`` is ``unmapped``, ``empty``, ``none`` if the types are compatible, or ``mismatch``.
    """
    expected_types_sql = ", ".join(
        f"{sql_text(source)}, {sql_text(data_type)}"
        for source, data_type in {
            field.source: field.target_type
            for field in match_sources(mappings, raw.columns)
        }.items()
    )
    column_types = infer_schema(
        raw, delivered_columns(raw), by=["source_file"]
    ).withColumn(
        "expected_type",
        F.expr(f"try_element_at(map({expected_types_sql}), column_name)"),
    )
    drift_sql = """
        CASE WHEN expected_type IS NULL THEN 'unmapped'
             WHEN inferred_type = 'null' THEN 'empty'
             WHEN expected_type IN (inferred_type, 'string') THEN 'none'
             WHEN expected_type = 'double' AND inferred_type = 'bigint' THEN 'none'
             ELSE 'mismatch' END"""
    return column_types.selectExpr(
        "source_file",
        "column_name",
        "inferred_type",
        "expected_type",
        f"{drift_sql} AS drift",
        "n_long + n_double + n_string AS value_count",
    )


def count_resolved_values(resolved: DataFrame) -> DataFrame:
    """Return value counts for every struct column produced by ``resolve_choice``."""

    def build_stack_row(name: str, field_names: Sequence[str]) -> str:
        casts = (
            f"CAST({quoted(name, data_type) if data_type in field_names else 'NULL'} AS {data_type})"
            for data_type in _CHOICE_TYPES
        )
        return ", ".join([sql_text(name), *casts])

    stack_rows = [
        build_stack_row(field.name, field.dataType.names)
        for field in resolved.schema
        if field.dataType.typeName() == "struct"
    ]
    if not stack_rows:
        resolved, stack_rows = resolved.filter("false"), [build_stack_row("", [])]
    columns = ["column_name", *(f"{data_type}_value" for data_type in _CHOICE_TYPES)]
    unpivoted = resolved.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
    ).toDF(*columns)
    return unpivoted.groupBy(*columns).agg(F.count("*").alias("cell_count"))


def describe_fields(df: DataFrame) -> DataFrame:
    """Return the type, non-null count and distinct count of each leaf field that has values."""
    return (
        distinct_field_values(df)
        .filter(HAS_VALUE)
        .groupBy("field_path", "field_type")
        .agg(
            F.sum("cell_count").alias("value_count"),
            F.count("*").alias("distinct_count"),
        )
    )
