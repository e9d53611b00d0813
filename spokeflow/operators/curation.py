"""Convert raw string rows into typed trip records."""

from pyspark.sql import DataFrame

from spokeflow.functions.names import quoted
from spokeflow.operators.fields import drop_null_fields
from spokeflow.operators.inference import find_choices, split_choices
from spokeflow.operators.mapping import Mappings, apply_mapping, match_sources
from spokeflow.schemas import TRIP_MAPPING, FieldMapping

CONFLICT_POLICIES = ("null", "struct")


def check_conflict_policy(on_conflict: str) -> None:
    if on_conflict not in CONFLICT_POLICIES:
        raise ValueError(
            f"on_conflict must be one of {CONFLICT_POLICIES}, not {on_conflict!r}"
        )


def _apply_mapping_with_conflicts(
    raw_df: DataFrame, fields: list[FieldMapping]
) -> DataFrame:
    # Never split string targets, or one station named "418" would turn every name into a struct.
    numeric = [field for field in fields if field.target_type in ("bigint", "double")]
    mixed = find_choices(raw_df, sorted({field.source for field in numeric}))
    choices = {
        field.target: mixed[field.source] for field in numeric if field.source in mixed
    }
    adjusted_fields = [
        field._replace(target_type="string") if field.target in choices else field
        for field in fields
    ]
    return split_choices(apply_mapping(raw_df, adjusted_fields), choices)


def curate_trips(
    raw_df: DataFrame, mappings: Mappings = TRIP_MAPPING, on_conflict: str = "null"
) -> DataFrame:
    """Rename and cast raw columns, then drop all-null fields. Every row is kept.

    Source names are matched ignoring case, spaces and underscores. With ``on_conflict="null"``,
    text in a numeric column becomes null. With ``"struct"``, the column becomes a struct that keeps
    both numbers and text; its type then varies by batch, which ``read_curated`` handles.
    """
    check_conflict_policy(on_conflict)
    fields = match_sources(mappings, raw_df.columns)
    if on_conflict == "struct":
        typed_df = _apply_mapping_with_conflicts(raw_df, fields)
    else:
        typed_df = apply_mapping(raw_df, fields)
    pruned_df = drop_null_fields(typed_df)
    # Parquet requires at least one column.
    return (
        pruned_df if pruned_df.columns else typed_df.select(quoted(typed_df.columns[0]))
    )
