"""Select, rename and cast columns using a list of field mappings."""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from spokeflow.functions.cells import cast_cell_sql
from spokeflow.functions.names import quoted
from spokeflow.schemas import FieldMapping

Mappings = Iterable[Sequence[str]]

_TYPE_ALIASES = {"long": "bigint"}


def parse_mappings(mappings: Mappings) -> list[FieldMapping]:
    """Parse ``(source, source type, target, target type)`` entries, rejecting duplicate targets."""
    fields = [FieldMapping(*entry) for entry in mappings]
    if not fields:
        raise ValueError("a mapping needs at least one entry")
    target_counts = Counter(field.target.lower() for field in fields)
    duplicates = sorted(target for target, count in target_counts.items() if count > 1)
    if duplicates:
        raise ValueError(
            f"the mapping names these targets more than once: {duplicates}"
        )
    target_types = (field.target_type.strip().lower() for field in fields)
    return [
        field._replace(target_type=_TYPE_ALIASES.get(dtype, dtype))
        for field, dtype in zip(fields, target_types, strict=True)
    ]


def normalize_column_name(name: str) -> str:
    """Lowercase a name and remove spaces and underscores, since these vary between suppliers."""
    return name.replace(" ", "").replace("_", "").lower()


def match_sources(mappings: Mappings, columns: Sequence[str]) -> list[FieldMapping]:
    """Resolve each missing source to the leftmost column with the same normalized name, if any."""
    lookup = {normalize_column_name(column): column for column in reversed(columns)}
    return [
        (
            field
            if field.source in columns
            else field._replace(
                source=lookup.get(normalize_column_name(field.source), field.source)
            )
        )
        for field in parse_mappings(mappings)
    ]


def apply_mapping(df: DataFrame, mappings: Mappings) -> DataFrame:
    """Select one column per mapping entry, in order, dropping unmapped columns but no rows.

    Missing source columns and values that cannot be cast to the target type become null. The
    declared source type is informational only: the column's actual type determines the cast.
    """
    dtypes = dict(df.dtypes)

    def cast_sql(field: FieldMapping) -> str:
        if field.source not in dtypes:
            return f"CAST(NULL AS {field.target_type})"
        if dtypes[field.source] == "string":
            return cast_cell_sql(quoted(field.source), field.target_type)
        return f"try_cast({quoted(field.source)} AS {field.target_type})"

    fields = parse_mappings(mappings)
    return df.selectExpr(
        *(f"{cast_sql(field)} AS {quoted(field.target)}" for field in fields)
    )
