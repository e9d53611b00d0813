"""Type inference and numeric casting for raw string cells.

These functions return Spark SQL strings, because the same rules are used in both DataFrame
projections and catalog view definitions. ``cell`` is any SQL expression of type string.
"""

from spokeflow.functions.names import sql_text

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# Up to 18 digits always fit in a bigint.
_LONG = r"[+-]?\d{1,18}+"

# Accepted input patterns for each numeric type. Spark's own cast is more permissive: it also
# accepts "1d", "0x1p3", "Infinity" and numbers padded with tabs.
_CAST_PATTERNS = {"bigint": r"[+-]?\d++", "double": rf"{_DECIMAL}|(?i:nan)"}

# Inferred cell types. Each type's code is its index in this tuple.
CELL_CLASSES = ("long", "double", "string", "null")


def _full_match_sql(cell: str, pattern: str) -> str:
    anchored_pattern = rf"^ *+(?:{pattern}) *+\z"
    return f"{cell} RLIKE {sql_text(anchored_pattern)}"


def is_number_sql(cell: str) -> str:
    """Check whether the cell's inferred type is ``long`` or ``double``."""
    return _full_match_sql(cell, _DECIMAL)


def cell_class_sql(cell: str) -> str:
    """Infer the cell's type, as an index into ``CELL_CLASSES``."""
    long_code, double_code, string_code, null_code = range(len(CELL_CLASSES))
    # Fast path: letters sort after ":" and times contain it, so most strings skip the regex.
    return f"""
        CASE WHEN {cell} IS NULL THEN {null_code}
             WHEN {cell} > ':' OR contains({cell}, ':') THEN {string_code}
             WHEN NOT contains({cell}, '.') AND {_full_match_sql(cell, _LONG)} THEN {long_code}
             WHEN {is_number_sql(cell)} THEN {double_code}
             ELSE {string_code} END"""


def cast_cell_sql(cell: str, target_type: str) -> str:
    """Cast the cell to ``target_type``. Numbers may be space-padded; invalid values become null."""
    if target_type == "string":
        return cell
    cast_expr = f"try_cast({cell} AS {target_type})"
    if target_type not in _CAST_PATTERNS:
        return cast_expr
    return f"CASE WHEN {_full_match_sql(cell, _CAST_PATTERNS[target_type])} THEN {cast_expr} END"
