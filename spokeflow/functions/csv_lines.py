"""Strict RFC 4180 validation of individual CSV lines.

Spark's CSV reader is permissive: it accepts lines truncated inside quotes, and maps columns by
position regardless of the file's header. Lines are therefore validated here before ``from_csv``
parses them. Functions ending in ``_sql`` take and return SQL strings, so that views can use them.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.names import ColumnOrName, as_column, quoted, sql_text

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = '[^",]*+'
_CELL = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'
_CELL_CONTENT = f'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?+,'


def strip_carriage_return_sql(line: str) -> str:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def clean_first_line_sql(line: str) -> str:
    """Strip the byte order mark and trailing carriage return from a file's first line."""
    return strip_carriage_return_sql(
        rf"if(startswith({line}, '\uFEFF'), substr({line}, 2), {line})"
    )


def is_record_sql(line: str, num_columns: int) -> str:
    """Check whether the line is well-formed and has exactly ``num_columns`` cells."""
    pattern = rf"^{_CELL}(?:,{_CELL}){{{num_columns - 1}}}+\z"
    comma_count = f"octet_length({line}) - octet_length(replace({line}, ','))"
    matches_pattern = f"{line} RLIKE {sql_text(pattern)}"
    return f"""if(contains({line}, '"'), {matches_pattern}, {comma_count} = {num_columns - 1})"""


def is_header_sql(line: str, names: Sequence[str]) -> str:
    """Check whether the line's cells are exactly these column names, each optionally quoted."""
    if any(not name or "," in name or '"' in name for name in names):
        raise ValueError(
            f"header names must be non-empty and free of commas and quotes: {names}"
        )
    pattern = (
        "^" + ",".join(f'(?:{name}|"{name}")' for name in map(re.escape, names)) + r"\z"
    )
    has_header_prefix = " OR ".join(
        f"startswith({line}, {sql_text(prefix)})"
        for prefix in (names[0], f'"{names[0]}')
    )
    return f"if({has_header_prefix}, {line} RLIKE {sql_text(pattern)}, false)"


def is_data_row_sql(line: str, names: Sequence[str]) -> str:
    """Check whether the line is a complete record for these columns and is not the header."""
    return f"({is_record_sql(line, len(names))} AND NOT {is_header_sql(line, names)})"


def parse_row_sql(line: str, names: Sequence[str]) -> str:
    """Parse a validated line into a struct of strings. Empty cells, quoted or not, become null."""
    schema = ", ".join(f"{quoted(name)} string" for name in names)
    return f"""from_csv({line}, {sql_text(schema)}, map('escape', '"'))"""


def split_cells(line: ColumnOrName) -> Column:
    """Split a line into any number of cells for :func:`cell_text`; null if quoting is malformed."""
    line = as_column(line)
    extracted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_CONTENT), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"^{_CELL}(?:,{_CELL})*+\z"), extracted_cells
    )


def cell_text(cell: Column) -> Column:
    """Unescape doubled quotes in a cell from :func:`split_cells`. Empty cells become null."""
    return F.nullif(F.replace(cell, F.lit('""'), F.lit('"')), F.lit(""))
