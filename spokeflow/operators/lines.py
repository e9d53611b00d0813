"""Process deliveries stored as a table of lines (``LINE_SCHEMA``).

A file's first line is its header. As when reading the files directly, a line's trailing carriage
return and a file's leading byte order mark are excluded from cell values.
"""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.csv_lines import (
    cell_text,
    clean_first_line_sql,
    is_header_sql,
    is_record_sql,
    split_cells,
    strip_carriage_return_sql,
)
from spokeflow.functions.names import with_pushdown_barrier
from spokeflow.operators.mapping import (
    Mappings,
    apply_mapping,
    parse_mappings,
    normalize_column_name,
)
from spokeflow.operators.ordered import assign_range_blocks, with_row_number
from spokeflow.operators.skew import find_hot_keys, lookup_join
from spokeflow.schemas import DELIVERY_HEADER, TRIP_MAPPING, FieldMapping
from spokeflow.sources.scratch import materialize

RECORD = strip_carriage_return_sql("line_text")

_HEADER = clean_first_line_sql("header_text")
_DIGEST_LIMBS = 4
_HEX_DIGITS_PER_LIMB = 15


def file_headers(lines: DataFrame) -> DataFrame:
    """Return ``header_no`` and ``header_text`` for each ``file_path``.

    Every header is at or before the maximum first line number across files, which is normally 1.
    Filtering on that first keeps the text of later lines out of the aggregation.
    """
    first_line_nos = lines.groupBy("file_path").agg(F.min("line_no").alias("first_no"))
    candidates = lines.filter(
        F.col("line_no") <= first_line_nos.agg(F.max("first_no")).scalar()
    )
    return candidates.groupBy("file_path").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header_text"),
    )


def validate_lines(
    lines: DataFrame, header: Sequence[str] = DELIVERY_HEADER
) -> DataFrame:
    """Return each line after the header with its first rejection ``reason``, or null if valid."""
    header_checks = file_headers(lines).selectExpr(
        "file_path", "header_no", f"{is_header_sql(_HEADER, header)} AS accepted"
    )
    joined = lookup_join(lines, materialize(header_checks, "headers"), ["file_path"])
    reason_sql = f"""
        CASE WHEN NOT accepted THEN 'bad_header'
             WHEN trim({RECORD}) = '' THEN 'blank'
             WHEN {is_header_sql(RECORD, header)} THEN 'header_repeat'
             WHEN NOT {is_record_sql(RECORD, len(header))} THEN 'malformed' END"""
    return joined.filter("line_no > header_no").selectExpr(
        "file_path", "line_no", f"{reason_sql} AS reason", "line_text"
    )


def _resolve_file_layouts(lines: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return each file's ``header_cells`` and the index of each source column (-1 if missing).

    Files with none of the source columns are omitted.
    """
    normalized_header = F.transform(
        "header_cells",
        lambda name: F.translate(
            name, string.ascii_uppercase + " _", string.ascii_lowercase
        ),
    )
    source_indices = F.transform(
        F.lit([normalize_column_name(source) for source in sources]),
        lambda source: F.array_position(normalized_header, source).cast("int") - 1,
    )
    header_cells = split_cells(F.expr(_HEADER)).alias("header_cells")
    headers = file_headers(lines).select("file_path", "header_no", header_cells)
    return headers.withColumn("places", source_indices).filter("array_max(places) >= 0")


def harmonize_layouts(lines: DataFrame, mappings: Mappings = TRIP_MAPPING) -> DataFrame:
    """Parse each file using its own header, returning ``file_path`` and the typed target columns.

    Header names are matched ignoring ASCII case, spaces and underscores; the leftmost match is
    used. Unknown columns are dropped and missing ones are null. Malformed lines, repeated headers
    and lines whose column count differs from the header are skipped.
    """
    fields = parse_mappings(mappings)
    sources = list(dict.fromkeys(field.source for field in fields))
    joined = lookup_join(
        lines,
        materialize(_resolve_file_layouts(lines, sources), "layouts"),
        ["file_path"],
    )
    data_lines = joined.filter("line_no > header_no")
    parsed_df = data_lines.select(
        "*", with_pushdown_barrier(cells=split_cells(F.expr(RECORD)))
    )
    valid_df = parsed_df.filter(
        "size(cells) = size(header_cells) AND cells != header_cells"
    )
    source_cols = (
        cell_text(F.expr(f"get(cells, places[{index}])")).alias(source)
        for index, source in enumerate(sources)
    )
    path_mapping = FieldMapping("file_path", "string", "file_path", "string")
    return apply_mapping(
        valid_df.select("file_path", *source_cols), [path_mapping, *fields]
    )


def content_digests(lines: DataFrame) -> DataFrame:
    """Compute a 240-bit ``digest`` of each file's lines, ignoring gaps in line numbering.

    The digest sums the SHA-256 of each line and its position, so it is order-sensitive without
    requiring a single task to process a whole file.
    """
    is_hot = find_hot_keys(lines, ["file_path"])
    lines, ordering = assign_range_blocks(lines, ["file_path"], ["line_no"], is_hot)
    hashed = with_row_number(lines, ordering, "position").selectExpr(
        "file_path", "sha2(concat(position, ':', line_text), 256) AS sha"
    )
    limbs = (
        F.substring("sha", 1 + limb * _HEX_DIGITS_PER_LIMB, _HEX_DIGITS_PER_LIMB)
        for limb in range(_DIGEST_LIMBS)
    )
    sums = (
        F.sum(F.conv(limb, 16, 10).cast("decimal(28, 0)")).cast("string")
        for limb in limbs
    )
    return hashed.groupBy("file_path").agg(F.concat_ws("-", *sums).alias("digest"))
