"""Delivery reports: file reconciliation, duplicates, corrections and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.csv_lines import (
    clean_first_line_sql,
    is_header_sql,
    is_data_row_sql,
)
from spokeflow.functions.names import sql_text
from spokeflow.functions.times import (
    seconds_between,
    truncate_to_second,
    parse_iso_timestamp_prefix,
)
from spokeflow.operators.lines import RECORD, content_digests
from spokeflow.operators.skew import lookup_join
from spokeflow.operators.versions import (
    FINGERPRINT,
    HAS_TRIP_KEY,
    VERSION_ORDER,
    with_fingerprint,
)
from spokeflow.reports.raw import delivered_columns
from spokeflow.schemas import DELIVERY_HEADER, DELIVERY_PREFIX, TRIP_COLUMNS, TRIP_KEY
from spokeflow.sources.scratch import materialize


def reconcile_files(
    lines: DataFrame, header: Sequence[str] = DELIVERY_HEADER, run_hour: int = 3
) -> DataFrame:
    """Return each landed file's status, daily run date, and counts of loaded and dropped lines.

    Rows are counted assuming a valid header, then the count is reset to zero for files whose
    first line is not the header. This needs only one scan and no join.
    """
    is_data_row = is_data_row_sql(RECORD, header)
    is_header = is_header_sql(clean_first_line_sql("line_text"), header)
    file_stats = lines.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        F.expr(f"count_if({is_data_row}) AS row_count"),
        F.min("line_no").alias("first_no"),
        F.expr(f"min(line_no) FILTER (WHERE {is_header}) AS header_no"),
        # A header prefixed with a byte order mark is a data row unless it is the first line.
        F.expr(
            f"min(line_no) FILTER (WHERE {is_header} AND {is_data_row}) AS marked_no"
        ),
        F.max("landed_at").alias("landed_at"),
    )
    validated_files = file_stats.selectExpr(
        "*",
        f"startswith(file_path, {sql_text(DELIVERY_PREFIX)}) AS is_delivery",
        "is_delivery AND first_no <=> header_no AS accepted",
        "if(accepted, row_count - int(first_no <=> marked_no), 0) AS loaded_rows",
    )
    next_run_date = f"date_add(date(landed_at - INTERVAL {run_hour:d} HOURS), 1)"
    return validated_files.selectExpr(
        "file_path",
        "if(accepted, 'accepted', if(is_delivery, 'refused', 'ignored')) AS file_status",
        f"if(is_delivery, {next_run_date}, NULL) AS run_date",
        "line_count",
        "loaded_rows",
        "if(is_delivery, line_count - 1 - loaded_rows, 0) AS lost_lines",
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file to the earliest landed file with the same lines in the same order.

    A cheap, order-independent checksum rules out most files without shuffling their lines. An
    order-sensitive cryptographic digest is computed only for files with matching checksums.
    """
    checksum_key = ["line_count", "checksum"]
    file_stats = lines.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        F.expr("bit_xor(xxhash64(line_text)) AS checksum"),
        F.max("landed_at").alias("landed_at"),
    )
    file_stats = materialize(file_stats, "files")
    duplicate_checksums = file_stats.groupBy(*checksum_key).count().filter("count > 1")
    candidates = file_stats.join(duplicate_checksums, checksum_key, "left_semi").select(
        "file_path"
    )
    digests = content_digests(
        lookup_join(lines, candidates, ["file_path"], "left_semi")
    )
    hashed_files = materialize(digests.join(file_stats, "file_path"), "digests")
    originals = hashed_files.groupBy("digest").agg(
        F.expr("min(struct(landed_at, file_path)).file_path AS earliest")
    )
    original_paths = hashed_files.join(originals, "digest").select(
        "file_path", "earliest"
    )
    return file_stats.join(original_paths, "file_path", "left").selectExpr(
        "file_path",
        "line_count",
        "coalesce(earliest, file_path) AS original_path",
        "original_path != file_path AS is_copy",
    )


def count_redelivered_rows(raw: DataFrame) -> DataFrame:
    """Count each raw file's new rows, in-file duplicates and rows already in an earlier file.

    This detects partially overlapping files, which :func:`find_duplicate_files` treats as distinct.
    """
    row_counts = (
        with_fingerprint(raw, delivered_columns(raw))
        .groupBy(*FINGERPRINT, "source_file")
        .agg(F.count("*").alias("copies"), F.min("landed_at").alias("landed_at"))
    )
    row_counts = materialize(row_counts, "fingerprints")
    first_occurrences = row_counts.groupBy(*FINGERPRINT).agg(
        F.expr("min(struct(landed_at, source_file)).source_file AS source_file")
    )
    # ``copies`` is null only for ``first_occurrences``, so one aggregation counts both inputs
    # without a join.
    return (
        row_counts.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr("count_if(copies IS NULL) AS new_rows"),
            F.expr("sum(copies - 1) AS own_repeats"),
            F.expr("count(copies) - count_if(copies IS NULL) AS earlier_rows"),
        )
    )


def corrections_by_column(arrivals: DataFrame) -> DataFrame:
    """Count, per column, the trips whose first value was later changed, filled in or set to null.

    A corrected value is dated by its first receipt, so redelivering a version has no effect.
    ``max_delay_seconds`` is the longest delay between a trip's first version and a correction.
    """
    value_columns = [name for name in TRIP_COLUMNS if name not in TRIP_KEY]
    versions = arrivals.filter(HAS_TRIP_KEY).groupBy(*TRIP_COLUMNS)
    versions = materialize(
        versions.agg(F.min(F.struct(*VERSION_ORDER)).alias("seen")), "versions"
    )
    first_versions = versions.groupBy(*TRIP_KEY).agg(
        F.min(F.struct("seen", *value_columns)).alias("old"),
        F.count("*").alias("versions"),
    )
    corrected_trips = materialize(first_versions.filter("versions > 1"), "originals")
    stack_args = ", ".join(
        f"'{name}', old.{name} <=> {name}, isnull(old.{name}), string({name})"
        for name in value_columns
    )
    comparisons = lookup_join(
        versions, corrected_trips, TRIP_KEY, uses="versions"
    ).select(
        *TRIP_KEY,
        seconds_between("old.seen.received_at", "seen.received_at").alias("delay"),
        F.expr(
            f"stack({len(value_columns)}, {stack_args}) AS (column_name, same, filled, value)"
        ),
    )
    group_keys = (*TRIP_KEY, "column_name", "filled")
    return (
        comparisons.filter("NOT same")
        .groupBy(*group_keys, "value")
        .agg(F.min("delay").alias("delay"))
        .groupBy(*group_keys)
        .agg(
            F.max("delay").alias("delay"), F.bool_or(F.isnull("value")).alias("blanked")
        )
        .groupBy("column_name")
        .agg(
            F.count("*").alias("corrected_trips"),
            F.count_if("filled").alias("filled_in"),
            F.count_if("blanked").alias("blanked_out"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def delivery_lateness(arrivals: DataFrame) -> DataFrame:
    """Count arrivals per received date, bucketed by their delay after the trip's stop time."""
    delays = arrivals.select(
        F.col("received_at").cast("date").alias("received_date"),
        seconds_between(
            parse_iso_timestamp_prefix("stoptime"), truncate_to_second("received_at")
        ).alias("delay"),
    )
    return delays.groupBy("received_date").agg(
        F.count("*").alias("arrival_count"),
        F.expr("count_if(delay IS NULL) AS unreadable_count"),
        F.expr("count_if(delay < 0) AS early_count"),
        F.expr("count_if(delay BETWEEN 0 AND 3600) AS within_hour_count"),
        F.expr("count_if(delay BETWEEN 3601 AND 86400) AS within_day_count"),
        F.expr("count_if(delay > 86400) AS later_count"),
        F.max("delay").alias("max_delay_seconds"),
    )
