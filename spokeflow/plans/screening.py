"""Validation jobs that split rows into passed and quarantined outputs without dropping any."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.csv_lines import parse_row_sql
from spokeflow.functions.names import quoted
from spokeflow.operators.lines import RECORD, validate_lines
from spokeflow.operators.validation import RULES, with_rule_violations
from spokeflow.schemas import DELIVERY_HEADER
from spokeflow.sources.parquet import scan_parquet, write_by_outcome

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The passed and quarantined rows, read back from storage, and the row count per reason."""

    passed: DataFrame
    quarantined: DataFrame
    reason_counts: dict[str, int]


def _write_with_quarantine(
    df: DataFrame, reason_col: str, path: str
) -> ValidationResult:
    """Write rows to ``outcome=passed`` if ``reason_col`` is null, else ``outcome=quarantined``."""
    outcome = F.expr(f"if({reason_col} IS NULL, 'passed', 'quarantined')")
    folders = write_by_outcome(
        df.withColumn("outcome", outcome), path, ["passed", "quarantined"]
    )
    passed, quarantined = (
        scan_parquet(df.sparkSession, folder, df.schema) for folder in folders.values()
    )
    reasons = quarantined.select(F.explode(F.split(reason_col, ",")).alias("reason"))
    counts = dict(sorted(reasons.groupBy("reason").count().collect()))
    if counts:
        log.warning("Rows quarantined in %s, by reason: %s", path, counts)
    return ValidationResult(passed.drop(reason_col), quarantined, counts)


def validate_trips(trips: DataFrame, path: str) -> ValidationResult:
    """Write valid trips to one folder and invalid trips, with all their ``reasons``, to another."""
    result = _write_with_quarantine(with_rule_violations(trips), "reasons", path)
    return result._replace(reason_counts=dict.fromkeys(RULES, 0) | result.reason_counts)


def quarantine_lines(
    lines: DataFrame, path: str, header: Sequence[str] = DELIVERY_HEADER
) -> ValidationResult:
    """Write valid data lines as string columns; quarantine the rest unparsed with a ``reason``."""
    validated = validate_lines(lines, header).selectExpr(
        "file_path",
        "line_no",
        "reason",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        f"if(reason IS NULL, {parse_row_sql(RECORD, header)}, NULL) AS cells",
    )
    result = _write_with_quarantine(
        validated.select("*", "cells.*").drop("cells"), "reason", path
    )
    return result._replace(
        passed=result.passed.select("file_path", "line_no", *map(quoted, header)),
        quarantined=result.quarantined.select(
            "file_path", "line_no", "reason", "line_text"
        ),
    )
