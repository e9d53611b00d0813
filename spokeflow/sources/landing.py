"""The landing folder: nested CSV deliveries that may have invalid headers or malformed lines.

A file is accepted only if its first line is exactly the expected header, so reordered columns are
never read by position. Data rows are the well-formed non-header lines with the full column count.
Files are read as splittable text, so a very large file is processed by many tasks in parallel.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.cells import cast_cell_sql
from spokeflow.functions.csv_lines import (
    is_data_row_sql,
    parse_row_sql,
    strip_carriage_return_sql,
)
from spokeflow.functions.names import quoted, sql_text
from spokeflow.operators.skew import fits_broadcast, lookup_join
from spokeflow.schemas import DELIVERY_HEADER
from spokeflow.sources.catalog import register_table, scan_catalog, unregister_table
from spokeflow.sources.folders import Folder
from spokeflow.sources.headers import (
    FILE_SCHEMA,
    FILE_KEY,
    FILE_KEY_EXPRS,
    CHUNK_MARKER,
    TEXT_OPTIONS,
    HeaderValidationLog,
    delivery_path_sql,
    list_files,
    write_header_validation,
)
from spokeflow.sources.scratch import materialize, create_scratch_folder

TEXT_SCHEMA = "value string"
# When lines are shuffle-joined to validation results, each file slice of this size gets its own
# join key to avoid skew.
SLICE_BYTES = 32 * 1024**2

_LINE_EXPRS = (
    *FILE_KEY_EXPRS,
    "_metadata.file_block_start AS block_start",
    f"{strip_carriage_return_sql('value')} AS line_text",
)


def select_lines_with_metadata(text: DataFrame) -> DataFrame:
    """Select the lines of a batch or streaming text source with their file and split metadata."""
    return text.selectExpr(*_LINE_EXPRS)


def filter_to_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Prune a scan to the files in ``files_df``; no other file is opened, regardless of age.

    Spark applies the filter to the file listing it already holds, of which these are a subset.
    """
    uris = ", ".join(
        sql_text(row.file_uri) for row in files_df.select("file_uri").collect()
    )
    return df.filter(f"file_uri IN ({uris})" if uris else "false")


def parse_accepted_rows(
    lines_df: DataFrame, validation_df: DataFrame, header: Sequence[str]
) -> DataFrame:
    """Parse the data rows of accepted files into ``file_path`` and string columns.

    ``validation_df`` holds the stored header validation results.
    """
    accepted_df = validation_df.filter("accepted").selectExpr(
        "file_uri", "file_path", "file_size AS bytes"
    )
    accepted_lines_df = lookup_join(lines_df, accepted_df, ["file_uri"], uses="bytes")
    data_df = accepted_lines_df.filter(is_data_row_sql("line_text", header))
    parsed_df = data_df.selectExpr(
        "file_path", f"{parse_row_sql('line_text', header)} AS cells"
    )
    return parsed_df.select("file_path", "cells.*")


def scan_raw(
    spark: SparkSession,
    path: str,
    header: Sequence[str] = DELIVERY_HEADER,
    report: str | None = None,
) -> DataFrame:
    """Read all CSV files under a folder as string columns, with paths relative to the folder.

    Skipped files are logged. The validation result for every file is written as a Parquet table to
    the new folder ``report``, or to scratch storage by default.
    """
    lines_df = select_lines_with_metadata(spark.read.options(**TEXT_OPTIONS).text(path))
    report_folder = (
        Folder(spark, report)
        if report
        else create_scratch_folder(spark, "headers") / "files"
    )
    validation_df = write_header_validation(
        list_files(spark, path), Folder(spark, path), header, report_folder
    )
    return parse_accepted_rows(lines_df, validation_df, header)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under a folder as ``LINE_SCHEMA``, for the jobs that audit deliveries.

    ``landed_at`` is the file's modification time in the session time zone. Lines are materialized
    once in read order and numbered from per-split line counts, which avoids shuffling them.
    """
    lines_df = select_lines_with_metadata(spark.read.options(**TEXT_OPTIONS).text(path))
    indexed_df = materialize(
        lines_df.withColumn("place", F.monotonically_increasing_id()), "lines"
    )
    split_key = ["file_uri", "block_start"]
    bounds_df = indexed_df.groupBy(*split_key).agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    # Skip the header repeated in continuation chunks; the original delivery has it only once.
    adjusted_df = bounds_df.selectExpr(
        *split_key,
        "last",
        f"{delivery_path_sql(Folder(spark, path))} AS file_path",
        f"try_cast(regexp_extract(file_uri, '{CHUNK_MARKER}([0-9]+)$', 1) AS bigint) AS piece",
        "first + if(piece IS NOT NULL AND block_start = 0, 1, 0) AS begin",
    )
    running_count_sql = "sum(last - begin + 1) OVER (PARTITION BY file_path ORDER BY piece, block_start)"
    splits_df = materialize(
        adjusted_df.selectExpr("*", f"{running_count_sql} - last AS shift"), "splits"
    )
    return (
        lookup_join(indexed_df, splits_df, split_key)
        .filter("place >= begin")
        .selectExpr(
            "file_path",
            "place + shift AS line_no",
            "CAST(modified_at AS timestamp_ntz) AS landed_at",
            "line_text",
        )
    )


@dataclass(frozen=True)
class LandingTable:
    """A landing folder registered in the catalog, so that any SQL client reads only valid rows.

    ``database.table`` has the header's columns, then ``file_path`` and ``modified_at``. It is a
    typed view over ``<table>_text``, a view that joins two external tables: ``<table>_lines`` (the
    raw files) and ``<table>_files`` (the header validation results, stored in the ``ledger``
    folder). No trip data is copied.
    """

    spark: SparkSession
    database: str
    table: str
    folder: str
    ledger: str
    header: Sequence[str] = DELIVERY_HEADER

    def refresh(self) -> None:
        """Pick up new files. A new table has string columns; an existing one keeps its types."""
        self.check_new_files()
        if not self.spark.catalog.tableExists(f"{self.database}.{self.table}"):
            self.publish({})

    def check_new_files(self) -> DataFrame:
        """Refresh the text view, and return the validation results for all current files."""
        root = Folder(self.spark, self.folder)
        log_folder = Folder(self.spark, self.ledger).create()
        self._register("lines", root.path, TEXT_SCHEMA, "text", **TEXT_OPTIONS)
        self._register(
            "files", log_folder.path, FILE_SCHEMA, "parquet", recursiveFileLookup="true"
        )
        validation_df = HeaderValidationLog(
            root, log_folder, self.header
        ).check_new_files()
        for suffix in ("lines", "files"):
            self.spark.catalog.refreshTable(self._name_of(suffix))
        self._define(f"{self.table}_text", self._text_definition())
        return validation_df

    def publish(self, column_types: Mapping[str, str]) -> None:
        """Create or replace the typed view. Columns not in ``column_types`` default to string."""
        columns = ", ".join(
            f"{cast_cell_sql(quoted(name), column_types.get(name, 'string'))} AS {quoted(name)}"
            for name in self.header
        )
        text_view = quoted(self.database, f"{self.table}_text")
        self._define(
            self.table, f"SELECT {columns}, file_path, modified_at FROM {text_view}"
        )

    def read(self) -> DataFrame:
        """Read the typed view from the catalog."""
        return scan_catalog(self.spark, self.database, self.table)

    def read_text(self) -> DataFrame:
        """Read the rows as strings with their file key, regardless of the published types."""
        return scan_catalog(self.spark, self.database, f"{self.table}_text")

    def files(self) -> DataFrame:
        """Return every file validated so far, and whether it was accepted."""
        return scan_catalog(self.spark, self.database, f"{self.table}_files")

    def drop(self) -> None:
        """Drop the views and external tables, keeping the landed files and the validation log."""
        for view in (self.table, f"{self.table}_text"):
            self.spark.sql(f"DROP VIEW IF EXISTS {quoted(self.database, view)}")
        for suffix in ("lines", "files"):
            unregister_table(self.spark, self._name_of(suffix))

    def _name_of(self, suffix: str) -> str:
        return f"{self.database}.{self.table}_{suffix}"

    def _register(
        self, suffix: str, path: str, schema: str, format: str, **options: str
    ) -> None:
        register_table(
            self.spark, self._name_of(suffix), path, schema, format, **options
        )

    def _define(self, view: str, query: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(self.database, view)} AS {query}"
        )

    def _text_definition(self) -> str:
        hint = "/*+ BROADCAST(verdicts) */" if fits_broadcast(self.files()) else ""
        lines_table = quoted(self.database, f"{self.table}_lines")
        files_table = quoted(self.database, f"{self.table}_files")
        key_columns = ", ".join(FILE_KEY)
        return f"""
            SELECT cells.*, file_path, {key_columns}
            FROM (
                SELECT {hint} {parse_row_sql("line_text", self.header)} AS cells,
                       file_path, {key_columns}
                FROM (SELECT {", ".join(_LINE_EXPRS)},
                             _metadata.file_block_start DIV {SLICE_BYTES} AS slice
                      FROM {lines_table}) AS landed
                JOIN (SELECT *, explode(sequence(0, file_size DIV {SLICE_BYTES})) AS slice
                      FROM {files_table}) AS verdicts USING ({key_columns}, slice)
                WHERE accepted AND {is_data_row_sql("line_text", self.header)}
            )"""
