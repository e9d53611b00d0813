"""Header validation for landed files, and a persistent log of the results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.csv_lines import clean_first_line_sql, is_header_sql
from spokeflow.functions.names import sql_text
from spokeflow.schemas import DELIVERY_HEADER
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import batch_folder, scan_parquet
from spokeflow.sources.task_files import is_reachable, resolve_filesystem

log = logging.getLogger(__name__)

TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
FILE_SCHEMA = "file_uri string, modified_at timestamp, file_size bigint, file_path string, accepted boolean"
# A file that is overwritten in place gets a new key, so its header is validated again.
FILE_KEY = ["file_uri", "modified_at", "file_size"]
FILE_KEY_EXPRS = (
    "_metadata.file_path AS file_uri",
    "_metadata.file_modification_time AS modified_at",
    "_metadata.file_size AS file_size",
)
# A large delivery may continue in chunks ("NAME~piece-1" and so on), each repeating the header.
CHUNK_MARKER = "~piece-"

# Compression formats that PyArrow does not detect, or frames differently from Spark's reader.
_HADOOP_CODEC_PATTERN = r"\.(deflate|gzip|lz4|snappy|zstd)$"
# Allows for the outer quotes, a byte order mark and the line terminator.
_HEADER_MARGIN_BYTES = 16
_NAMES_PER_LOG_LINE = 100


def _relative_path_sql(root: Folder) -> str:
    encoded_path_sql = (
        f"regexp_replace(file_uri, '^[^:/]+:(//[^/]*)?(/[^/]+){{{root.depth}}}/', '')"
    )
    return f"url_decode(replace({encoded_path_sql}, '+', '%2B'))"


def delivery_path_sql(root: Folder) -> str:
    """Build SQL for the path of ``file_uri`` relative to ``root``, without any chunk suffix."""
    return f"regexp_replace({_relative_path_sql(root)}, '{CHUNK_MARKER}[0-9]+$', '')"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``FILE_KEY`` of every non-empty file under a folder, without opening any."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.selectExpr(*FILE_KEY_EXPRS)


def _read_headers_from_prefix(
    files_df: DataFrame, root: Folder, max_bytes: int
) -> DataFrame:
    """Add each file's first line as ``opening``, reading at most ``max_bytes`` per file."""
    root_path = root.path

    def read_first_lines(batches):
        fs, base_path = resolve_filesystem(root_path)
        for batch in batches:
            headers = []
            for name in batch["name"].to_pylist():
                with fs.open_input_stream(f"{base_path}/{name}") as stream:
                    headers.append(
                        stream.read(max_bytes)
                        .partition(b"\n")[0]
                        .decode(errors="replace")
                    )
            yield batch.drop_columns("name").append_column("opening", pa.array(headers))

    paths_df = files_df.selectExpr("*", f"{_relative_path_sql(root)} AS name")
    return paths_df.mapInArrow(
        read_first_lines, f"{files_df.schema.toDDL()}, opening string"
    )


def _read_headers_with_spark(
    files_df: DataFrame, root: Folder, predicate: str
) -> DataFrame:
    """Read the first line of each file matching ``predicate`` as ``opening``, using Spark.

    Spark's reader cannot stop early, so it scans the entire first split.
    """
    text_df = files_df.sparkSession.read.options(**TEXT_OPTIONS).text(root.path)
    lines_df = text_df.filter("_metadata.file_block_start = 0").selectExpr(
        *FILE_KEY_EXPRS, "value"
    )
    indexed_df = lines_df.filter(predicate).withColumn(
        "place", F.monotonically_increasing_id()
    )
    headers_df = indexed_df.groupBy(*FILE_KEY).agg(
        F.min_by("value", "place").alias("opening")
    )
    return headers_df.join(files_df, FILE_KEY, "left_semi")


def validate_headers(
    files_df: DataFrame, root: Folder, header: Sequence[str]
) -> DataFrame:
    """Validate the header of each file from :func:`list_files`, returning ``FILE_SCHEMA`` rows."""
    needs_spark = f"NOT {is_reachable(root.path)} OR file_uri RLIKE {sql_text(_HADOOP_CODEC_PATTERN)}"
    max_bytes = len('","'.join(header).encode()) + _HEADER_MARGIN_BYTES
    headers_df = _read_headers_from_prefix(
        files_df.filter(f"NOT ({needs_spark})"), root, max_bytes
    )
    if not files_df.filter(needs_spark).isEmpty():
        headers_df = headers_df.union(
            _read_headers_with_spark(files_df, root, needs_spark)
        )
    return headers_df.selectExpr(
        *FILE_KEY,
        f"{delivery_path_sql(root)} AS file_path",
        f"{is_header_sql(clean_first_line_sql('opening'), header)} AS accepted",
    )


def log_rejected_files(validation_df: DataFrame, table: object) -> None:
    """Log every rejected file, pointing to the ``table`` that stores the validation results."""
    rejected_df = validation_df.filter("NOT accepted").select("file_path").distinct()
    for rows in batched(rejected_df.toLocalIterator(), _NAMES_PER_LOG_LINE):
        names = ", ".join(sorted(row.file_path for row in rows))
        log.warning(
            "Skipped %d file(s) for their header: %s (see %s)", len(rows), names, table
        )


def write_header_validation(
    files_df: DataFrame, root: Folder, header: Sequence[str], target: Folder
) -> DataFrame:
    """Validate headers, publish the results as a new table, log rejections and return the table."""
    with target.publishing() as staging_folder:
        validate_headers(files_df, root, header).write.parquet(staging_folder.path)
    validation_df = scan_parquet(root.spark, target.path, FILE_SCHEMA)
    log_rejected_files(validation_df, target)
    return validation_df


@dataclass(frozen=True)
class HeaderValidationLog:
    """Header validation results for all files ever seen under ``root``, one batch per run."""

    root: Folder
    ledger: Folder
    header: Sequence[str] = DELIVERY_HEADER

    def read(self) -> DataFrame:
        return scan_parquet(self.root.spark, self.ledger.create().path, FILE_SCHEMA)

    def check_new_files(self) -> DataFrame:
        """Validate new or modified files, and return the results for all current files.

        Previously validated files are not reopened, and their rejections are not logged again.
        """
        spark = self.root.spark
        files_df = list_files(spark, self.root.path)
        num_batches = len(self.ledger.names())
        pending_df = (
            files_df.join(self.read(), FILE_KEY, "left_anti")
            if num_batches
            else files_df
        )
        if not num_batches or not pending_df.isEmpty():
            batch = batch_folder(spark, self.ledger.path, f"{num_batches:09d}")
            write_header_validation(pending_df, self.root, self.header, batch)
        return (
            self.read().join(files_df, FILE_KEY, "left_semi")
            if num_batches
            else self.read()
        )
