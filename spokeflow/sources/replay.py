"""Restore a landing folder from archived lines in order to replay past deliveries."""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.names import ColumnOrName
from spokeflow.operators.lines import file_headers
from spokeflow.operators.skew import lookup_join
from spokeflow.sources.folders import Folder
from spokeflow.sources.headers import CHUNK_MARKER
from spokeflow.sources.scratch import materialize
from spokeflow.sources.task_files import resolve_filesystem

MIN_CHUNK_LINES = 5_000
MAX_CHUNK_LINES = 1_000_000

_ASSERT_SINGLE_LINE_SQL = (
    r"if(contains(line_text, '\n'), raise_error('line feed inside a line'), line_text)"
)
# Matches slashes that would create an empty path segment, dots other than in a trailing .csv, and
# the characters that start a hidden name or a chunk suffix.
_UNSAFE_PATH_PATTERN = re.compile(r"^/|(?<=/)/|/\Z|(?<![^/])[._]|\.(?!csv\Z)|~")


def _encode_restored_path(file_path: str, chunk_index: int) -> str:
    """Percent-encode the characters of an archived path that are special to file systems or Spark.

    Ordinary paths are unchanged. Encoding prevents path traversal (``..``) and stops files from
    being treated as hidden (``_x``, ``.x``) or compressed (``.gz``).
    """
    path = _UNSAFE_PATH_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", quote(file_path)
    )
    return f"{path}{CHUNK_MARKER}{chunk_index}" if chunk_index or not path else path


def decode_restored_path(restored_path: ColumnOrName) -> Column:
    """Return the original archived ``file_path`` of a delivery written by :func:`restore_files`."""
    return F.url_decode(restored_path)


def _split_into_chunks(lines_df: DataFrame, num_partitions: int) -> DataFrame:
    """Split files into chunks of similar row counts, repeating the header in each later chunk."""
    ranges_df = lines_df.repartitionByRange(num_partitions, "file_path", "line_no")
    ranges_df = materialize(
        ranges_df.withColumn("range", F.spark_partition_id()), "ranges"
    )
    starts_df = ranges_df.groupBy("file_path", "range").agg(
        F.min("line_no").alias("first_no")
    )
    chunks_df = starts_df.join(file_headers(ranges_df), "file_path").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY file_path ORDER BY range) - 1 AS piece",
        "range = max(range) OVER (PARTITION BY file_path) AS is_last",
    )
    joined_df = lookup_join(
        ranges_df, materialize(chunks_df, "pieces"), ["file_path", "range"]
    )
    line_sql = r"if(piece > 0 AND line_no = first_no, header_text || '\n' || line_text, line_text)"
    return joined_df.selectExpr(
        "file_path", "line_no", f"{line_sql} AS line_text", "piece", "is_last"
    )


def _file_sha256(fs: pyarrow.fs.FileSystem, path: str) -> bytes:
    with fs.open_input_stream(path, None) as stream:
        return hashlib.file_digest(stream, "sha256").digest()


def _write_chunks(
    batches: Iterable[pa.RecordBatch], folder: str, replace: bool
) -> Iterator[pa.RecordBatch]:
    """Write one task's sorted lines, and yield paths that already exist with different contents.

    Each file write is atomic and idempotent, so tasks can be retried.
    """
    fs, base_path = resolve_filesystem(folder)
    lines = (
        line
        for batch in batches
        for line in zip(*batch.to_pydict().values(), strict=True)
    )
    for (file_path, chunk_index, is_last), chunk_lines in groupby(
        lines, lambda line: line[:3]
    ):
        temp_path = f"{base_path}/_{uuid.uuid4().hex}"
        target = f"{base_path}/{_encode_restored_path(file_path, chunk_index)}"
        with fs.open_output_stream(temp_path, None, buffer_size=2**20) as stream:
            stream.writelines(line[3] for line in chunk_lines)
        if replace or not fs.get_file_info(target).is_file:
            fs.create_dir(target.rpartition("/")[0])
            fs.move(temp_path, target)
        else:
            if _file_sha256(fs, temp_path) != _file_sha256(fs, target):
                yield pa.record_batch({"file_path": [file_path]})
            fs.delete_file(temp_path)
        while replace and is_last:
            chunk_index += 1
            stale_chunk_path = (
                f"{base_path}/{_encode_restored_path(file_path, chunk_index)}"
            )
            if not fs.get_file_info(stale_chunk_path).is_file:
                break
            fs.open_output_stream(stale_chunk_path, None).close()


def restore_files(
    lines_df: DataFrame,
    path: str,
    piece_lines: int | None = None,
    replace: bool = False,
) -> None:
    """Restore archived lines to their original files under ``path``.

    Each file is written by a single task, so a file longer than ``piece_lines`` is split into
    chunks, which the landing readers treat as one delivery. The default chunk size is a quarter of
    the lines per core, clamped to fixed bounds. An existing file with different contents raises
    ``FileExistsError``, unless ``replace`` is set to overwrite it as a new upload would.
    """
    spark = lines_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    folder = Folder(spark, path).create().path
    counts_df = lines_df.groupBy("file_path").agg(F.count("*").alias("size"))
    total_lines, max_lines = (
        value or 0 for value in counts_df.selectExpr("sum(size)", "max(size)").first()
    )
    if piece_lines is None:
        piece_lines = min(
            max(total_lines // (4 * num_cores), MIN_CHUNK_LINES), MAX_CHUNK_LINES
        )
    lines_df = lines_df.selectExpr(
        "file_path", "line_no", f"{_ASSERT_SINGLE_LINE_SQL} AS line_text"
    )
    chunks_df = lines_df.selectExpr("*", "0 AS piece", "true AS is_last")
    if max_lines > piece_lines:
        large_files_df = materialize(
            counts_df.filter(F.col("size") > piece_lines), "long-files"
        )
        num_partitions = large_files_df.agg(
            F.sum(F.ceil(F.col("size") / piece_lines))
        ).first()[0]
        split_df = _split_into_chunks(
            lookup_join(lines_df, large_files_df, ["file_path"], "left_semi", "size"),
            num_partitions,
        )
        chunks_df = lookup_join(
            chunks_df, large_files_df, ["file_path"], "left_anti", "size"
        ).union(split_df)
    sorted_df = (
        chunks_df.repartition(
            max(num_cores, total_lines // piece_lines), "file_path", "piece"
        )
        .sortWithinPartitions("file_path", "piece", "line_no")
        .selectExpr("file_path", "piece", "is_last", r"binary(line_text || '\n')")
    )
    conflicts_df = sorted_df.mapInArrow(
        lambda batches: _write_chunks(batches, folder, replace), "file_path string"
    )
    if first_conflict := conflicts_df.orderBy("file_path").take(1):
        raise FileExistsError(
            f"{first_conflict[0].file_path} already exists in {folder}"
        )
