"""Read and write WARC 1.1 archives, compressed per record with a shared Zstandard dictionary.

The layout follows "Zstandard Compression for WARC Files" (IIPC, 2021): a skippable frame with
the dictionary, then one frame per record. This allows random access to a record by offset, while
markup repeated across a crawl is stored once per file.

Tasks stream their files to shared storage under names unique to the task attempt. The folder's
``_index`` table, which Spark commits, lists only the records of committed attempts. Readers use
this index, so failed or duplicate task attempts cannot drop or duplicate records.
"""

import io
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.llm.batches import map_batches
from spokeflow.operators.skew import lookup_join
from spokeflow.sources.folders import Folder
from spokeflow.sources.scratch import materialize
from spokeflow.sources.task_files import resolve_filesystem

REVISIT_BYTES = 1000
DICTIONARY_BYTES = 110 * 1024
DICTIONARY_RECORDS = 1000
ARCHIVE_BYTES = 256 * 1024**2

DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_FOLDER = "_index/records"

_FRAME_HEADER = "<II"
_SAMPLE_BYTES_PER_RECORD = 32 * 1024
_MIN_SAMPLES = 16
_BATCH_BYTES = 4 * 1024**2
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RAW_RECORDS_SCHEMA = pa.schema(
    {"warc_head": pa.string(), "http_head": pa.string(), "payload": pa.binary()}
)


def _record_id(crawl: str, page_id_col: str) -> Column:
    page_id = F.coalesce(F.col(page_id_col).cast("string"), F.lit("unknown"))
    return F.concat(
        F.lit(f"<urn:crawl:{quote(crawl, safe='')}:page:"), page_id, F.lit(">")
    )


def _target_uri(url_col: str) -> Column:
    """Format the URL as a header value, which is required and cannot contain line breaks."""
    uri = F.coalesce(url_col, F.lit("about:invalid"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(quote(character)))
    return uri


def _format_headers(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header section, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add ``original``, the canonical page for each duplicated payload."""
    is_dedup_candidate = (F.length("payload") >= revisit_bytes) & F.isnotnull("page_id")
    # The WARC headers record SHA-1, but it has known collisions, so deduplicate on SHA-256.
    hashed = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = hashed.where(is_dedup_candidate).groupBy("content")
    originals = groups.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicated = materialize(originals.where("copies > 1"), "originals")
    # Give payloads too small to deduplicate per-page join keys, so empty ones don't cause skew.
    page_key = F.xxhash64("page_id", "url").cast("string").cast("binary")
    keyed = hashed.withColumn(
        "content", F.when(is_dedup_candidate, F.col("content")).otherwise(page_key)
    )
    return lookup_join(keyed, duplicated, ["content"], "left", uses="copies")


def warc_records(
    pages: DataFrame,
    crawl: str,
    captured_at: datetime,
    revisit_bytes: int = REVISIT_BYTES,
) -> DataFrame:
    """Return ``page_id`` and the uncompressed WARC ``record`` for each page."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload)
    is_revisit = F.coalesce(F.col("original.page_id") != F.col("page_id"), F.lit(False))
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    block = F.when(is_revisit, http_headers).otherwise(
        F.concat(http_headers, "payload")
    )
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    warc_headers = _format_headers(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(crawl, "page_id"),
            "WARC-Date": date,
            "WARC-Target-URI": _target_uri("url"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id(crawl, "original.page_id")),
            "WARC-Refers-To-Target-URI": F.when(
                is_revisit, _target_uri("original.url")
            ),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length("block"),
        },
    )
    blocks = _with_originals(pages, revisit_bytes).withColumn("block", block)
    return blocks.select(
        "page_id", F.concat(warc_headers, "block", F.lit(b"\r\n\r\n")).alias("record")
    )


def _sample_records(records: DataFrame, pages: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` records with the lowest id hashes, without building the other records."""
    id_hash = F.xxhash64(F.col("page_id").cast("long"))
    max_hash = (
        pages.select("page_id")
        .orderBy(id_hash)
        .limit(size)
        .agg(F.max(id_hash))
        .first()[0]
    )
    return (
        records.where(id_hash <= max_hash)
        .orderBy(id_hash, F.xxhash64("record"))
        .limit(size)
    )


def train_dictionary(sample: DataFrame, size: int = DICTIONARY_BYTES) -> bytes:
    """Train a dictionary on a bounded sample (up to 32 KiB per record); empty if it has no rows."""
    rows = sample.select(F.substring("record", 1, _SAMPLE_BYTES_PER_RECORD)).collect()
    if not rows:
        return b""
    samples = [bytes(record) for (record,) in rows] * -(-_MIN_SAMPLES // len(rows))
    return zstandard.train_dictionary(
        size, samples, k=200, d=8, split_point=1.0
    ).as_bytes()


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) if isinstance(value, str | bytes) else 8 for value in row
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)


def _write_archives(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    level: int,
    archive_bytes: int,
) -> Iterator[tuple]:
    """Write one task's records to archive files and yield an index entry for each record."""
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary
    )
    frames = (
        (page_id.as_py(), compressor.compress(record.as_py()))
        for batch in batches
        for page_id, record in zip(batch["page_id"], batch["record"], strict=True)
    )
    stem = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
    names = (f"{stem}-{number:03d}.warc.zst" for number in count())
    fs, base = resolve_filesystem(folder)
    pending = next(frames, None)
    while pending:
        name = next(names)
        with fs.open_output_stream(
            f"{base}/{name}", None, buffer_size=_BATCH_BYTES
        ) as archive:
            archive.write(
                struct.pack(_FRAME_HEADER, DICTIONARY_FRAME_MAGIC, len(compressed_dict))
            )
            archive.write(compressed_dict)
            while pending:
                page_id, frame = pending
                yield page_id, name, archive.tell(), len(frame)
                archive.write(frame)
                pending = next(frames, None)
                if archive.tell() >= archive_bytes:
                    break


def write_warc(
    pages: DataFrame,
    path: str,
    crawl: str = "crawl",
    captured_at: datetime | None = None,
    revisit_bytes: int = REVISIT_BYTES,
    dictionary_records: int = DICTIONARY_RECORDS,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 6,
) -> DataFrame:
    """Write every row of ``pages`` to WARC files in the new folder ``path`` and return the index.

    The index has ``page_id``, ``archive``, ``offset`` and ``length`` per record. The payload is the
    full HTML in UTF-8, or empty if null. Identical payloads of at least ``revisit_bytes`` are
    deduplicated: the page with the largest id is the response and the others are revisit records.
    Duplicate rows each get a record, and a page without an id is always a response. Whitespace in
    URLs is percent-encoded. Executors write through Arrow, so ``path`` must be on a mounted file
    system, HDFS or an object store that Arrow supports.
    """
    if dictionary_records < 1:
        raise ValueError(
            f"dictionary_records must be positive, not {dictionary_records}"
        )
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if folder.names() or folder.has(INDEX_FOLDER):
        raise FileExistsError(f"{folder} is not empty")
    records = warc_records(
        pages, crawl, captured_at or datetime.now(UTC), revisit_bytes
    )
    dictionary = train_dictionary(_sample_records(records, pages, dictionary_records))
    output_path = folder.create().path

    def write_partition(batches):
        return _to_record_batches(
            _write_archives(batches, output_path, dictionary, level, archive_bytes),
            _INDEX_SCHEMA,
        )

    map_batches(records, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{output_path}/{INDEX_FOLDER}"
    )
    return read_index(spark, output_path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{path}/{INDEX_FOLDER}"
    )


def _load_decompressor(archive: BinaryIO, path: str) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the dictionary frame at the start of the file."""
    magic, size = struct.unpack(
        _FRAME_HEADER, archive.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError(f"{path} does not begin with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(archive.read(size)))
    return zstandard.ZstdDecompressor(dictionary)


def _read_record(stream: BinaryIO, error_message: str) -> tuple:
    """Read one record's WARC headers, HTTP headers and payload; raise ValueError if truncated."""
    warc_headers = b""
    while (line := stream.readline()).strip():
        warc_headers += line
    length_match = re.search(rb"\nContent-Length: (\d+)\r", warc_headers)
    block = stream.read(int(length_match[1])) if length_match else b""
    if stream.read(4) != b"\r\n\r\n":
        raise ValueError(error_message)
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    return (
        warc_headers.decode(errors="replace"),
        http_headers.decode(errors="replace"),
        payload,
    )


def _read_archive(path: str, num_records: int) -> Iterator[tuple]:
    """Stream the records of one archive file."""
    fs, file_path = resolve_filesystem(path)
    with fs.open_input_stream(file_path, None) as archive:
        frames = _load_decompressor(archive, path).stream_reader(
            archive, read_across_frames=True
        )
        stream = io.BufferedReader(frames)
        for i in range(num_records):
            yield _read_record(
                stream, f"{path} breaks off after {i} of its {num_records} records"
            )


def _read_frames(path: str, entries: Iterable[dict]) -> Iterator[tuple]:
    """Read the record at each index entry's ``offset`` and ``length`` from one archive file."""
    fs, file_path = resolve_filesystem(path)
    with fs.open_input_file(file_path) as archive:
        decompressor = _load_decompressor(archive, path)
        for offset, length in map(itemgetter("offset", "length"), entries):
            stream = io.BufferedReader(
                decompressor.stream_reader(archive.read_at(length, offset))
            )
            yield _read_record(
                stream, f"{path} breaks off in the record at byte {offset}"
            )


def _extract_header_field(
    headers_col: str, name: str, pattern: str = r"([^\r]*)"
) -> Column:
    return F.regexp_extract(headers_col, rf"\n{name}: {pattern}", 1)


def _parse_records(records: DataFrame) -> DataFrame:
    page_id_pattern = r"<[^\r]*:(-?\d+)>"
    record_type = _extract_header_field("warc_head", "WARC-Type")
    return records.select(
        _extract_header_field("warc_head", "WARC-Record-ID", page_id_pattern)
        .try_cast("long")
        .alias("page_id"),
        F.nullif(
            _extract_header_field("warc_head", "WARC-Target-URI"),
            F.lit("about:invalid"),
        ).alias("url"),
        record_type.alias("record_type"),
        _extract_header_field("warc_head", "WARC-Refers-To", page_id_pattern)
        .try_cast("long")
        .alias("refers_to"),
        F.when(record_type == "response", F.col("payload")).alias("payload"),
        _extract_header_field("http_head", "Content-Length")
        .cast("long")
        .alias("declared_bytes"),
        _extract_header_field("warc_head", "WARC-Payload-Digest", r"sha1:(\w+)").alias(
            "declared_digest"
        ),
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by ``write_warc``, one row per record. Fails on a corrupt archive.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits),
    and the payload's ``declared_bytes`` and ``declared_digest`` from the record headers.
    """
    folder = Folder(spark, path).path

    def read_partition(batches):
        files = (file for batch in batches for file in batch.to_pylist())
        records = (
            record
            for file in files
            for record in _read_archive(f"{folder}/{file['archive']}", file["count"])
        )
        return _to_record_batches(records, _RAW_RECORDS_SCHEMA)

    archives = materialize(
        read_index(spark, folder).groupBy("archive").count(), "archives"
    )
    partitioned = archives.repartitionByRange(max(archives.count(), 1), "archive")
    return _parse_records(map_batches(partitioned, read_partition, _RAW_RECORDS_SCHEMA))


def fetch_records(entries: DataFrame, path: str) -> DataFrame:
    """Fetch one record per index entry in ``entries``, with the same schema as ``read_warc``.

    Only the dictionary and the requested frames of each file are read, in offset order.
    Files with no requested records are not opened.
    """
    folder = Folder(entries.sparkSession, path).path

    def read_partition(batches):
        requested = (entry for batch in batches for entry in batch.to_pylist())
        records = (
            record
            for name, file_entries in groupby(requested, itemgetter("archive"))
            for record in _read_frames(f"{folder}/{name}", file_entries)
        )
        return _to_record_batches(records, _RAW_RECORDS_SCHEMA)

    partitioned = entries.select("archive", "offset", "length").repartition("archive")
    sorted_entries = partitioned.sortWithinPartitions("archive", "offset")
    return _parse_records(
        map_batches(sorted_entries, read_partition, _RAW_RECORDS_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from ``read_warc`` output, resolving revisits."""
    responses = records.where("refers_to IS NULL")
    revisits = records.where("refers_to IS NOT NULL")
    revisits = materialize(
        revisits.select("page_id", "url", "refers_to", "declared_digest"), "revisits"
    )
    join_keys = ["refers_to", "declared_digest"]
    revisit_counts = materialize(revisits.groupBy(*join_keys).count(), "revisited")
    payloads = responses.selectExpr(
        "page_id AS refers_to", "declared_digest", "payload"
    )
    originals = materialize(
        payloads.join(revisit_counts, join_keys).dropDuplicates(join_keys), "originals"
    )
    columns = ("page_id", "url", F.col("payload").cast("string").alias("html"))
    resolved = lookup_join(revisits, originals, join_keys, uses="count")
    return responses.select(*columns).union(resolved.select(*columns))
