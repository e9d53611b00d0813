"""Tests for WARC round trips and on-disk format compatibility."""

import struct

import pytest
import zstandard

from spokeflow.llm.warc import fetch_records, read_warc, restore_pages, write_warc
from tests.comparison import assert_rows_equal
from tests.llm.made_up import make_df, random_text


def test_round_trip_preserves_pages_and_ignores_orphan_files(spark, rng, tmp_path):
    warc_dir = tmp_path / "web archive"
    long_text = random_text(rng, 50_000)
    # This payload mimics the boundary between two WARC records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é"
    rows = [
        (n, f"http://a.example/{n}", html)
        for n, html in enumerate([long_text, fake_boundary, long_text, "", long_text])
    ]
    rows += [rows[0], rows[4], (None, None, long_text), (-1, "http://é.example/", "x")]
    write_warc(
        make_df(spark, rows, "pages").coalesce(2), str(warc_dir), archive_bytes=1_000
    )
    archives = list(warc_dir.glob("*.warc.zst"))
    (warc_dir / "part-00000-of-a-lost-task.warc.zst").write_bytes(
        archives[0].read_bytes()
    )

    records_df = read_warc(spark, str(warc_dir))
    assert len(archives) > 2
    assert_rows_equal(restore_pages(records_df), rows)
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "page_id", "refers_to"
    )
    assert_rows_equal(revisits_df, [(0, 4), (0, 4), (2, 4)])
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, rows, "pages"), str(warc_dir))

    # Deliberately truncate an archive.
    archives[0].write_bytes(archives[0].read_bytes()[:-20])
    with pytest.raises(Exception, match="breaks off"):
        read_warc(spark, str(warc_dir)).collect()


def test_each_record_is_zstd_frame_compressed_with_embedded_dictionary(
    spark, rng, tmp_path
):
    template = f"<html><nav>{random_text(rng, 200)}</nav><p>%s</p></html>"
    rows = [
        (n, f"http://a.example/{n}", template % random_text(rng, 20))
        for n in range(200)
    ]
    index = write_warc(
        make_df(spark, rows, "pages").coalesce(1), f"{tmp_path}/warc"
    ).collect()
    data = (tmp_path / "warc" / index[0].archive).read_bytes()

    magic, dict_size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + dict_size])
    )
    assert magic == 0x184D2A5D and dictionary.dict_id()
    assert 8 + dict_size + sum(entry.length for entry in index) == len(data)
    for page_id, _, offset, length in index:
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            data[offset : offset + length]
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(f"\r\n\r\n{rows[page_id][2]}\r\n\r\n".encode())
        assert length < len(zstandard.compress(record)) / 3


def test_fetch_records_reads_only_requested_records(spark, rng, tmp_path):
    texts = [random_text(rng, 300) for _ in range(30)] * 2 + [None]
    rows = [(n, f"http://a.example/{n}", text) for n, text in enumerate(texts)]
    warc_dir = tmp_path / "warc"
    predicate = "page_id % 10 = 0"
    index_df = write_warc(make_df(spark, rows, "pages").repartition(3), str(warc_dir))
    expected = read_warc(spark, str(warc_dir)).filter(predicate).collect()
    assert {row.record_type for row in expected} == {"response", "revisit"}

    # Deliberately zero out all other records so that reading them would fail.
    for entry in index_df.filter(f"NOT ({predicate})").collect():
        with open(warc_dir / entry.archive, "r+b") as archive:
            archive.seek(entry.offset)
            archive.write(bytes(entry.length))
    requested_df = index_df.filter(predicate)
    assert_rows_equal(
        fetch_records(requested_df.union(requested_df), str(warc_dir)), expected * 2
    )
    assert_rows_equal(fetch_records(index_df.filter("page_id < 0"), str(warc_dir)), [])
