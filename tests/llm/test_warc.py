"""Tests for reading and writing WARC archives. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.samples import generate_text
from tripmill.frames import create_local_df
from tripmill.llm.warc import (
    list_archive_files,
    read_chunks,
    build_record_index,
    write_archives,
)
from tripmill.llm.warc_streams import CorruptArchiveError, read_file

LONG_TEXT = generate_text(1, 50_000) + "é"
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark, rows):
    df = create_local_df(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    return df.selectExpr("*", "1 AS payload", "2 AS page")


def make_expected_index_row(page_id, html, refers_to=None):
    payload = html.encode()
    return (
        page_id,
        "revisit" if refers_to else "response",
        len(payload),
        digest(payload),
        refers_to,
    )


def read_record_index(spark, archive_dir):
    return build_record_index(
        read_chunks(list_archive_files(spark, str(archive_dir)))
    ).drop("record_id", "url")


def test_pages_round_trip_in_bounded_chunks(spark, tmp_path):
    texts = {
        1: LONG_TEXT,
        2: LONG_TEXT,
        3: None,
        4: "",
        5: EMBEDDED_WARC_HEADER,
        6: "x" * 2000,
        None: "x" * 2000,
    }
    rows = [
        (page_id, f"http://a.test/{page_id}\r\nWARC-Type: forged", html)
        for page_id, html in texts.items()
    ]
    pages_df = pages(spark, [*rows, rows[1], (7, None, "z")])
    archive_dir = tmp_path / "an archive"
    manifest_df = write_archives(
        pages_df, str(archive_dir), chunk_bytes=1000, file_bytes=900
    )
    (archive_dir / "part-of-a-lost-attempt.warc.gz").write_bytes(b"never read")
    revisits = {1: 2, 3: 4, None: 6}
    expected = [
        make_expected_index_row(page_id, html or "", revisits.get(page_id))
        for page_id, html in texts.items()
    ]
    assert_rows_equal(
        read_record_index(spark, archive_dir),
        [
            *expected,
            make_expected_index_row(2, LONG_TEXT),
            make_expected_index_row(7, "z"),
        ],
    )

    payloads = {}
    for chunk in read_chunks(
        list_archive_files(spark, str(archive_dir)), chunk_bytes=4096
    ).collect():
        payloads[chunk.record_id] = payload_prefix = (
            payloads.get(chunk.record_id, b"")[: chunk.offset] + chunk.data
        )
        assert len(chunk.data) <= 4096 and chunk.offset == chunk.chunk_no * 4096
        assert chunk.running_digest == digest(payload_prefix)
    assert {payload.decode() for payload in payloads.values()} == {
        LONG_TEXT,
        "",
        EMBEDDED_WARC_HEADER,
        "x" * 2000,
        "z",
    }

    assert manifest_df.count() > 2
    for file_name, record_count, file_size in manifest_df.collect():
        remaining = (archive_dir / file_name).read_bytes()
        assert len(remaining) == file_size
        for _ in range(record_count):
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
                b"Content-Length: %d" % (len(block) - 4)
            )
            remaining = decompressor.unused_data
        assert not remaining


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archives(pages(spark, rows), str(tmp_path / "out"), min_revisit_bytes=3)
    expected = [
        make_expected_index_row(1, "ab"),
        make_expected_index_row(2, "ab"),
        make_expected_index_row(3, "abc", 4),
        make_expected_index_row(4, "abc"),
    ]
    assert_rows_equal(read_record_index(spark, tmp_path / "out"), expected)


def test_empty_input_creates_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "out"))
    assert read_record_index(spark, tmp_path / "out").collect() == []
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path / "out"))


THIRD_PARTY_WARC = (
    f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Payload-Digest: sha1:{digest(b'hello')}\r\n"
    "Content-Length: 5\r\n\r\nhello\r\n\r\n"
).encode()


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "one_member.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC * 2))
    assert_rows_equal(
        read_record_index(spark, tmp_path),
        [(None, "resource", 5, digest(b"hello"), None)] * 3,
    )


# Each of these is corrupted on purpose.
@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_WARC[:-6],
        THIRD_PARTY_WARC[:30],
        THIRD_PARTY_WARC.replace(b"hello", b"jello"),
        b"x" + THIRD_PARTY_WARC,
    ],
)
def test_reading_corrupt_archive_raises(tmp_path, damaged):
    (tmp_path / "damaged.warc").write_bytes(damaged)
    with pytest.raises(CorruptArchiveError):
        list(read_file(f"file:{tmp_path}/damaged.warc", 2))
