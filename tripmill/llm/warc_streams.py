"""Executor-side WARC I/O: stream chunk rows to and from archive files."""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO

from tripmill.sources.transfer import locate

RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 16 * 1024 * 1024
GZIP_LEVEL, GZIP_FRAMING = 3, 31


class CorruptArchiveError(ValueError):
    """Raised when a file is not well-formed WARC or a payload does not match its declared digest."""


def write_files(
    chunks: Iterable[dict], output_dir: str, file_bytes: int
) -> Iterator[dict]:
    """Write chunks, ordered by record, as one gzip member per record. Yield a manifest entry per completed file.

    Each task attempt uses unique file names, and a file is renamed to its final name only once it is complete.
    """
    chunks = iter(chunks)
    for first_chunk in chunks:
        uri = f"{output_dir}/part-{uuid.uuid4().hex}.warc.gz"
        file_system, path = locate(uri)
        record_count = bytes_written = 0
        with file_system.open_output_stream(
            f"{path}.open", compression=None, buffer_size=1 << 20
        ) as stream:
            for chunk in chain([first_chunk], chunks):
                if chunk["chunk_no"] == 0:
                    compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_FRAMING)
                    bytes_written += stream.write(compressor.compress(chunk["head"]))
                bytes_written += stream.write(compressor.compress(chunk["data"]))
                if chunk["is_last"]:
                    bytes_written += stream.write(
                        compressor.compress(RECORD_END) + compressor.flush()
                    )
                    record_count += 1
                    if bytes_written >= file_bytes:
                        break
        file_system.move(f"{path}.open", path)
        yield {
            "name": uri.rpartition("/")[2],
            "records": record_count,
            "bytes": bytes_written,
        }


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, but no more than ``max_bytes``."""
    header = bytearray()
    while len(header) < max_bytes:
        line = stream.readline(min(max_bytes, MAX_HEADER_BYTES) - len(header))
        if not line:
            raise CorruptArchiveError("a header does not end")
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n") if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields = _parse_header_fields(_read_header(stream, MAX_HEADER_BYTES + 1))
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no length")
    body_bytes = int(fields["content-length"])
    http_header = (
        _read_header(stream, body_bytes)
        if fields.get("content-type", "").startswith("application/http")
        else b""
    )
    body_bytes -= len(http_header)
    record_id = fields.get("warc-record-id")
    record_type = fields.get("warc-type")
    hasher = hashlib.sha1(usedforsecurity=False)
    offset = 0
    for chunk_no in count():
        read_size = min(chunk_bytes, body_bytes - offset)
        data = stream.read(read_size)
        hasher.update(data)
        digest = base64.b32encode(hasher.digest()).decode()
        is_last = offset + read_size == body_bytes
        if len(data) < read_size or (
            is_last and stream.read(len(RECORD_END)) != RECORD_END
        ):
            raise CorruptArchiveError(f"record {record_id} is not as long as it says")
        algorithm, _, declared_digest = (
            fields.get("warc-payload-digest", "").upper().partition(":")
        )
        has_full_payload = (
            is_last
            and record_type != "revisit"
            and not {"warc-truncated", "warc-segment-number"} & set(fields)
        )
        if (
            has_full_payload
            and algorithm == "SHA1"
            and declared_digest not in (digest, hasher.hexdigest().upper())
        ):
            raise CorruptArchiveError(
                f"record {record_id} does not have its declared digest"
            )
        yield {
            "record_id": record_id,
            "record_type": record_type,
            "chunk_no": chunk_no,
            "offset": offset,
            "data": data,
            "running_digest": digest,
            "is_last": is_last,
            "headers": list(fields.items()) if is_last else None,
            "http_head": http_header if is_last else None,
        }
        if is_last:
            return
        offset += read_size


def read_file(uri: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of a plain or gzip WARC file, keeping only one in memory at a time."""
    file_system, path = locate(uri)
    with io.BufferedReader(file_system.open_input_stream(path), 1 << 20) as stream:
        try:
            while version := stream.readline(64):
                if version.startswith(b"WARC/"):
                    yield from _read_record_chunks(stream, chunk_bytes)
                elif version.strip():
                    raise CorruptArchiveError(
                        "a record does not start with its version"
                    )
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{uri}: {error}") from None
