"""Executor-side download logic: stream a single file from its source URI to shared storage."""

from __future__ import annotations

import posixpath
import sys
import time
import uuid
from collections.abc import Callable
from http.client import HTTPException
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyarrow import fs
from pyspark import cloudpickle

OK = "ok"
MISSING = "missing"
UNREACHABLE = "unreachable"
BLOCK_BYTES = 8 * 1024 * 1024
TIMEOUT_SECONDS = 60

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def is_http_url(uri: str) -> bool:
    return uri.startswith(("http://", "https://"))


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _open_source(uri: str) -> tuple[BinaryIO, int | None]:
    """Open the source and return its byte stream and reported size, if known."""
    if not is_http_url(uri):
        file_system, path = locate(uri)
        stream = file_system.open_input_file(path)
        return stream, stream.size()
    try:
        response = urlopen(uri, timeout=TIMEOUT_SECONDS)
    except HTTPError as error:
        if error.code in (404, 410):
            raise FileNotFoundError(uri) from error
        raise
    return response, response.length


def probe(source: str, target: str) -> None:
    """Check that the source can be opened, without reading it."""
    _open_source(source)[0].close()


def copy(source: str, target: str) -> None:
    """Copy byte for byte to a temporary file and rename it once complete, so failed or duplicate tasks are safe."""
    reader, expected_bytes = _open_source(source)
    with reader:
        file_system, target_path = locate(target)
        target_dir = posixpath.dirname(target_path)
        file_system.create_dir(target_dir)
        temp_path = posixpath.join(target_dir, f"_draft_{uuid.uuid4().hex}")
        writer = file_system.open_output_stream(temp_path, compression=None)
        try:
            with writer:
                received_bytes = sum(
                    writer.write(block)
                    for block in iter(lambda: reader.read(BLOCK_BYTES), b"")
                )
            if expected_bytes not in (None, received_bytes):
                raise OSError(f"received {received_bytes} of {expected_bytes} bytes")
        except Exception:
            file_system.delete_file(temp_path)
            raise
    file_system.move(temp_path, target_path)


def promote(source: str, target: str) -> None:
    """Move a completed download to its final path. Does nothing if an earlier task attempt already moved it."""
    file_system, target_path = locate(target)
    source_path = locate(source)[1]
    source_exists, target_exists = (
        entry.is_file for entry in file_system.get_file_info([source_path, target_path])
    )
    if target_exists and not source_exists:
        return
    file_system.create_dir(posixpath.dirname(target_path))
    file_system.move(source_path, target_path)


def run_with_retries(
    action: Callable[[], None], max_retries: int, backoff_seconds: float
) -> tuple[str, int, str | None]:
    """Run an action, retrying with exponential backoff. Return the status, attempt count and last error.

    A missing file is treated as a final result rather than a transient failure, and is not retried.
    """
    attempts = 0
    while True:
        attempts += 1
        try:
            action()
            return OK, attempts, None
        except FileNotFoundError:
            return MISSING, attempts, "no such file"
        except (OSError, HTTPException) as error:
            if attempts > max_retries:
                return UNREACHABLE, attempts, str(error)
            time.sleep(backoff_seconds * 2 ** (attempts - 1))


# Pickle these functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
