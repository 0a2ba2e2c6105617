"""Read and write WARC archives (ISO 28500) as DataFrames of payload chunks.

A record is split into rows keyed by ``record_id`` and ``chunk_no``, each with at most ``chunk_bytes`` of its payload.
The writer compresses these rows as a stream, and the reader emits them with a running SHA-1 of the payload, so
neither buffers a whole record in memory. Executors access the files through PyArrow.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.frames import create_local_df, materialise
from tripmill.llm.arrays import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    byte_sizes,
    slice_by_size,
)
from tripmill.llm.corpus import null_to_empty
from tripmill.llm.warc_streams import read_file, write_files
from tripmill.operators.joins import join_lookup
from tripmill.storage import Storage, join

CHUNK_BYTES = 64 * 1024
FILE_BYTES = 1 << 30
BATCH_ROWS = 2000
MANIFEST, STARTED_MARKER = "manifest", "_STARTED"
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = """
    record_id string, record_type string, chunk_no bigint, offset bigint, data binary, running_digest string,
    is_last boolean, headers map<string,string>, http_head binary
"""
# The base32 alphabets used by Spark's conv and by RFC 4648.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _hex_to_base32(sha1_hex: str) -> Column:
    groups = (
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def _record_id(page: Column) -> Column:
    """Derive a name-based UUID from a page and its payload, so a revisit can reference its response without a lookup."""
    digest = F.md5(F.concat(F.to_json(page), "content"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    uri = F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))


def _build_record_header(captured_at: datetime) -> Column:
    is_revisit = F.col("is_revisit")
    page = F.col("page")
    response = F.col("response")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("payload_bytes"),
    }
    http_header = _format_header_block("HTTP/1.1 200 OK", http_fields)
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(response)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _target_uri(response["url"])),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header).cast("long")
        + F.octet_length("payload"),
    }
    return F.concat(_format_header_block("WARC/1.1", fields), http_header).cast(
        "binary"
    )


def _build_page_chunks(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Build one record per page as consecutive chunk rows. The first chunk holds the record header in ``head``."""
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.struct(F.col("page_id").alias("page_id"), F.col("url").alias("url")).alias(
            "page"
        ),
        payload.alias("payload"),
        F.octet_length(payload).alias("payload_bytes"),
        F.sha1(payload).alias("sha1"),
        F.sha2(payload, 256).alias("content"),
    )
    canonical_pages = (
        hashed_pages.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("response"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    last_chunk = F.greatest(
        F.ceil(F.octet_length("payload") / chunk_bytes) - 1, F.lit(0)
    ).cast("int")
    return (
        join_lookup(hashed_pages, materialise(canonical_pages), ["content"])
        .withColumn(
            "is_revisit", F.coalesce(F.col("page") != F.col("response"), F.lit(False))
        )
        .withColumn(
            "payload",
            F.when(F.col("is_revisit"), F.lit(b"")).otherwise(F.col("payload")),
        )
        .withColumn("record_id", _record_id(F.col("page")))
        .select(
            "record_id",
            "payload",
            _build_record_header(captured_at).alias("head"),
            last_chunk.alias("last_chunk"),
        )
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), "last_chunk")))
        .select(
            "record_id",
            "chunk_no",
            (F.col("chunk_no") == F.col("last_chunk")).alias("is_last"),
            F.when(F.col("chunk_no") == 0, F.col("head")).alias("head"),
            F.substring(
                "payload", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes
            ).alias("data"),
        )
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory and return its manifest.

    The payload is the UTF-8 html, empty for null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id (then URL; nulls are smallest) becomes the response record, and the
    others become revisit records. A duplicate row is written again as an identical record. A missing URL becomes
    ``about:blank``; whitespace in a URL is percent-encoded.

    The manifest lists the ``name``, ``records`` and ``bytes`` of each file from a task attempt that Spark committed.
    It is written last, so orphaned files from a lost executor are never read.
    """
    storage = Storage(pages.sparkSession)
    if storage.exists(output_dir):
        raise FileExistsError(output_dir)
    output_dir = storage.qualify(output_dir)
    storage.touch(join(output_dir, STARTED_MARKER))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_size(byte_sizes(batch["data"]))
        )
        for entry in write_files(
            (row for sub_batch in sub_batches for row in sub_batch.to_pylist()),
            output_dir,
            file_bytes,
        ):
            yield pa.RecordBatch.from_pylist([entry])

    limit_arrow_batch_size(pages.sparkSession)
    chunks = _build_page_chunks(
        pages, captured_at or datetime.now(UTC), min_revisit_bytes, chunk_bytes
    )
    return materialise(
        chunks.mapInArrow(write_partition, "name string, records bigint, bytes bigint"),
        join(output_dir, MANIFEST),
    )


def list_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each archive's ``path``, from the manifest if this library wrote the directory, otherwise by listing it."""
    storage = Storage(spark)
    if storage.exists(join(archive_dir, STARTED_MARKER)):
        manifest = spark.read.parquet(join(archive_dir, MANIFEST))
        return manifest.select(
            F.concat(F.lit(f"{storage.qualify(archive_dir)}/"), "name").alias("path")
        )
    return create_local_df(
        spark, zip(storage.glob(join(archive_dir, "*.{warc,warc.gz}"))), "path string"
    )


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all record payloads from the files in the ``path`` column as ``CHUNK_SCHEMA`` rows, one task per file.

    ``running_digest`` is the base32 SHA-1 of the payload up to the end of the chunk. A record's last chunk, emitted
    even for an empty payload, holds the WARC ``headers`` (with lowercase names) and the ``http_head``. The read fails
    if a file is truncated or a payload does not match its declared SHA-1.
    """
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for chunk in read_file(uri, chunk_bytes):
                rows.append(chunk)
                buffered_bytes += len(chunk["data"])
                if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        files.select("path")
        .repartition(max(files.count(), 1))
        .mapInArrow(read_partition, schema)
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record: ``record_id``, ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``.

    A revisit gets the size and digest of its response's payload, and that response's page id as ``refers_to``. All
    three are null if the response is missing from ``chunks``.
    """
    headers = F.col("headers")
    records = materialise(
        chunks.filter("is_last").select(
            "record_id",
            headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            "record_type",
            (F.col("offset") + F.octet_length("data")).alias("payload_bytes"),
            F.col("running_digest").alias("payload_digest"),
            headers["warc-refers-to"].alias("response_id"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit).drop("response_id")
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = non_revisits.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_cols
    ).distinct()
    revisits = join_lookup(
        records.filter(is_revisit).drop(*payload_cols),
        materialise(responses),
        ["response_id"],
    )
    return non_revisits.unionByName(
        revisits.drop("response_id"), allowMissingColumns=True
    )
