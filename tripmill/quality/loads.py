"""Audits of download and chunked load logs. Duplicate log rows are counted once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.feeds import DELIVERY_COLUMNS
from tripmill.frames import summarise_with_persistence
from tripmill.functions.values import array_sum
from tripmill.operators.coverage import (
    RECORD,
    build_chunk_boundary_events,
    compute_chunk_coverage,
)
from tripmill.operators.expiry import with_serving_event
from tripmill.operators.joins import join_lookup
from tripmill.operators.records import CsvText
from tripmill.plans.versions import current_files

# Predicates that classify records by the number of committed chunks covering them.
RECORD_COUNTS = {
    "record_count": "depth >= 0",
    "never_loaded": "depth = 0",
    "loaded_once": "depth = 1",
    "loaded_again": "depth > 1",
}


def check_download_sizes(fetch_log: DataFrame) -> DataFrame:
    """Compare the bytes received by each download attempt with its Content-Length."""
    return (
        fetch_log.select(
            "attempt_id",
            "content_length",
            array_sum("block_sizes").alias("bytes_received"),
        )
        .distinct()
        .selectExpr(
            "*",
            """
            CASE
                WHEN bytes_received = content_length THEN 'complete'
                WHEN bytes_received < content_length THEN 'short'
                WHEN bytes_received > content_length THEN 'long'
                ELSE 'unknown'
            END AS verdict
            """,
        )
    )


def summarise_retry_outcomes(fetch_log: DataFrame, max_retries: int = 3) -> DataFrame:
    """Count each URL's calls by outcome under the retry limit, and the calls that exceeded the limit.

    A call's outcome depends only on its allowed attempts and on whether there is one more. Spark drops later
    attempts before the shuffle, so a call with runaway retries does not cause skew.
    """
    max_attempts = max_retries + 1
    attempt_window = Window.partitionBy("call_id").orderBy("attempted_at", "attempt_id")
    calls = (
        fetch_log.select(
            "call_id", "attempted_at", "attempt_id", "source_url", "http_status"
        )
        .distinct()
        .withColumn("try_no", F.row_number().over(attempt_window))
        .filter(F.col("try_no") <= max_attempts + 1)
        .groupBy("call_id")
        .agg(
            F.min_by("source_url", "try_no").alias("source_url"),
            F.count("*").alias("tries"),
            F.expr(
                f"min(try_no) FILTER (WHERE http_status = 200 AND try_no <= {max_attempts}) AS first_success"
            ),
        )
    )
    return calls.groupBy("source_url").agg(
        F.expr("count(*) AS call_count"),
        F.expr("count_if(first_success = 1) AS first_try"),
        F.expr("count_if(first_success > 1) AS after_retry"),
        F.expr(
            f"count_if(first_success IS NULL AND tries >= {max_attempts}) AS exhausted"
        ),
        F.expr(
            f"count_if(first_success IS NULL AND tries < {max_attempts}) AS abandoned"
        ),
        F.expr(f"count_if(tries > {max_attempts}) AS over_limit"),
    )


def find_redundant_fetches(
    fetch_log: DataFrame, cache_ttl: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return all successful downloads, flagging those a cache could have served from an earlier download."""
    downloads = fetch_log.filter("http_status = 200").select(
        "attempt_id", "source_url", "attempted_at"
    )
    annotated = with_serving_event(
        downloads, "source_url", "attempted_at", "attempt_id", cache_ttl
    )
    return annotated.selectExpr(
        *downloads.columns, "served_by <> attempt_id AS redundant", "served_by"
    )


def reconcile_chunks(csv_text: CsvText, chunks: DataFrame) -> DataFrame:
    """Count, per file, the records that committed chunks missed or reloaded, and the chunks with wrong row counts."""
    committed = chunks.filter("committed_at IS NOT NULL")
    # Aggregate records per file under a null line id, keeping chunk boundary events as separate rows.
    coverage = (
        compute_chunk_coverage(csv_text.records(), committed)
        .groupBy(
            "file_id",
            "event",
            F.expr(f"IF(event = {RECORD}, NULL, line_id) AS line_id"),
        )
        .agg(
            F.max("records_so_far").alias("records_so_far"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in RECORD_COUNTS.items()
            ),
        )
    )
    return summarise_with_persistence(
        coverage, lambda persisted: _reconcile(csv_text.files, committed, persisted)
    )


def _reconcile(
    files: DataFrame, committed: DataFrame, coverage: DataFrame
) -> DataFrame:
    # A chunk's record count is the running count at its end minus that at its start. The event supplies the sign.
    boundary_counts = join_lookup(
        build_chunk_boundary_events(committed),
        coverage,
        ["file_id", "event", "line_id"],
    )
    chunk_stats = (
        boundary_counts.unionByName(committed, allowMissingColumns=True)
        .groupBy("file_id", "chunk_id", "rows_written")
        .agg(F.expr("coalesce(sum(event * records_so_far), 0) AS covered"))
        .groupBy("file_id")
        .agg(
            F.sum("rows_written").alias("rows_claimed"),
            F.expr("count_if(rows_written IS DISTINCT FROM covered) AS wrong_chunks"),
        )
    )
    record_stats = coverage.filter(F.col("event") == RECORD).select(
        "file_id", *RECORD_COUNTS
    )
    return (
        files.select("file_id")
        .join(record_stats, "file_id", "left")
        .join(chunk_stats, "file_id", "left")
        .fillna(0)
    )


def stale_months(csv_text: CsvText, ledger: DataFrame) -> DataFrame:
    """Check each month's latest successful load against its current file version, and report the record count.

    A month is ``never_loaded``, ``stale`` if it was republished after that load started, or otherwise ``current``.
    """
    load_stats = ledger.groupBy("source_url").agg(
        F.expr("max(started_at) FILTER (WHERE outcome = 'ok') AS last_ok_started_at"),
        F.expr("count_if(outcome = 'failed') AS failed_loads"),
        F.expr("count_if(outcome IS NULL) AS stopped_loads"),
    )
    current_versions = CsvText(
        current_files(csv_text.files), csv_text.lines
    ).counted_files()
    return current_versions.join(load_stats, "source_url", "left").selectExpr(
        *DELIVERY_COLUMNS,
        "published_at",
        "last_ok_started_at",
        """
        CASE
            WHEN last_ok_started_at IS NULL THEN 'never_loaded'
            WHEN last_ok_started_at < published_at THEN 'stale'
            ELSE 'current'
        END AS status
        """,
        "record_count",
        "coalesce(failed_loads, 0) AS failed_loads",
        "coalesce(stopped_loads, 0) AS stopped_loads",
    )
