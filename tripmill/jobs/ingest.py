"""Load published monthly files directly into a lake as gzip-compressed Parquet.

A month is written only if its file is readable and every record is valid; otherwise its existing data is unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.feeds import DELIVERY_COLUMNS, DELIVERY_DDL, Delivery, get_feed
from tripmill.frames import collect_metadata_rows, create_local_df
from tripmill.jobs.store import store_files
from tripmill.operators.records import CsvText
from tripmill.plans.backfill import (
    DEFAULT_MONTHS,
    DEFAULT_SERVICE,
    build_backfill_steps,
    get_requested_months,
)
from tripmill.plans.freshness import with_freshness
from tripmill.plans.layout import PUBLISHED_FILE
from tripmill.sources.csv_files import CsvFile, published_files
from tripmill.sources.fetch import DEFAULT_RETRIES, RetryPolicy, without_missing
from tripmill.sources.intake import Verdict, take_in, verdict_table
from tripmill.sources.lake import Lake
from tripmill.sources.tables import read_parquet_or_empty
from tripmill.storage import join

logger = logging.getLogger(__name__)

LEDGER_DDL = "load_id bigint, source_url string, started_at timestamp_ntz, finished_at timestamp_ntz, outcome string"
REQUEST_DDL = "request_id bigint, color string, file_year int, month_list array<int>"


def _write_valid_files(
    text: CsvText, results: Sequence[Verdict], lake: Lake
) -> list[Verdict]:
    """Write the valid files and return all results, setting each valid file's ``record_count`` from the lake."""
    valid_files = {
        result.file_id: result.delivery for result in results if result.sound
    }
    store_files(text, valid_files, lake, checked=True, compression="gzip")
    row_counts = lake.row_counts(list(valid_files.values()))
    for delivery, row_count in row_counts.items():
        logger.info(
            "%s: stored %d rows of %s",
            delivery,
            row_count,
            get_feed(delivery.service_type).schema.simpleString(),
        )
    return [
        (
            replace(result, record_count=row_counts[result.delivery])
            if result.sound
            else result
        )
        for result in results
    ]


def _load_files(
    files: Sequence[CsvFile], lake: Lake, policy: RetryPolicy
) -> list[Verdict]:
    with take_in(lake.spark, files, policy) as (text, results):
        return _write_valid_files(text, results, lake)


def load_months(
    source: str,
    lake: Lake,
    deliveries: Iterable[Delivery],
    policy: RetryPolicy = DEFAULT_RETRIES,
) -> DataFrame:
    """Fetch and load each delivery independently, and report its status, row count and column types."""
    report_rows = [
        (
            *result.delivery,
            result.status,
            result.record_count,
            result.problem,
            get_feed(result.delivery.service_type).ddl,
        )
        for result in _load_files(published_files(source, deliveries), lake, policy)
    ]
    report_ddl = f"{DELIVERY_DDL}, status string, row_count bigint, problem string, column_types string"
    return create_local_df(lake.spark, report_rows, report_ddl)


def load_month(
    source: str, lake: Lake, year: int, month: int, colour: str = DEFAULT_SERVICE
) -> DataFrame:
    """Fetch and load one month."""
    return load_months(source, lake, [Delivery(colour, year, month)])


def run_backfills(
    source: str,
    lake: Lake,
    requests_df: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRIES,
) -> DataFrame:
    """Run a batch of backfill requests and report every step of each.

    Each month is fetched and validated once, even if it is requested multiple times. It is written only if at
    least one request reaches that month without a failure.
    """
    available_df = without_missing(
        get_requested_months(requests_df), source, PUBLISHED_FILE.path_column()
    )
    deliveries = sorted(Delivery(*row) for row in collect_metadata_rows(available_df))
    with take_in(lake.spark, published_files(source, deliveries), policy) as (
        text,
        results,
    ):
        steps_df = build_backfill_steps(requests_df, verdict_table(lake.spark, results))
        loadable_df = (
            steps_df.filter("status = 'loaded'").select(*DELIVERY_COLUMNS).distinct()
        )
        deliveries_to_load = {
            Delivery(*row) for row in collect_metadata_rows(loadable_df)
        }
        loaded_results = _write_valid_files(
            text,
            [result for result in results if result.delivery in deliveries_to_load],
            lake,
        )
    rejected_results = [result for result in results if not result.sound]
    return build_backfill_steps(
        requests_df, verdict_table(lake.spark, loaded_results + rejected_results)
    )


def backfill(
    source: str,
    lake: Lake,
    year: int,
    months: Sequence[int] = DEFAULT_MONTHS,
    colour: str = DEFAULT_SERVICE,
) -> DataFrame:
    """Load a year's months in the given order, stopping at the first missing or failed month."""
    return run_backfills(
        source,
        lake,
        create_local_df(lake.spark, [(1, colour, year, list(months))], REQUEST_DDL),
    )


def load_due_files(
    files: DataFrame,
    lake: Lake,
    ledger_path: str,
    now: datetime,
    ttl: timedelta = timedelta(days=1),
    mirror: str | None = None,
    policy: RetryPolicy = DEFAULT_RETRIES,
) -> DataFrame:
    """Load the published ``files`` (one per month) that have no successful load within ``ttl``.

    Files are fetched from their ``source_url``, or from ``mirror`` if given. Outcomes are appended to the ledger
    with timestamp ``now`` only after the data is fully written, so an interrupted run can safely be rerun.
    """
    spark = lake.spark
    ledger_df = read_parquet_or_empty(spark, ledger_path, LEDGER_DDL)
    published_df = files.select("file_id", *DELIVERY_COLUMNS, "source_url")
    freshness_rows = collect_metadata_rows(
        with_freshness(published_df, ledger_df, now, ttl)
    )

    due_files = []
    for row in freshness_rows:
        delivery = Delivery(row.service_type, row.file_year, row.file_month)
        fetch_uri = (
            join(mirror, PUBLISHED_FILE.path(delivery)) if mirror else row.source_url
        )
        if row.due:
            due_files.append(CsvFile(row.file_id, delivery, fetch_uri))
    results_by_file_id = (
        {result.file_id: result for result in _load_files(due_files, lake, policy)}
        if due_files
        else {}
    )

    next_load_id = (ledger_df.agg(F.max("load_id")).first()[0] or 0) + 1
    ledger_rows, report_rows = [], []
    for file_id, *delivery, source_url, last_ok_at, _ in freshness_rows:
        status, rows_loaded = "skipped", 0
        if result := results_by_file_id.get(file_id):
            status, rows_loaded = (
                ("loaded", result.record_count) if result.sound else ("failed", 0)
            )
            ledger_rows.append(
                (
                    next_load_id + len(ledger_rows),
                    source_url,
                    now,
                    now,
                    "ok" if result.sound else "failed",
                )
            )
        report_rows.append((file_id, *delivery, last_ok_at, status, rows_loaded))
    if ledger_rows:
        create_local_df(spark, ledger_rows, LEDGER_DDL).coalesce(1).write.parquet(
            ledger_path, "append"
        )
    report_ddl = f"file_id bigint, {DELIVERY_DDL}, last_ok_at timestamp_ntz, status string, rows_loaded bigint"
    return create_local_df(spark, report_rows, report_ddl)
