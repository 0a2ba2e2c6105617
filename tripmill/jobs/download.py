"""Copy published monthly files, byte for byte, into the raw zone."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.feeds import DELIVERY_DDL, Delivery
from tripmill.frames import create_local_df
from tripmill.plans.layout import PUBLISHED_FILE, RAW_FILE, enumerate_deliveries
from tripmill.sources import transfer
from tripmill.sources.csv_files import (
    DAMAGED_ARCHIVE,
    CsvFile,
    scan_intact,
    summarise_files,
)
from tripmill.sources.fetch import DEFAULT_RETRIES, RetryPolicy, transfer_files
from tripmill.storage import WorkFolder, join

logger = logging.getLogger(__name__)


def copy_to_raw_zone(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    source: str,
    target: str,
    stop_at_gap: bool = True,
    policy: RetryPolicy = DEFAULT_RETRIES,
) -> dict[Delivery, str]:
    """Copy the deliveries in parallel and return the status of each.

    A month is ``copied``, ``missing`` if it is not found at the source, or ``unreachable`` if all attempts failed.
    With ``stop_at_gap``, a failure marks the later months of that service and year as ``not_run``. Files are
    therefore staged, and promoted to their final paths only once all downloads finish and no earlier month has failed.
    """
    failures: dict[Delivery, str] = {}

    def get_status(delivery: Delivery) -> str:
        earlier_deliveries = (
            delivery._replace(file_month=month)
            for month in range(1, delivery.file_month)
        )
        if stop_at_gap and not failures.keys().isdisjoint(earlier_deliveries):
            return "not_run"
        return failures.get(delivery, "copied")

    def run_step(
        action: Callable[[str, str], None],
        from_paths: dict[Delivery, str],
        to_paths: dict[Delivery, str],
    ) -> None:
        pending = [
            delivery for delivery in deliveries if get_status(delivery) == "copied"
        ]
        results = transfer_files(
            spark,
            action,
            [(from_paths[delivery], to_paths[delivery]) for delivery in pending],
            policy,
        )
        for delivery, result in zip(pending, results, strict=True):
            if not result.ok:
                logger.warning("%s is skipped: %s", delivery, result.error)
                failures[delivery] = (
                    result.status
                    if from_paths is source_paths
                    else transfer.UNREACHABLE
                )

    with WorkFolder(spark, "_incoming", parent=target) as staging_dir:
        source_paths = {
            delivery: join(source, PUBLISHED_FILE.path(delivery))
            for delivery in deliveries
        }
        staging_paths = {
            delivery: join(staging_dir, PUBLISHED_FILE.path(delivery))
            for delivery in deliveries
        }
        if stop_at_gap:
            run_step(transfer.probe, source_paths, staging_paths)
        run_step(transfer.copy, source_paths, staging_paths)
        run_step(
            transfer.promote,
            staging_paths,
            {
                delivery: join(target, RAW_FILE.path(delivery))
                for delivery in deliveries
            },
        )
    return {delivery: get_status(delivery) for delivery in deliveries}


def download_years(
    spark: SparkSession,
    services: Iterable[str],
    years: Iterable[int],
    source: str,
    target: str,
    policy: RetryPolicy = DEFAULT_RETRIES,
) -> DataFrame:
    """Download each service and year up to its first unavailable month. Report every month's status and record count.

    Corrupt archives are still copied. They are reported with a null record count and the reason in ``problem``.
    """
    statuses = copy_to_raw_zone(
        spark, enumerate_deliveries(services, years), source, target, policy=policy
    )
    files = [
        CsvFile(file_id, delivery, join(target, RAW_FILE.path(delivery)))
        for file_id, delivery in enumerate(statuses)
    ]
    copied_files = [file for file in files if statuses[file.delivery] == "copied"]
    summaries, corrupt_file_ids = scan_intact(spark, copied_files, summarise_files)
    record_counts = {
        file.file_id: 0 for file in copied_files if file.file_id not in corrupt_file_ids
    }
    record_counts |= {
        file.file_id: file.record_count for summary in summaries for file in summary
    }

    def build_report_row(file_id: int, delivery: Delivery, _: str) -> tuple:
        paths = PUBLISHED_FILE.path(delivery), RAW_FILE.path(delivery)
        problem = DAMAGED_ARCHIVE if file_id in corrupt_file_ids else None
        return (
            *delivery,
            *paths,
            statuses[delivery],
            record_counts.get(file_id),
            problem,
        )

    columns_ddl = "source_path string, raw_path string, status string, record_count bigint, problem string"
    return create_local_df(
        spark,
        [build_report_row(*file) for file in files],
        f"{DELIVERY_DDL}, {columns_ddl}",
    )


def download_year(
    spark: SparkSession, service: str, year: int, source: str, target: str
) -> DataFrame:
    """Download one year of a service's monthly files, stopping at the first that cannot be fetched."""
    return download_years(spark, [service], [year], source, target)
