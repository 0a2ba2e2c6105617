"""Compute the monthly revenue report and write it to a file, a warehouse table or an incremental summary table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmill.feeds import GREEN, METERED_SERVICES, YELLOW, Delivery, Feed
from tripmill.frames import run_concurrently
from tripmill.jobs.convert import (
    build_conversion_report,
    convert_months,
    get_loaded_months,
)
from tripmill.jobs.download import copy_to_raw_zone
from tripmill.operators.harmonise import TaggedFeed, harmonise
from tripmill.plans.layout import enumerate_deliveries
from tripmill.reports.monthly import (
    REPORT_KEYS,
    TOTALS_DDL,
    build_report_from_totals,
    aggregate_revenue_totals,
)
from tripmill.sinks.summary_table import SummaryTable, read_summary
from tripmill.sinks.warehouse import CATALOG, Warehouse
from tripmill.sources.fetch import DEFAULT_RETRIES, FetchError, RetryPolicy
from tripmill.sources.lake import Lake
from tripmill.sources.patterns import read_shared_columns
from tripmill.sources.tables import TripSource, read_metered_trips
from tripmill.sources.transfer import UNREACHABLE

logger = logging.getLogger(__name__)


def _read_trips(
    spark: SparkSession, input_green: str, input_yellow: str, year: int | None
) -> DataFrame:
    paths = {GREEN: input_green, YELLOW: input_yellow}

    def read_feed(feed: Feed) -> TaggedFeed:
        return TaggedFeed.of(feed, read_shared_columns(spark, feed, paths[feed], year))

    return harmonise(run_concurrently(spark, read_feed, paths))


def _save_report(
    trips: DataFrame, write_report: Callable[[DataFrame], None]
) -> dict[str, int]:
    """Write the report as one partition and return trip counts per service, observed to avoid a second scan.

    The report has one row per zone and month, so a single task can write it. Unlike ``coalesce``,
    ``repartition`` keeps the upstream aggregation parallel.
    """
    observation = Observation()
    metrics = [
        F.expr(f"sum(IF(service_type = '{service}', trip_count, 0)) AS {service}")
        for service in METERED_SERVICES
    ]
    write_report(
        build_report_from_totals(
            aggregate_revenue_totals(trips)
            .repartition(1)
            .observe(observation, *metrics)
        )
    )
    trips_per_service = {
        service: observation.get[service] or 0 for service in METERED_SERVICES
    }
    logger.info("trips per service: %s", trips_per_service)
    return trips_per_service


def _make_parquet_writer(path: str) -> Callable[[DataFrame], None]:
    return lambda report: report.write.parquet(path, "overwrite")


def report_to_parquet(
    spark: SparkSession,
    input_green: str,
    input_yellow: str,
    output: str,
    year: int | None = None,
) -> dict[str, int]:
    """Overwrite ``output`` with the report as a single Parquet file and return trip counts per service.

    Inputs are Parquet directories or globs such as ``pq/green/2020/*``. Column types may vary between months, but
    each partition must be complete and have all shared columns. ``year`` filters by delivery year.
    """
    return _save_report(
        _read_trips(spark, input_green, input_yellow, year),
        _make_parquet_writer(output),
    )


def report_to_warehouse(
    spark: SparkSession,
    input_green: str,
    input_yellow: str,
    table: str,
    year: int | None = None,
    warehouse: Warehouse = CATALOG,
) -> dict[str, int]:
    """Like ``report_to_parquet``, but create a warehouse table. Fails without changes if the table already exists."""
    return _save_report(
        _read_trips(spark, input_green, input_yellow, year),
        partial(warehouse.create, table=table),
    )


def run_revenue_pipeline(
    spark: SparkSession,
    years: Sequence[int],
    source: str,
    raw_root: str,
    lake_root: str,
    report_path: str,
    retry_policy: RetryPolicy = DEFAULT_RETRIES,
) -> DataFrame:
    """Download files to the raw zone, load them into the lake and write the report. Returns each month's status.

    Unpublished or unreadable months are skipped. An unreachable month may still exist, so it fails the job
    before the lake or the report is modified. Every stage overwrites its own output, so the pipeline is safe
    to rerun after an interruption at any point.
    """
    lake = Lake(spark, lake_root)
    deliveries = enumerate_deliveries(METERED_SERVICES, years)
    downloads = copy_to_raw_zone(
        spark, deliveries, source, raw_root, stop_at_gap=False, policy=retry_policy
    )
    if unreachable := [
        str(delivery) for delivery, status in downloads.items() if status == UNREACHABLE
    ]:
        raise FetchError(f"could not fetch {', '.join(unreachable)}")
    copied = [delivery for delivery, status in downloads.items() if status == "copied"]
    statuses = downloads | convert_months(raw_root, lake, copied, files_per_month=None)
    _save_report(
        read_metered_trips(lake, get_loaded_months(statuses)),
        _make_parquet_writer(report_path),
    )
    return build_conversion_report(lake, statuses)


def merge_increment(
    source: TripSource, deliveries: Iterable[Delivery], path: str
) -> list[Delivery]:
    """Merge new deliveries into the report at ``path`` without reading other trips. Returns the new deliveries.

    The list of processed deliveries is committed together with the totals, so they are skipped on a rerun.
    """
    table = SummaryTable(source.spark, path, TOTALS_DDL, "revenue_month")
    processed = {Delivery(*entry) for entry in table.progress or ()}
    pending = sorted(set(deliveries) - processed)
    if pending:
        table.accumulate(
            aggregate_revenue_totals(read_metered_trips(source, pending)),
            REPORT_KEYS,
            sorted(processed.union(pending)),
        )
    return pending


def read_stored_report(spark: SparkSession, path: str) -> DataFrame:
    """Build the report, including ``trip_count``, from totals maintained by incremental or streaming jobs."""
    return build_report_from_totals(read_summary(spark, path, TOTALS_DDL), "trip_count")
