"""Entry points that run the audits and profiles over a folder of tables.

Queries that write data take an ``output`` path, which defaults to a new folder in shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.feeds import DELIVERY_COLUMNS
from tripmill.operators.harmonise import union_on_all_columns
from tripmill.quality import deliveries, lakes, loads, profiles, trips
from tripmill.sources.tables import Tables, read_parquet_or_empty
from tripmill.storage import join, scratch_path


def missing_and_zero_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and zero values in every shared column of every delivery."""
    return deliveries.audit_missing_and_zero_values(Tables(spark, folder).trips())


def month_coverage(
    spark: SparkSession, folder: str, years: Sequence[int] = (2020, 2021)
) -> DataFrame:
    """Report missing deliveries and each delivery's volume relative to the previous month."""
    return deliveries.month_coverage(Tables(spark, folder).rides(), years)


def out_of_period_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Report the trips and revenue in each delivery that belong to other months."""
    return deliveries.out_of_period_trips(Tables(spark, folder).trips())


def cleaning_policy_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each passenger-count cleaning policy would change the monthly metrics."""
    return deliveries.cleaning_policy_impact(Tables(spark, folder).trips())


def repeated_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate trips and the excess revenue they add."""
    return trips.find_duplicate_trips(Tables(spark, folder).trips())


def total_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, by delivery and vendor."""
    return trips.total_amount_reconciliation(
        union_on_all_columns(Tables(spark, folder).feeds())
    )


def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match refunds to the charges they reverse and count unmatched refunds."""
    return trips.match_refunds(Tables(spark, folder).trips())


def unknown_zone_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find zone ids that trips reference but that are missing from the lookup table."""
    tables = Tables(spark, folder)
    return trips.unknown_zone_audit(tables.rides(), tables.zones())


def fare_outliers_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    return trips.fare_outliers_by_route(Tables(spark, folder).trips())


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics for every numeric column of both feeds."""
    return profiles.numeric_profile(Tables(spark, folder).feeds())


def approx_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles and p99 for the floating-point columns of both feeds."""
    return profiles.approx_numeric_profile(Tables(spark, folder).feeds())


def fare_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in the fare and distance distributions between consecutive deliveries."""
    return profiles.compute_distribution_drift(Tables(spark, folder).trips())


def download_size_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the bytes received by each download attempt with its Content-Length."""
    return loads.check_download_sizes(Tables(spark, folder)["fetch_log"])


def fetch_retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise download call outcomes per URL under a limit of three retries."""
    return loads.summarise_retry_outcomes(Tables(spark, folder)["fetch_log"])


def redundant_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Flag downloads that a cache with a one-day TTL would have avoided."""
    return loads.find_redundant_fetches(Tables(spark, folder)["fetch_log"])


def chunk_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each file's records with the chunk commit log to find lost, duplicated or miscounted rows."""
    tables = Tables(spark, folder)
    return loads.reconcile_chunks(tables.csv_text(), tables["chunk_commits"])


def stale_months(spark: SparkSession, folder: str) -> DataFrame:
    """Flag published months that were never loaded or have been republished since their last load."""
    tables = Tables(spark, folder)
    return loads.stale_months(tables.csv_text(), tables["load_ledger"])


def lake_compaction_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find month folders worth compacting, using only the storage listing."""
    return lakes.find_compaction_candidates(Tables(spark, folder)["lake_objects"])


def lake_completeness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Month folders whose write never finished or left broken files."""
    return lakes.audit_completeness(Tables(spark, folder)["lake_objects"])
