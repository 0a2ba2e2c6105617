"""Jobs that read a directory of tables and return the results they wrote.

Each job writes to ``output`` or ``table``, defaulting to a new directory or database in shared storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.feeds import (
    DELIVERY_COLUMNS,
    GREEN,
    METERED_FEEDS,
    YELLOW,
    Delivery,
    Period,
)
from tripmill.frames import run_concurrently, union_all
from tripmill.functions.money import money_sum
from tripmill.jobs import quarantine, republish, resume, revenue, warehouse
from tripmill.operators.records import CsvText
from tripmill.reports.monthly import monthly_revenue
from tripmill.sinks.warehouse import scratch_database
from tripmill.sources.lake import Lake
from tripmill.sources.tables import Tables
from tripmill.storage import scratch_path


def _list_metered_deliveries(tables: Tables) -> list[Delivery]:
    feed_periods = zip(
        METERED_FEEDS,
        run_concurrently(tables.spark, tables.periods, METERED_FEEDS),
        strict=True,
    )
    return [
        Delivery(feed.service, *period)
        for feed, periods in feed_periods
        for period in periods
    ]


def revenue_report_to_parquet(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the monthly revenue report as one Parquet file."""
    tables = Tables(spark, folder)
    output = output or scratch_path(spark, "report")
    revenue.report_to_parquet(
        spark, tables.path(GREEN.table), tables.path(YELLOW.table), output
    )
    return spark.read.parquet(output)


def revenue_report_to_warehouse(
    spark: SparkSession, folder: str, database: str | None = None
) -> DataFrame:
    """Create a ``revenue_<year>`` report table for each delivery year."""
    tables, database = Tables(spark, folder), database or scratch_database(spark)

    def create_report_table(year: int) -> DataFrame:
        table = f"{database}.revenue_{year}"
        revenue.report_to_warehouse(
            spark, tables.path(GREEN.table), tables.path(YELLOW.table), table, year
        )
        return spark.table(table).select(F.lit(year).alias("report_year"), "*")

    years = sorted(
        {delivery.file_year for delivery in _list_metered_deliveries(tables)}
    )
    if not years:
        return monthly_revenue(tables.trips()).select(
            F.lit(None).cast("int").alias("report_year"), "*"
        )
    return union_all(run_concurrently(spark, create_report_table, years))


def merge_revenue_increments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_increment: Period = (2021, 10),
) -> DataFrame:
    """Backfill the report from deliveries before ``first_increment``, then merge the rest one month at a time."""
    tables = Tables(spark, folder)
    output = output or scratch_path(spark, "report")
    deliveries = _list_metered_deliveries(tables)
    revenue.merge_increment(
        tables, [d for d in deliveries if d.period < first_increment], output
    )
    for period in sorted({d.period for d in deliveries if d.period >= first_increment}):
        revenue.merge_increment(
            tables, [d for d in deliveries if d.period == period], output
        )
    return revenue.read_stored_report(spark, output)


def lake_to_warehouse(
    spark: SparkSession, folder: str, table: str | None = None
) -> DataFrame:
    """Append every yellow delivery to a warehouse table, with missing passenger counts filled in."""
    tables = Tables(spark, folder)
    if table is None:
        table = f"{scratch_database(spark)}.yellow_trips"
        spark.catalog.createTable(
            table, source="parquet", schema=YELLOW.delivered_schema
        )
    warehouse.append_deliveries(tables, YELLOW.service, tables.periods(YELLOW), table)
    return spark.table(table)


def merge_new_trips_into_warehouse(
    spark: SparkSession, folder: str, table: str | None = None
) -> DataFrame:
    """Merge all deliveries into a deduplicated warehouse table and return audit counts covering every source row."""
    tables = Tables(spark, folder)
    return warehouse.merge_deliveries(
        tables,
        _list_metered_deliveries(tables),
        table or f"{scratch_database(spark)}.trips",
    )


def quarantine_bad_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write valid raw records to typed tables and return the invalid ones with their rejection reasons."""
    return quarantine.quarantine_invalid_records(
        Tables(spark, folder).csv_text(), output or scratch_path(spark, "records")
    )


def trip_rule_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine trips that fail validation and count failures per rule and delivery."""
    tables = Tables(spark, folder)
    return quarantine.quarantine_invalid_trips(
        tables.trips(), tables.zones(), output or scratch_path(spark, "trips")
    )
