"""Commands that compute reports, audits and models."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tripmill.cli.options import (
    MONTHS_OPTION,
    SOURCE_OPTION,
    TABLES_OPTION,
    WAREHOUSE_OPTIONS,
    YEARS_OPTION,
    CommandGroup,
    build_lake,
    lake_options,
    find_metered_deliveries,
    option,
    required_option,
    build_warehouse,
)
from tripmill.frames import create_local_df
from tripmill.jobs import queries as job_queries
from tripmill.jobs import revenue
from tripmill.models import queries as model_queries
from tripmill.quality import queries as quality_queries
from tripmill.quality.lakes import audit_completeness
from tripmill.quality.profiles import describe
from tripmill.reports import queries as report_queries
from tripmill.sources.csv_files import read_csv
from tripmill.sources.lake import Lake
from tripmill.sources.listing import list_objects

commands = CommandGroup()

QUERIES = {
    name: query_fn
    for module in (report_queries, quality_queries, job_queries, model_queries)
    for name, query_fn in inspect.getmembers(module, inspect.isfunction)
    if query_fn.__module__ == module.__name__ and not name.startswith("_")
}
FEED_INPUTS = (
    required_option(
        "--input_green", "Parquet folder or pattern, such as pq/green/2020/*"
    ),
    required_option("--input_yellow", "Parquet folder or pattern"),
    option("--year", type=int, help="read this year's deliveries only"),
)


def _build_trip_counts_df(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return create_local_df(spark, counts.items(), "service_type string, count bigint")


@commands.taking(*FEED_INPUTS, required_option("--output", "folder to overwrite"))
def revenue_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write monthly revenue by zone and service as one Parquet file."""
    counts = revenue.report_to_parquet(
        spark, options.input_green, options.input_yellow, options.output, options.year
    )
    return _build_trip_counts_df(spark, counts)


@commands.taking(
    *FEED_INPUTS, required_option("--output", "table to create"), *WAREHOUSE_OPTIONS
)
def revenue_table(spark: SparkSession, options: Namespace) -> DataFrame:
    """Save monthly revenue by zone and service as a new warehouse table."""
    counts = revenue.report_to_warehouse(
        spark,
        options.input_green,
        options.input_yellow,
        options.output,
        options.year,
        build_warehouse(options),
    )
    return _build_trip_counts_df(spark, counts)


@commands.taking(
    *lake_options("folders"),
    MONTHS_OPTION,
    required_option("--report", "folder of the stored totals"),
)
def revenue_increment(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge new deliveries into a stored revenue report."""
    lake = build_lake(spark, options)
    revenue.merge_increment(
        lake, find_metered_deliveries(lake, options), options.report
    )
    return revenue.read_stored_report(spark, options.report)


@commands.taking(
    SOURCE_OPTION,
    YEARS_OPTION,
    required_option("--raw", "folder to hold the raw zone"),
    required_option("--lake", "root of the lake"),
    required_option("--report", "folder to overwrite"),
)
def files_to_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the end-to-end pipeline from source files to the revenue report."""
    return revenue.run_revenue_pipeline(
        spark, options.years, options.source, options.raw, options.lake, options.report
    )


@commands.taking(
    option("name", choices=QUERIES, metavar="name", help="one of the queries below"),
    TABLES_OPTION,
    option(
        "--output",
        help="for a query that stores something: its folder, table or database",
    ),
    epilog="\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    ),
)
def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report, audit, model or job over a directory of tables."""
    query_fn = QUERIES[options.name]
    if options.output is None:
        return query_fn(spark, options.tables)
    if {"output", "table", "database"}.isdisjoint(
        inspect.signature(query_fn).parameters
    ):
        raise SystemExit(
            f"{options.name} stores nothing; use --save to keep its result"
        )
    return query_fn(spark, options.tables, options.output)


@commands.taking(
    option("statement", help="SQL over the view trips_data"), TABLES_OPTION
)
def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run an ad hoc SQL query over the combined trips."""
    return report_queries.daily_revenue_by_sql(spark, options.tables, options.statement)


@commands.taking(option("path", help="CSV file or folder with headers, plain or gzip"))
def profile_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Infer the schema of arbitrary CSV data and profile its numeric columns."""
    df = read_csv(spark, options.path, infer_types=True)
    df.printSchema()
    return describe(df)


@commands.taking(
    required_option("--lake", "folder that holds pq/<service>/<year>/<month>")
)
def audit_lake(spark: SparkSession, options: Namespace) -> DataFrame:
    """Find month folders whose write never finished or left broken files."""
    return audit_completeness(list_objects(Lake(spark, options.lake)))
