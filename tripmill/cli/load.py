"""Commands that load trips into the raw zone, the lake, a database or the warehouse."""

from __future__ import annotations

import os
from argparse import Namespace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmill.cli.options import (
    COLOUR_OPTION,
    MONTHS_OPTION,
    OVERWRITE_OPTION,
    SOURCE_OPTION,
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
from tripmill.feeds import METERED_SERVICES, SERVICES, Delivery, get_feed
from tripmill.frames import create_local_df
from tripmill.jobs import (
    any_csv,
    convert,
    database,
    evolve,
    ingest,
    maintain,
    repair,
    warehouse,
)
from tripmill.jobs.download import download_years
from tripmill.plans.backfill import DEFAULT_MONTHS
from tripmill.plans.versions import current_files
from tripmill.quality.files import DIALECTS
from tripmill.sinks.database import BATCH_ROWS, Database
from tripmill.sources.csv_files import files_at
from tripmill.sources.lake import SchemaDriftLake

commands = CommandGroup()

SERVICES_OPTION = option(
    "--services", choices=SERVICES, nargs="+", default=METERED_SERVICES
)
RAW_OPTION = required_option("--raw", "folder that holds raw/<service>/<year>/<month>")
DATABASE_OPTIONS = (
    option("--host", default="localhost"),
    option("--port", type=int, default=5432),
    option("--db", default="postgres"),
    option(
        "--jdbc-url",
        help="any JDBC database, in place of PostgreSQL at --host, --port and --db",
    ),
    option("--user"),
    option(
        "--password",
        help="default: the environment variable PGPASSWORD, which process listings do not show",
    ),
    option("--batch-rows", type=int, default=BATCH_ROWS),
    option("--connections", type=int, default=8),
)
CSV_INPUT_OPTIONS = (
    required_option(
        "--csv",
        "plain or gzip files with the same header, or folders of them",
        nargs="+",
    ),
    option(
        "--time-columns",
        nargs="+",
        default=(),
        help="columns that hold wall-clock times",
    ),
    required_option("--table_name", "name of the table"),
)


@commands.taking(SOURCE_OPTION, RAW_OPTION, SERVICES_OPTION, YEARS_OPTION)
def download(spark: SparkSession, options: Namespace) -> DataFrame:
    """Download monthly files to the raw zone, stopping each year at its first missing month."""
    return download_years(
        spark, options.services, options.years, options.source, options.raw
    )


@commands.taking(
    RAW_OPTION,
    required_option("--lake", "root of the lake"),
    SERVICES_OPTION,
    YEARS_OPTION,
    option(
        "--files-per-month",
        type=int,
        default=8,
        help="0 lets the number follow each month's size",
    ),
)
def raw_to_lake(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert the raw zone to a typed Parquet lake."""
    files_per_month = options.files_per_month or None
    return convert.raw_to_lake(
        spark,
        options.services,
        options.years,
        options.raw,
        options.lake,
        files_per_month,
    )


@commands.taking(
    RAW_OPTION,
    required_option("--lake", "root of the lake"),
    COLOUR_OPTION,
    MONTHS_OPTION,
)
def grow_lake(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load months from the raw zone with schema evolution, keeping undeclared columns."""
    return evolve.load_with_schema_evolution(
        spark, options.colour, options.months, options.raw, options.lake
    )


@commands.taking(
    required_option("--source", "storage address under which the monthly files lie"),
    required_option("--target", "folder to hold fhvhv/<year>/<month>"),
    option(
        "--files-per-month",
        type=int,
        default=24,
        help="0 lets the number follow each month's size",
    ),
    OVERWRITE_OPTION,
)
def convert_for_hire(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate the for-hire files strictly and convert them to Parquet."""
    files_per_month = options.files_per_month or None
    return convert.for_hire_to_parquet(
        spark, options.source, options.target, files_per_month, options.overwrite
    )


@commands.taking(
    required_option("--csv", "web or storage address of the lookup"),
    required_option("--target", "folder"),
    OVERWRITE_OPTION,
)
def convert_zones(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert the zone lookup from CSV to Parquet."""
    return convert.zones_to_parquet(
        spark, options.csv, options.target, options.overwrite
    )


@commands.taking(SOURCE_OPTION, *lake_options("objects"), COLOUR_OPTION, MONTHS_OPTION)
def web_to_lake(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch monthly source files and write each valid one as compressed Parquet."""
    deliveries = [Delivery(options.colour, *month) for month in options.months]
    return ingest.load_months(options.source, build_lake(spark, options), deliveries)


@commands.taking(
    SOURCE_OPTION,
    *lake_options("objects"),
    COLOUR_OPTION,
    required_option("--year", "delivery year", type=int),
    option(
        "--months", type=int, nargs="+", default=DEFAULT_MONTHS, help="in load order"
    ),
)
def backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill a year's months in order, stopping at the first failure."""
    return ingest.backfill(
        options.source,
        build_lake(spark, options),
        options.year,
        options.months,
        options.colour,
    )


@commands.taking(
    required_option("--files", "Parquet table of the published file versions"),
    required_option(
        "--ledger", "Parquet folder of earlier loads; outcomes are appended"
    ),
    *lake_options("folders"),
    option(
        "--now",
        type=datetime.fromisoformat,
        help="wall-clock time of the run (default: now)",
    ),
    option("--expiry-hours", type=float, default=24),
    option("--mirror", help="fetch from here instead of from each file's own address"),
)
def load_due(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the published months that have no recent successful load."""
    return ingest.load_due_files(
        current_files(spark.read.parquet(options.files)),
        build_lake(spark, options),
        options.ledger,
        options.now or datetime.now().replace(microsecond=0),
        timedelta(hours=options.expiry_hours),
        options.mirror,
    )


@commands.taking(
    required_option("--source", "root of the lake"),
    required_option("--target", "root of the copy"),
    option("--year", type=int, help="publish this year only"),
)
def publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish a lake to another storage location, preserving relative paths."""
    maintain.publish_lake(spark, options.source, options.target, options.year)
    return maintain.describe_lake(SchemaDriftLake(spark, options.target), options.year)


@commands.taking(
    *lake_options("folders"), option("--max-rows-per-file", type=int, default=1_000_000)
)
def compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact the small files in each monthly partition."""
    lake = build_lake(spark, options)
    maintain.compact_lake(lake, options.max_rows_per_file)
    return maintain.describe_lake(lake)


def build_database(options: Namespace) -> Database:
    url = (
        options.jdbc_url
        or f"jdbc:postgresql://{options.host}:{options.port}/{options.db}"
    )
    credentials = {
        "user": options.user,
        "password": options.password or os.environ.get("PGPASSWORD"),
    }
    properties = {name: value for name, value in credentials.items() if value}
    return Database(url, properties, options.batch_rows, options.connections)


@commands.taking(
    required_option("--url", "web or storage addresses of CSV files", nargs="+"),
    required_option("--table_name", "table to replace"),
    COLOUR_OPTION,
    option(
        "--drop-zero-passengers",
        action="store_true",
        help="clean and audit instead of numbering the rows",
    ),
    *DATABASE_OPTIONS,
)
def load_database(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite a database table with trips from CSV files."""
    job = (
        database.load_without_zero_passengers
        if options.drop_zero_passengers
        else database.load_with_positions
    )
    files = files_at(options.colour, options.url)
    return job(
        spark,
        files,
        build_database(options),
        options.table_name,
        get_feed(options.colour),
    )


@commands.taking(
    *CSV_INPUT_OPTIONS,
    required_option("--lake", "Parquet folder to replace"),
    *DATABASE_OPTIONS,
)
def load_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite a Parquet directory and a database table with records from arbitrary CSV files."""
    target = build_database(options)
    return any_csv.load_csv(
        spark,
        options.csv,
        options.time_columns,
        options.lake,
        target,
        options.table_name,
    )


@commands.taking(
    *CSV_INPUT_OPTIONS, option("--dialect", choices=DIALECTS, default="postgresql")
)
def define_table(spark: SparkSession, options: Namespace) -> DataFrame:
    """Generate the CREATE TABLE statement for arbitrary CSV files without loading them."""
    ddl = any_csv.create_table_statement(
        spark, options.csv, options.time_columns, options.table_name, options.dialect
    )
    return create_local_df(spark, [(ddl,)], "statement string")


@commands.taking(
    *lake_options("objects"),
    COLOUR_OPTION,
    MONTHS_OPTION,
    required_option("--table", "existing table"),
    option(
        "--with-delivery",
        action="store_true",
        help="the table also has file_year and file_month",
    ),
    *WAREHOUSE_OPTIONS,
)
def append_to_warehouse(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append deliveries to a warehouse table, filling missing passenger counts."""
    lake = build_lake(spark, options)
    target = build_warehouse(options)
    return warehouse.append_deliveries(
        lake,
        options.colour,
        options.months,
        options.table,
        target,
        options.with_delivery,
    )


@commands.taking(
    *lake_options("folders"),
    MONTHS_OPTION,
    required_option("--table", "catalog table, created if absent"),
)
def merge_into_warehouse(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge deliveries into a warehouse table, inserting only new trips."""
    lake = build_lake(spark, options)
    return warehouse.merge_deliveries(
        lake, find_metered_deliveries(lake, options), options.table
    )


@commands.taking(
    *lake_options("folders"),
    COLOUR_OPTION,
    required_option("--table", "catalog table with file_year and file_month"),
)
def repair_warehouse(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reload deliveries that differ between a warehouse table and the lake."""
    return repair.repair_from_lake(
        build_lake(spark, options), options.colour, options.table
    )
