"""Streaming commands. Without ``--interval``, they process all available input and then show the stored output."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmill.cli.options import CommandGroup, option, required_option
from tripmill.feeds import FOR_HIRE, YELLOW
from tripmill.jobs.revenue import read_stored_report
from tripmill.plans.versions import current_files
from tripmill.sources.csv_files import LINES_DDL
from tripmill.streaming import loads, summaries
from tripmill.streaming.runtime import StreamConfig, read_feed, read_landing, read_trips

commands = CommandGroup()

LANDING_OPTION = required_option("--landing", "folder in which Parquet files land")
FEED_LANDING_OPTIONS = (
    required_option("--yellow", "landing folder of yellow trips"),
    required_option("--green", "landing folder of green trips"),
)
RUN_OPTIONS = (
    required_option("--output", "folder to keep current"),
    required_option("--checkpoint", "folder for the stream's progress"),
    option(
        "--interval",
        help="keep running and look for input this often, such as '5 minutes'",
    ),
    option("--files-per-batch", type=int),
)


def _run_stream(
    job: Callable[..., StreamingQuery], options: Namespace, *inputs: DataFrame
) -> str:
    job(
        *inputs, options.output, StreamConfig(options.checkpoint, options.interval)
    ).awaitTermination()
    return options.output


def _trips(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_trips(spark, options.yellow, options.green, options.files_per_batch)


@commands.taking(
    LANDING_OPTION,
    required_option("--files", "Parquet table of the published file versions"),
    *RUN_OPTIONS,
)
def stream_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Parse raw CSV lines, append valid records to a typed lake and quarantine invalid ones."""
    lines = read_landing(spark, options.landing, LINES_DDL, options.files_per_batch)
    files = current_files(spark.read.parquet(options.files))
    return loads.read_ingestion_counts(
        spark, _run_stream(loads.ingest_csv_lines, options, lines, files)
    )


@commands.taking(LANDING_OPTION, *RUN_OPTIONS)
def stream_clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load yellow trips, dropping zero-passenger trips and recording audit metrics."""
    trips = read_feed(spark, options.landing, YELLOW, options.files_per_batch)
    return loads.read_cleaning_audit(
        spark, _run_stream(loads.load_cleaned, options, trips)
    )


@commands.taking(LANDING_OPTION, *RUN_OPTIONS)
def stream_distinct(spark: SparkSession, options: Namespace) -> DataFrame:
    """Deduplicate for-hire rides."""
    rides = read_feed(spark, options.landing, FOR_HIRE, options.files_per_batch)
    return loads.read_deduplicated_rides(
        spark, _run_stream(loads.deduplicate_rides, options, rides)
    )


@commands.taking(*FEED_LANDING_OPTIONS, *RUN_OPTIONS)
def stream_revenue(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update the monthly revenue report."""
    return read_stored_report(
        spark,
        _run_stream(summaries.track_monthly_revenue, options, _trips(spark, options)),
    )


@commands.taking(*FEED_LANDING_OPTIONS, *RUN_OPTIONS)
def stream_close(spark: SparkSession, options: Namespace) -> DataFrame:
    """Close revenue months and record late-arriving trips as adjustments."""
    return summaries.read_closed_months(
        spark, _run_stream(summaries.close_months, options, _trips(spark, options))
    )


@commands.taking(
    *FEED_LANDING_OPTIONS,
    required_option("--zones", "Parquet zone lookup"),
    *RUN_OPTIONS,
)
def stream_demand(spark: SparkSession, options: Namespace) -> DataFrame:
    """Track pickups and revenue per borough over a one-hour sliding window."""
    zones = spark.read.parquet(options.zones)
    return summaries.read_borough_demand(
        spark,
        _run_stream(
            summaries.track_borough_demand, options, _trips(spark, options), zones
        ),
    )


@commands.taking(LANDING_OPTION, *RUN_OPTIONS)
def stream_spells(spark: SparkSession, options: Namespace) -> DataFrame:
    """Group each zone's yellow pickups into sessions of continuous activity."""
    trips = read_feed(
        spark, options.landing, YELLOW, options.files_per_batch
    ).withColumnsRenamed(YELLOW.renames)
    return summaries.read_busy_sessions(
        spark, _run_stream(summaries.track_busy_spells, options, trips)
    )
