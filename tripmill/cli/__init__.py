"""Command-line interface. Run with ``python -m tripmill <command> ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripmill.cli import analyse, load, stream


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmill", description="Load, check and analyse monthly taxi-trip feeds."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="also write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--fail-on",
        action="append",
        default=[],
        metavar="STATUS",
        help="exit with an error if any row of the result has this status, such as failed; may be repeated",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="command", required=True
    )
    for module in (load, analyse, stream):
        module.commands.add_to(subparsers)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command in the given session, printing and optionally saving its result."""
    result = options.command(spark, options)
    if options.save:
        result.write.parquet(options.save)
        result = spark.read.parquet(options.save)
    result.show(options.show, truncate=False)
    if options.fail_on and "status" in result.columns:
        if count := result.filter(result["status"].isin(options.fail_on)).count():
            raise SystemExit(
                f"rows with status {' or '.join(options.fail_on)}: {count}"
            )


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    with SparkSession.builder.appName("tripmill").getOrCreate() as spark:
        run(spark, options)
