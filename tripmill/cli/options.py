"""Command registration and shared CLI options."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripmill.feeds import METERED_SERVICES, SERVICES, Delivery, Period
from tripmill.plans.backfill import DEFAULT_SERVICE
from tripmill.plans.layout import LAKE_FOLDER, MONTHLY_OBJECT, SERVICE_FOLDER
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.lake import SchemaDriftLake, Lake

Option = tuple[tuple[str, ...], dict[str, Any]]
Handler = Callable[[SparkSession, argparse.Namespace], DataFrame]

LAYOUTS = {
    "folders": LAKE_FOLDER,
    "objects": MONTHLY_OBJECT,
    "services": SERVICE_FOLDER,
}


class CommandGroup:
    """A registry of subcommands. Each uses its handler's name as the command name and its docstring as help text."""

    def __init__(self) -> None:
        self._declared: list[tuple[Handler, tuple[Option, ...], str | None]] = []

    def taking(
        self, *options: Option, epilog: str | None = None
    ) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._declared.append((handler, options, epilog))
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        for handler, options, epilog in self._declared:
            parser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=handler.__doc__,
                description=handler.__doc__,
                epilog=epilog,
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            parser.set_defaults(command=handler)
            for flags, kwargs in options:
                parser.add_argument(*flags, **kwargs)


def option(*flags: str, **kwargs: Any) -> Option:
    return flags, kwargs


def required_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return option(flag, required=True, help=help_text, **kwargs)


def period(text: str) -> Period:
    parsed = datetime.strptime(text, "%Y-%m")
    return parsed.year, parsed.month


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def lake_options(default_layout: str) -> tuple[Option, ...]:
    templates = "; ".join(
        f"{name}: {layout.template}" for name, layout in LAYOUTS.items()
    )
    return (
        required_option("--lake", "root of the lake"),
        option(
            "--layout",
            choices=LAYOUTS,
            default=default_layout,
            help=f"{templates} (default: {default_layout})",
        ),
    )


def build_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    """Build a lake that tolerates schema drift, since other tools may have written partitions with different types."""
    return SchemaDriftLake(spark, options.lake, LAYOUTS[options.layout])


def find_metered_deliveries(lake: Lake, options: argparse.Namespace) -> list[Delivery]:
    """Return the lake's yellow and green deliveries for the requested months."""
    return [
        delivery
        for service in METERED_SERVICES
        for delivery in lake.deliveries(service)
        if delivery.period in options.months
    ]


def build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(options.connector, dict(options.option))


COLOUR_OPTION = option(
    "--colour", "--color", choices=SERVICES, default=DEFAULT_SERVICE, help="the service"
)
SOURCE_OPTION = required_option(
    "--source", "web or storage address under which the monthly files are published"
)
YEARS_OPTION = required_option("--years", "delivery years", type=int, nargs="+")
MONTHS_OPTION = required_option(
    "--months", "deliveries", type=period, nargs="+", metavar="YYYY-MM"
)
TABLES_OPTION = required_option(
    "--tables", "folder that holds each table as <name>.parquet, or a converted lake"
)
OVERWRITE_OPTION = option(
    "--overwrite", action="store_true", help="replace an existing target"
)
WAREHOUSE_OPTIONS = (
    option(
        "--connector",
        help="Spark data source of the warehouse, such as bigquery (default: the catalog)",
    ),
    option(
        "--option",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for the connector",
    ),
)
