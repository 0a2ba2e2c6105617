"""Read tables from a directory that stores each one as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.feeds import (
    ALL_FEEDS,
    METERED_FEEDS,
    PERIOD_COLUMNS,
    ROUTE_COLUMNS,
    SHARED_COLUMNS,
    Delivery,
    Feed,
    Period,
)
from tripmill.frames import collect_metadata_rows, create_local_df, run_concurrently
from tripmill.operators.cleaning import conform_to_schema
from tripmill.operators.harmonise import TaggedFeed, harmonise
from tripmill.operators.records import CsvText
from tripmill.plans.layout import TRIPS_FOLDER, ZONES_FOLDER
from tripmill.sources.lake import SchemaDriftLake
from tripmill.storage import Storage, join

ZONES_DDL = "locationid bigint, borough string, zone_name string, service_zone string"


class TripSource(Protocol):
    """A source of trip data that can be read by delivery month."""

    spark: SparkSession

    def periods(self, feed: Feed) -> list[Period]:
        """Return the feed's delivery periods, oldest first."""

    def read(self, feed: Feed, periods: Iterable[Period] | None = None) -> DataFrame:
        """Read the feed's columns plus delivery year and month for the given periods (default: all)."""


def read_tagged_feeds(
    source: TripSource,
    feeds: Iterable[Feed],
    deliveries: Sequence[Delivery] | None = None,
) -> list[TaggedFeed]:
    """Read several feeds concurrently, since each read starts with a file listing."""

    def read_tagged_feed(feed: Feed) -> TaggedFeed:
        return TaggedFeed.of(
            feed,
            source.read(
                feed, None if deliveries is None else feed.periods_among(deliveries)
            ),
        )

    return run_concurrently(source.spark, read_tagged_feed, feeds)


def read_metered_trips(
    source: TripSource, deliveries: Sequence[Delivery] | None = None
) -> DataFrame:
    """Union yellow and green trips, keeping the shared columns, delivery period and ``service_type``."""
    return harmonise(
        read_tagged_feeds(source, METERED_FEEDS, deliveries),
        [*SHARED_COLUMNS, *PERIOD_COLUMNS],
    )


def read_all_rides(source: TripSource) -> DataFrame:
    """Union metered and for-hire trips, keeping timestamps, zones, delivery period and ``service_type``."""
    return harmonise(
        read_tagged_feeds(source, ALL_FEEDS),
        ["pickup_datetime", "dropoff_datetime", *ROUTE_COLUMNS, *PERIOD_COLUMNS],
    )


def delivered_in(periods: Iterable[Period]) -> Column:
    """Build a filter on the delivery period that supports predicate pushdown."""
    months_by_year: dict[int, list[int]] = {}
    for year, month in periods:
        months_by_year.setdefault(year, []).append(month)
    predicate = F.lit(False)
    for year, months in months_by_year.items():
        predicate |= (F.col("file_year") == year) & F.col("file_month").isin(months)
    return predicate


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if Storage(spark).exists(path):
        return spark.read.schema(schema).parquet(path)
    return create_local_df(spark, [], schema)


class Tables:
    """Reader for the trip feeds, zone lookup and load logs, each stored as one Parquet file or directory.

    A table's files are listed on first access, so all later reads through this instance see the same files. If a
    feed or the lookup has no table, reads fall back to the conversion jobs' output in the same directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._opened: dict[str, DataFrame] = {}
        self._lake = SchemaDriftLake(spark, folder)

    def path(self, name: str) -> str:
        return join(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def _is_converted(self, name: str, converted_dir: str) -> bool:
        storage = self._lake.storage
        return not storage.exists(self.path(name)) and storage.exists(
            join(self.folder, converted_dir)
        )

    def periods(self, feed: Feed) -> list[Period]:
        if self._is_converted(feed.table, TRIPS_FOLDER):
            return self._lake.periods(feed)
        return sorted(
            tuple(row)
            for row in collect_metadata_rows(
                self[feed.table].select(*PERIOD_COLUMNS).distinct()
            )
        )

    def read(self, feed: Feed, periods: Iterable[Period] | None = None) -> DataFrame:
        if self._is_converted(feed.table, TRIPS_FOLDER):
            return self._lake.read(feed, periods)
        df = self[feed.table]
        return df if periods is None else df.filter(delivered_in(periods))

    def feeds(self, feeds: Iterable[Feed] = METERED_FEEDS) -> list[TaggedFeed]:
        return read_tagged_feeds(self, feeds)

    def trips(self) -> DataFrame:
        return read_metered_trips(self)

    def rides(self) -> DataFrame:
        return read_all_rides(self)

    def zones(self) -> DataFrame:
        if self._is_converted("taxi_zones", ZONES_FOLDER):
            raw_df = self.spark.read.parquet(
                join(self.folder, ZONES_FOLDER)
            ).withColumnRenamed("Zone", "zone_name")
            return conform_to_schema(raw_df, StructType.fromDDL(ZONES_DDL))
        return self["taxi_zones"]

    def csv_text(self) -> CsvText:
        """Return every published version of every CSV file."""
        return CsvText(self["source_files"], self["csv_lines"])
