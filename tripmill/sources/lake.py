"""A Parquet lake with one directory per delivery. Year and month are encoded in the path, not stored in the files."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.feeds import ALL_FEEDS, DELIVERY_COLUMNS, Delivery, Feed, Period
from tripmill.frames import (
    collect_metadata_rows,
    create_local_df,
    run_concurrently,
    union_all,
)
from tripmill.operators.cleaning import conform_to_schema
from tripmill.operators.harmonise import TaggedFeed, union_on_all_columns
from tripmill.plans.layout import LAKE_FOLDER, PathTemplate
from tripmill.storage import SUCCESS_MARKER, Storage, join

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Lake reader that scans only the requested directories and assumes they match the feed's declared schema."""

    spark: SparkSession
    root: str
    layout: PathTemplate = LAKE_FOLDER

    @cached_property
    def storage(self) -> Storage:
        return Storage(self.spark)

    def folder(self, delivery: Delivery) -> str:
        return join(self.root, self.layout.path(delivery))

    def data_files(self, delivery: Delivery) -> list[str]:
        """List a delivery's Parquet files. Other tools store a month as a single file instead of a directory."""
        path = self.folder(delivery)
        return (
            [path]
            if self.storage.is_file(path)
            else self.storage.glob(join(path, "[^._]*.parquet"))
        )

    def finished_at(self, delivery: Delivery) -> int | None:
        """Return the completion time of a delivery's latest write, or ``None`` if it is missing or incomplete."""
        path = self.folder(delivery)
        return self.storage.modified_at(
            path if self.storage.is_file(path) else join(path, SUCCESS_MARKER)
        )

    def deliveries(self, service: str = "*", year: int | None = None) -> list[Delivery]:
        """Return the completed deliveries, sorted. Directories without a success marker are logged and skipped."""
        completed = []
        for path in self.storage.glob(
            join(self.root, self.layout.pattern(service, year))
        ):
            delivery = self.layout.delivery_at(path)
            if self.finished_at(delivery) is None:
                logger.warning("%s is left out because its write never finished", path)
            else:
                completed.append(delivery)
        return sorted(completed)

    def periods(self, feed: Feed, year: int | None = None) -> list[Period]:
        return [delivery.period for delivery in self.deliveries(feed.service, year)]

    def read(self, feed: Feed, periods: Iterable[Period] | None = None) -> DataFrame:
        """Read the feed's declared columns plus delivery year and month for the given periods (default: all)."""
        if periods is None:
            requested = self.deliveries(feed.service)
        else:
            requested = [
                Delivery(feed.service, *period) for period in dict.fromkeys(periods)
            ]
            if missing := [
                str(delivery)
                for delivery in requested
                if self.finished_at(delivery) is None
            ]:
                raise FileNotFoundError(
                    f"{self.root} has no finished delivery {', '.join(missing)}"
                )
        return (
            self._read(feed, requested)
            if requested
            else create_local_df(self.spark, [], feed.delivered_schema)
        )

    def trips(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Union deliveries from any services into one DataFrame with the columns of all feeds."""
        return union_on_all_columns(
            [
                TaggedFeed.of(feed, self.read(feed, feed.periods_among(deliveries)))
                for feed in ALL_FEEDS
            ]
        )

    def row_counts(self, deliveries: Sequence[Delivery]) -> dict[Delivery, int]:
        """Return the row count of each delivery without reading any data columns."""
        counts = collect_metadata_rows(
            self.trips(deliveries).groupBy(*DELIVERY_COLUMNS).count()
        )
        return dict.fromkeys(deliveries, 0) | {
            Delivery(*delivery): row_count for *delivery, row_count in counts
        }

    def _read(self, feed: Feed, deliveries: Sequence[Delivery]) -> DataFrame:
        return self.scan(deliveries, feed.schema)

    def scan(self, deliveries: Sequence[Delivery], schema: StructType) -> DataFrame:
        """Read deliveries that share a service and schema in one scan, extracting year and month from the path."""
        service = deliveries[0].service_type
        start = (
            len(self.storage.uri(self.folder(deliveries[0])))
            - len(self.layout.path(deliveries[0]))
            + 1
        )
        period_columns = {
            f"file_{part}": F.substring(
                "_metadata.file_path",
                start + self.layout.offset_of(part, service),
                length,
            )
            for part, length in (("year", 4), ("month", 2))
        }
        df = self.spark.read.schema(schema).parquet(*map(self.folder, deliveries))
        return df.withColumns(
            {name: column.cast("int") for name, column in period_columns.items()}
        )

    def schema_groups(
        self, deliveries: Sequence[Delivery]
    ) -> list[tuple[list[Delivery], StructType]]:
        """Group deliveries by service and by the schema of their first file.

        Each group's schema is then merged from all its Parquet footers to preserve columns present in only some files.
        """
        groups: dict[tuple[str, str], list[Delivery]] = {}
        for delivery in deliveries:
            if files := self.data_files(delivery):
                groups.setdefault(
                    (delivery.service_type, self.storage.parquet_columns(files[0])), []
                ).append(delivery)

        def with_merged_schema(
            group: list[Delivery],
        ) -> tuple[list[Delivery], StructType]:
            return (
                group,
                self.spark.read.parquet(
                    *map(self.folder, group), mergeSchema=True
                ).schema,
            )

        return run_concurrently(self.spark, with_merged_schema, groups.values())


class SchemaDriftLake(Lake):
    """A lake written with inferred schemas, so columns and types vary between months.

    Spark cannot scan these directories together or merge their schemas. Directories with matching schemas are scanned
    as a group and cast to the declared schema, so the number of scans scales with distinct schemas rather than months.
    """

    def _read(self, feed: Feed, deliveries: Sequence[Delivery]) -> DataFrame:
        dfs = [
            conform_to_schema(self.scan(*group), feed.delivered_schema)
            for group in self.schema_groups(deliveries)
        ]
        return union_all(dfs) if dfs else self.read(feed, [])
