"""Union feeds whose columns differ in name and order into one DataFrame, tagged by service."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tripmill.feeds import SHARED_COLUMNS, Feed
from tripmill.frames import union_all
from tripmill.operators.cleaning import parse_timestamps


@dataclass(frozen=True)
class TaggedFeed:
    """A feed's DataFrame, its ``service_type`` tag, and the column renames that align it with the other feeds."""

    rows: DataFrame
    service: str
    renames: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, feed: Feed, df: DataFrame) -> TaggedFeed:
        return cls(df, feed.service, feed.renames)

    def aligned(self) -> DataFrame:
        """Convert timestamp columns to ``timestamp_ntz`` in the session time zone and apply the column renames."""
        timestamp_cols = [
            column.name
            for column in self.rows.schema
            if isinstance(column.dataType, TimestampType)
        ]
        return parse_timestamps(self.rows, timestamp_cols).withColumnsRenamed(
            dict(self.renames)
        )


def _project_feed(feed: TaggedFeed, columns: Sequence[str]) -> DataFrame:
    df = feed.aligned()
    available_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in columns if name.lower() not in available_cols]
    if missing_cols:
        raise ValueError(f"the {feed.service} feed lacks {', '.join(missing_cols)}")
    return df.selectExpr(*(f"`{name}`" for name in columns)).withColumn(
        "service_type", F.lit(feed.service)
    )


def harmonise(
    feeds: Sequence[TaggedFeed], columns: Sequence[str] = SHARED_COLUMNS
) -> DataFrame:
    """Union all feeds on ``columns`` and add ``service_type``. Raise ``ValueError`` if a feed is missing a column."""
    if not feeds:
        raise ValueError("there are no feeds to merge")
    return union_all(_project_feed(feed, columns) for feed in feeds)


def get_shared_columns(feeds: Sequence[TaggedFeed]) -> list[str]:
    """Return the column names common to all feeds after renaming (case-sensitive), in the first feed's order."""
    first, *others = [
        [feed.renames.get(name, name) for name in feed.rows.columns] for feed in feeds
    ]
    return [name for name in first if all(name in names for names in others)]


def union_on_shared_columns(feeds: Sequence[TaggedFeed]) -> DataFrame:
    """Union feeds on the columns they have in common."""
    return harmonise(feeds, get_shared_columns(feeds))


def union_on_all_columns(feeds: Sequence[TaggedFeed]) -> DataFrame:
    """Union feeds on all columns, filling missing columns with null."""
    tagged_dfs = [
        feed.aligned().withColumn("service_type", F.lit(feed.service)) for feed in feeds
    ]
    return union_all(tagged_dfs, allow_missing_columns=True)
