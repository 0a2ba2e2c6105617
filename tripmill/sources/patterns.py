"""Read a feed from Parquet directories or a glob pattern, tolerating different writers and schema drift."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.feeds import SHARED_COLUMNS, Feed
from tripmill.frames import create_local_df, run_concurrently, union_all
from tripmill.operators.cleaning import conform_to_schema
from tripmill.storage import SUCCESS_MARKER, Storage, join

# Matches a monthly path: a YYYY/MM directory, or a file or directory whose name ends in YYYY-MM.parquet.
MONTH_PATH_PATTERN = re.compile(
    r"(?:/([0-9]{4})/[0-9]{2}|([0-9]{4})[-_][0-9]{2}\.parquet)$"
)


class SourcePath(NamedTuple):
    """A file or directory with a single schema. ``sample`` is a file with that schema, or ``None`` if partitioned."""

    address: str
    sample: str | None
    year: int | None


def _is_hidden(path: str) -> bool:
    return path.rpartition("/")[2].startswith(("_", "."))


def _parts(storage: Storage, pattern: str, year: int | None) -> Iterator[SourcePath]:
    """Recursively expand a glob into files or dataset directories, pruning other years without listing them."""
    for path in storage.glob(pattern):
        if _is_hidden(path):
            continue
        is_file = storage.is_file(path)
        parent = path.rpartition("/")[0]
        directory = parent if is_file else path
        month_match = MONTH_PATH_PATTERN.search(path) or MONTH_PATH_PATTERN.search(
            directory
        )
        path_year = month_match and int(month_match[1] or month_match[2])
        if month_match and year not in (None, path_year):
            continue
        if MONTH_PATH_PATTERN.search(directory) and not storage.exists(
            join(directory, SUCCESS_MARKER)
        ):
            raise ValueError(
                f"the write of {directory} never finished: it has no {SUCCESS_MARKER}"
            )
        first_entry = path if is_file else storage.first_entry(path) or ""
        name = first_entry.rpartition("/")[2]
        if is_file or name.startswith("part-"):
            yield SourcePath(path, first_entry, path_year)
        elif "=" in name:
            yield SourcePath(path, None, path_year)
        else:
            yield from _parts(storage, join(path, "*"), year)


def read_shared_columns(
    spark: SparkSession, feed: Feed, pattern: str, year: int | None = None
) -> DataFrame:
    """Read the feed's 18 shared columns with their declared types, optionally filtered to one delivery ``year``.

    Directories with matching schemas are scanned together, and each group is validated and cast separately.
    Raises ``ValueError`` if a group is missing a shared column or a monthly directory has no success marker.
    The delivery year comes from the path, falling back to the ``file_year`` column.
    """
    storage = Storage(spark)
    sources = list(_parts(storage, pattern, year))
    if not sources and not storage.glob(pattern):
        raise FileNotFoundError(f"nothing matches {pattern}")
    schema = StructType(
        [
            field
            for field in feed.schema
            if feed.renames.get(field.name, field.name) in SHARED_COLUMNS
        ]
    )
    groups: dict[tuple[str, bool], list[SourcePath]] = {}
    for source in sources:
        schema_key = (
            storage.parquet_columns(source.sample)
            if source.sample and len(sources) > 1
            else source.address
        )
        groups.setdefault((schema_key, source.year is None), []).append(source)

    def read_group(group: list[SourcePath]) -> DataFrame:
        df = spark.read.parquet(*(source.address for source in group), mergeSchema=True)
        needs_year_filter = year is not None and group[0].year is None
        actual_columns = {name.lower() for name in df.columns}
        if missing := [
            name
            for name in [*schema.names, *["file_year"] * needs_year_filter]
            if name not in actual_columns
        ]:
            raise ValueError(
                f"the {feed.service} feed lacks {', '.join(missing)} in {group[0].address}"
            )
        return conform_to_schema(
            df.filter(F.col("file_year") == year) if needs_year_filter else df, schema
        )

    return (
        union_all(run_concurrently(spark, read_group, groups.values()))
        if groups
        else create_local_df(spark, [], schema)
    )
