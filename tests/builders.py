"""Test data builders for trips, CSV files and data lake partitions."""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripmill.feeds import (
    DELIVERY_DDL,
    SHARED_COLUMNS,
    YELLOW,
    Delivery,
    Feed,
    build_schema_ddl,
)
from tripmill.frames import create_local_df
from tripmill.operators.records import CsvText
from tripmill.plans.layout import LAKE_FOLDER, PUBLISHED_FILE, PathTemplate

at = datetime.fromisoformat


def make_trip(
    pickup: str | datetime | None = "2021-01-05 10:00:00",
    minutes: float = 10,
    **overrides: object,
) -> dict:
    """Build a default trip with the columns of every feed and apply ``overrides``."""
    start = at(pickup) if isinstance(pickup, str) else pickup
    defaults = {
        "service_type": "yellow",
        "vendorid": 1,
        "hvfhs_license_num": "HX0011",
        "dispatching_base_num": "Q00042",
        "pickup_datetime": start,
        "dropoff_datetime": start and start + timedelta(seconds=int(minutes * 60)),
        "store_and_fwd_flag": "N",
        "ratecodeid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "fare_amount": 9.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 0.2,
        "tolls_amount": 0.0,
        "ehail_fee": None,
        "improvement_surcharge": 0.3,
        "total_amount": 10.0,
        "payment_type": 1,
        "trip_type": 1,
        "congestion_surcharge": None,
        "sr_flag": None,
        "file_year": 2021,
        "file_month": 1,
    }
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def to_feed_row(feed: Feed, row: dict) -> dict:
    return {
        name: row[feed.renames.get(name, name)] for name in feed.delivered_schema.names
    }


def make_trips_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of trips with the merged table's schema."""
    columns = [*SHARED_COLUMNS, "service_type", "file_year", "file_month"]
    values = [[row[name] for name in columns] for row in rows]
    return create_local_df(
        spark, values, f"{build_schema_ddl(SHARED_COLUMNS)}, {DELIVERY_DDL}"
    )


def make_feed_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    return create_local_df(
        spark, [to_feed_row(feed, row).values() for row in rows], feed.delivered_schema
    )


def make_arrow_table(feed: Feed, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        [to_feed_row(feed, row) for row in rows], to_arrow_schema(feed.delivered_schema)
    )


def write_month(
    root: Path, delivery: Delivery, *tables: pa.Table, finished: bool = True
) -> Path:
    """Write a monthly lake partition with one Parquet file per table."""
    partition_dir = root / LAKE_FOLDER.path(delivery)
    partition_dir.mkdir(parents=True)
    for index, table in enumerate(tables):
        pq.write_table(
            table.drop_columns(["file_year", "file_month"]),
            partition_dir / f"part-{index}.parquet",
        )
    if finished:
        (partition_dir / "_SUCCESS").touch()
    return partition_dir


def data_files(directory: Path | str) -> list[Path]:
    return sorted(Path(directory).glob("part-*.parquet"))


def csv_header(feed: Feed = YELLOW) -> str:
    return ",".join(feed.columns)


def record(feed: Feed = YELLOW, **overrides: object) -> str:
    """Format a default trip as a CSV line. Overrides may be any text, including malformed values."""
    row = to_feed_row(feed, make_trip(**overrides))
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in feed.columns
    )


def publish(
    root: Path, delivery: Delivery, *lines: str, layout: PathTemplate = PUBLISHED_FILE
) -> Path:
    path = root / layout.path(delivery)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return path


def csv_text(
    spark: SparkSession, header_line: str, lines: Sequence[str], service: str = "yellow"
) -> CsvText:
    """Build a single-file ``CsvText`` with file id 1 and sequential line ids starting at 0."""
    return CsvText(
        create_local_df(
            spark,
            [(1, service, 2021, 1, header_line)],
            f"file_id bigint, {DELIVERY_DDL}, header_line string",
        ),
        create_local_df(
            spark,
            [(1, *line) for line in enumerate(lines)],
            "file_id long, line_id long, line_text string",
        ),
    )


def yellow(month: int, year: int = 2021) -> Delivery:
    return Delivery("yellow", year, month)


def green(month: int, year: int = 2021) -> Delivery:
    return Delivery("green", year, month)


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments: object, **settings: object) -> None:
    raise Stop
