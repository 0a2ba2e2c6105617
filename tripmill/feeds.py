"""Trip feed definitions, their declared schemas, and monthly delivery identifiers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PERIOD_COLUMNS = ("file_year", "file_month")
DELIVERY_COLUMNS = ("service_type", *PERIOD_COLUMNS)
PERIOD_DDL = "file_year int, file_month int"
DELIVERY_DDL = f"service_type string, {PERIOD_DDL}"
ROUTE_COLUMNS = ("pulocationid", "dolocationid")

# Data types of all source columns. A column has the same type in every feed that includes it.
COLUMN_TYPES: dict[str, DataType] = {
    "vendorid": LongType(),
    "hvfhs_license_num": StringType(),
    "dispatching_base_num": StringType(),
    "pickup_datetime": TimestampNTZType(),
    "dropoff_datetime": TimestampNTZType(),
    "tpep_pickup_datetime": TimestampNTZType(),
    "tpep_dropoff_datetime": TimestampNTZType(),
    "lpep_pickup_datetime": TimestampNTZType(),
    "lpep_dropoff_datetime": TimestampNTZType(),
    "store_and_fwd_flag": StringType(),
    "ratecodeid": IntegerType(),
    "pulocationid": LongType(),
    "dolocationid": LongType(),
    "passenger_count": IntegerType(),
    "trip_distance": DoubleType(),
    "fare_amount": DoubleType(),
    "extra": DoubleType(),
    "mta_tax": DoubleType(),
    "tip_amount": DoubleType(),
    "tolls_amount": DoubleType(),
    "ehail_fee": DoubleType(),
    "improvement_surcharge": DoubleType(),
    "total_amount": DoubleType(),
    "payment_type": IntegerType(),
    "trip_type": IntegerType(),
    "congestion_surcharge": DoubleType(),
    "sr_flag": IntegerType(),
}

# Columns common to yellow and green trips, in the merged table's column order.
SHARED_COLUMNS = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "congestion_surcharge",
)

Period = tuple[int, int]


def build_schema_ddl(columns: Iterable[str]) -> str:
    """Build a Spark DDL schema string for the given source columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name].simpleString()}" for name in columns)


class Delivery(NamedTuple):
    """One service's monthly file or directory. It may contain trips picked up in other months."""

    service_type: str
    file_year: int
    file_month: int

    @property
    def period(self) -> Period:
        return self.file_year, self.file_month

    def __str__(self) -> str:
        return f"{self.service_type} {self.file_year:04}-{self.file_month:02}"


@dataclass(frozen=True)
class Feed:
    """A service's trip feed: its columns in source order and the prefix of its pickup and dropoff columns."""

    service: str
    table: str
    time_prefix: str
    columns: tuple[str, ...]

    @property
    def pickup(self) -> str:
        return f"{self.time_prefix}pickup_datetime"

    @property
    def dropoff(self) -> str:
        return f"{self.time_prefix}dropoff_datetime"

    @property
    def renames(self) -> dict[str, str]:
        """Mapping from the feed's timestamp columns to their names in the merged table."""
        return {self.pickup: "pickup_datetime", self.dropoff: "dropoff_datetime"}

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, COLUMN_TYPES[name]) for name in self.columns]
        )

    @property
    def type_names(self) -> list[str]:
        return [COLUMN_TYPES[name].simpleString() for name in self.columns]

    @property
    def ddl(self) -> str:
        return build_schema_ddl(self.columns)

    @property
    def delivered_schema(self) -> StructType:
        """The declared schema with the delivery year and month columns appended."""
        return StructType(
            [
                *self.schema,
                *(StructField(name, IntegerType()) for name in PERIOD_COLUMNS),
            ]
        )

    def periods_among(self, deliveries: Iterable[Delivery]) -> list[Period]:
        return [
            delivery.period
            for delivery in deliveries
            if delivery.service_type == self.service
        ]


YELLOW = Feed(
    service="yellow",
    table="yellow_trips",
    time_prefix="tpep_",
    columns=(
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "store_and_fwd_flag",
        "pulocationid",
        "dolocationid",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
    ),
)

GREEN = Feed(
    service="green",
    table="green_trips",
    time_prefix="lpep_",
    columns=(
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "store_and_fwd_flag",
        "ratecodeid",
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
        "congestion_surcharge",
    ),
)

FOR_HIRE = Feed(
    service="fhvhv",
    table="for_hire_trips",
    time_prefix="",
    columns=(
        "hvfhs_license_num",
        "dispatching_base_num",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "sr_flag",
    ),
)

METERED_FEEDS = (YELLOW, GREEN)
ALL_FEEDS = (YELLOW, GREEN, FOR_HIRE)
METERED_SERVICES = tuple(feed.service for feed in METERED_FEEDS)
SERVICES = tuple(feed.service for feed in ALL_FEEDS)


def get_feed(service: str) -> Feed:
    """Look up a feed by its exact service name."""
    for feed in ALL_FEEDS:
        if feed.service == service:
            return feed
    raise ValueError(
        f"unknown service {service!r}; expected one of {', '.join(SERVICES)}"
    )
