"""Path templates for deliveries, relative to the root of a host, raw zone or lake."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.feeds import DELIVERY_COLUMNS, Delivery

ALL_MONTHS = range(1, 13)


@dataclass(frozen=True)
class PathTemplate:
    """A path template over ``{service}``, a four-digit ``{year}`` and a two-digit ``{month}``, in that order."""

    template: str

    def path(self, delivery: Delivery) -> str:
        service, year, month = delivery
        return self.template.format(
            service=service, year=f"{year:04}", month=f"{month:02}"
        )

    def path_column(self) -> Column:
        """Return ``path`` as a column expression over each row's delivery columns."""
        return F.format_string(
            self.template.format(service="%1$s", year="%2$04d", month="%3$02d"),
            *DELIVERY_COLUMNS,
        )

    def pattern(self, service: str = "*", year: int | None = None) -> str:
        """Return a glob matching all months of one year, or of all years."""
        return self.template.format(
            service=service,
            year=f"{year:04}" if year else "[0-9]" * 4,
            month="[0-9]" * 2,
        )

    def delivery_at(self, uri: str) -> Delivery:
        """Parse the delivery from the end of a path or URL."""
        regex = self.template.replace(".", r"\.").format(
            service="([^/]+)", year=r"(\d{4})", month=r"(\d{2})"
        )
        match = re.search(f"{regex}$", uri)
        if match is None:
            raise ValueError(f"{uri} does not follow the layout {self.template}")
        service, *_, year, month = match.groups()
        return Delivery(service, int(year), int(month))

    def offset_of(self, placeholder: str, service: str) -> int:
        """Return the character offset of ``year`` or ``month`` in a service's paths."""
        return len(
            self.template.partition(f"{{{placeholder}}}")[0].format(
                service=service, year="YYYY"
            )
        )


TRIPS_FOLDER = "pq"
ZONES_FOLDER = "zones"

# Year and month are separated by a hyphen in published file names and by an underscore in the raw zone.
PUBLISHED_FILE = PathTemplate("{service}/{service}_tripdata_{year}-{month}.csv.gz")
RAW_FOLDER = PathTemplate("raw/{service}/{year}/{month}")
RAW_FILE = PathTemplate(
    "raw/{service}/{year}/{month}/{service}_tripdata_{year}_{month}.csv.gz"
)
LAKE_FOLDER = PathTemplate(TRIPS_FOLDER + "/{service}/{year}/{month}")
SERVICE_FOLDER = PathTemplate("{service}/{year}/{month}")
MONTHLY_OBJECT = PathTemplate(
    "data/{service}/{service}_tripdata_{year}-{month}.parquet"
)


def enumerate_deliveries(
    services: Iterable[str], years: Iterable[int], months: Iterable[int] = ALL_MONTHS
) -> list[Delivery]:
    """Return every distinct combination of service, year and month."""
    return list(
        dict.fromkeys(Delivery(*parts) for parts in product(services, years, months))
    )
