"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone, which shifts
timestamps that fall in a daylight saving time gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions import ColumnOrName, as_column


def wall_time(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``lit`` alone would interpret the datetime in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(column: ColumnOrName, strict: bool = True) -> Column:
    """Parse strings as ``timestamp_ntz``. Empty input is null; malformed input raises if ``strict``, else is null."""
    non_empty = F.nullif(as_column(column), F.lit(""))
    parsed = non_empty.try_cast("timestamp_ntz")
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("not a time: "), non_empty))
    return F.when(non_empty.isNotNull(), F.coalesce(parsed, parse_error))


def extract_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def month_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return F.trunc(extract_date(time), "month").cast("timestamp_ntz")


def hour_start(time: ColumnOrName) -> Column:
    return extract_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def iso_weekday(time: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(extract_date(time)) + 1


def month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return a sequential month index; subtracting two indexes gives the difference in calendar months."""
    return as_column(year) * 12 + as_column(month)


def year_month(time: ColumnOrName) -> Column:
    """Return a YYYYMM partition value such as 202103, or 0 for a null timestamp."""
    return F.coalesce(F.year(time) * 100 + F.month(time), F.lit(0))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(time: ColumnOrName) -> Column:
    return seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), time)


def trip_duration_seconds() -> Column:
    """Return the duration in seconds of a trip in the merged table."""
    return seconds_between("pickup_datetime", "dropoff_datetime")


def months_late() -> Column:
    """Return the calendar months from pickup to delivery; negative if the pickup is after the delivery month."""
    pickup_month_index = month_index(
        F.year("pickup_datetime"), F.month("pickup_datetime")
    )
    return month_index("file_year", "file_month") - pickup_month_index
