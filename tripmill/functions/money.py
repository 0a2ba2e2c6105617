"""Monetary arithmetic in integer cents, so that sums are exact and independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions import ColumnOrName, as_column


def to_cents(amount: ColumnOrName) -> Column:
    """Convert dollars to integer cents, treating NaN as null."""
    return F.rint(F.nanvl(amount, F.lit(None)) * 100).cast("bigint")


def to_dollars(amount_in_cents: ColumnOrName) -> Column:
    return as_column(amount_in_cents) / 100


def money_sum(amount: ColumnOrName) -> Column:
    """Return the exact sum of dollar amounts, or null if there are none."""
    return to_dollars(F.sum(to_cents(amount)))
