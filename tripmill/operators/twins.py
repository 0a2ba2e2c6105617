"""Prune a large stored trip table to the duplicate candidates for a batch of incoming trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.frames import materialise_and_list_months
from tripmill.functions.wallclock import year_month
from tripmill.operators.joins import fits_broadcast, join_null_safe
from tripmill.storage import join


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """Add the partition column for stored trips. Duplicates of a trip always land in the same partition."""
    return trips.withColumn("pickup_month", year_month("pickup_datetime"))


def find_duplicate_candidates(
    existing: DataFrame, incoming: DataFrame, staging_dir: str
) -> DataFrame:
    """Return the existing rows that may be duplicates of an incoming row.

    Only partitions for the incoming pickup months are read. If the incoming pickup times fit in a broadcast, the
    existing rows are also semi-joined on them, so a small batch shuffles little data regardless of table size.
    """
    if existing.isEmpty():
        return existing
    pickup_times, months = materialise_and_list_months(
        incoming.select("pickup_datetime").distinct(),
        join(staging_dir, "pickup_times"),
        year_month("pickup_datetime"),
    )
    candidates = existing.filter(F.col("pickup_month").isin(months))
    if not fits_broadcast(pickup_times):
        return candidates
    return join_null_safe(
        candidates, F.broadcast(pickup_times), ["pickup_datetime"], "left_semi"
    )
