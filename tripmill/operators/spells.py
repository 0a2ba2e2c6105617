"""Sessionise pickups by inactivity gap, and merge overlapping or adjacent sessions.

``session_window`` would send all pickups of a busy zone to one task. Instead, they are pre-aggregated map-side
into one partial session per zone and gap-length time bucket, as pickups in one bucket always share a session.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.money import to_cents
from tripmill.functions.wallclock import epoch_seconds

SESSIONS_DDL = "pulocationid bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, trip_count bigint, total_cents bigint"


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions.groupBy("pulocationid", group_key.alias("_together"))
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("total_cents").alias("total_cents"),
        )
        .drop("_together")
    )


def build_partial_sessions(trips: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate trips that have a pickup zone and time into partial sessions for ``merge_sessions``."""
    single_trip_sessions = trips.filter(
        "pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL"
    ).select(
        "pulocationid",
        F.col("pickup_datetime").alias("first_pickup"),
        F.col("pickup_datetime").alias("last_pickup"),
        F.lit(1).alias("trip_count"),
        to_cents("total_amount").alias("total_cents"),
    )
    return _aggregate_sessions(
        single_trip_sessions,
        F.floor(epoch_seconds("first_pickup") / max(int(gap.total_seconds()), 1)),
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each zone's partial or complete sessions that overlap or are at most ``gap`` apart."""
    zone_window = Window.partitionBy("pulocationid").orderBy(
        "first_pickup", "last_pickup"
    )
    previous_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "_opens", F.col("first_pickup") - previous_end > F.lit(gap)
    )
    return _aggregate_sessions(
        flagged.withColumn("_spell", F.count_if("_opens").over(zone_window)),
        F.col("_spell"),
    )
