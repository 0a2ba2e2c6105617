"""Demand reports: pickups by time and location, trip speeds, and concurrent trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.values import ascii_lower
from tripmill.functions.wallclock import (
    extract_date,
    iso_weekday,
    month_start,
    trip_duration_seconds,
)
from tripmill.operators.quantiles import MEDIAN, exact_quantiles
from tripmill.operators.zones import with_pickup_borough

SHARE_COLUMNS = {
    "yellow": "yellow_share",
    "green": "green_share",
    "fhvhv": "for_hire_share",
}
HAS_POSITIVE_DURATION = "dropoff_datetime > pickup_datetime"


def service_share_by_borough(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each service's share of pickups per borough and month."""
    per_zone = rides.groupBy(
        "pulocationid",
        month_start("pickup_datetime").alias("pickup_month"),
        "service_type",
    )
    shares = [
        (
            F.sum(F.when(F.col("service_type") == service, F.col("count")).otherwise(0))
            / F.sum("count")
        ).alias(name)
        for service, name in SHARE_COLUMNS.items()
    ]
    return (
        with_pickup_borough(per_zone.count(), zones)
        .groupBy("borough", "pickup_month")
        .agg(F.sum("count").alias("trip_count"), *shares)
    )


def hour_of_week_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the pickup count and exact median speed per borough, weekday and hour.

    Only trips with a positive distance and duration contribute to the median speed.
    """
    has_speed = (F.col("trip_distance") > 0) & F.expr(HAS_POSITIVE_DURATION)
    trip_speeds = with_pickup_borough(
        trips.filter(F.isnotnull("pickup_datetime")), zones
    ).select(
        "borough",
        iso_weekday("pickup_datetime").alias("iso_weekday"),
        F.hour("pickup_datetime").alias("pickup_hour"),
        F.when(
            has_speed, F.col("trip_distance") / (trip_duration_seconds() / 3600)
        ).alias("mph"),
    )
    group_keys = ["borough", "iso_weekday", "pickup_hour"]
    medians = exact_quantiles(trip_speeds, group_keys, "mph", {"median_mph": MEDIAN})
    return medians.selectExpr(*group_keys, "row_count AS trip_count", "median_mph")


def peak_concurrent_trips(rides: DataFrame) -> DataFrame:
    """Find the peak number of concurrent trips per service and day, and the earliest pickup time at that peak.

    Uses a sweep line: pickups (+1) and dropoffs (-1) are summed per timestamp and accumulated within each day.
    Trips carried over from earlier days are a constant offset, so they are added after the daily aggregation.
    """
    deltas = (
        rides.filter(HAS_POSITIVE_DURATION)
        .selectExpr(
            "service_type",
            "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (instant, step)",
        )
        .groupBy("service_type", "instant")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("pickups"),
        )
        .withColumn("pickup_date", extract_date("instant"))
    )
    intraday_window = Window.partitionBy("pickup_date", "service_type").orderBy(
        "instant"
    )
    peak_sort_key = F.struct((-F.col("load")).alias("depth"), "instant")
    daily_peaks = (
        deltas.withColumn("load", F.sum("change").over(intraday_window))
        .groupBy("pickup_date", "service_type")
        .agg(
            F.sum("pickups").alias("trips_started"),
            F.sum("change").alias("change"),
            F.min(F.when(F.col("pickups") > 0, peak_sort_key)).alias("peak"),
        )
    )
    prior_days_window = (
        Window.partitionBy("service_type")
        .orderBy("pickup_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_peaks.select(
        "service_type",
        "pickup_date",
        "trips_started",
        (
            F.zeroifnull(F.sum("change").over(prior_days_window)) - F.col("peak.depth")
        ).alias("peak_trips"),
        F.col("peak.instant").alias("peak_at"),
    ).filter("trips_started > 0")


def approx_duration_quantiles(rides: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate p50 and p95 trip durations per pickup zone and hour, with rank error at most ``1 / accuracy``."""
    return (
        rides.filter(HAS_POSITIVE_DURATION)
        .groupBy("pulocationid", F.hour("pickup_datetime").alias("pickup_hour"))
        .agg(
            F.count("*").alias("trip_count"),
            F.percentile_approx(trip_duration_seconds(), [0.5, 0.95], accuracy).alias(
                "at"
            ),
        )
        .selectExpr(
            "pulocationid",
            "pickup_hour",
            "trip_count",
            "at[0] AS p50_seconds",
            "at[1] AS p95_seconds",
        )
    )


def summarise_for_hire_operators(rides: DataFrame) -> DataFrame:
    """Compute the ride count, market share, shared rides and active bases per pickup month and operator.

    Base codes are trimmed and lowercased before counting because the feed formats them inconsistently.
    """
    base_code = F.nullif(ascii_lower(F.trim("dispatching_base_num")), F.lit(""))
    operator_totals = rides.groupBy(
        month_start("pickup_datetime").alias("pickup_month"), "hvfhs_license_num"
    ).agg(
        F.count("*").alias("ride_count"),
        F.count_if(F.col("sr_flag") == 1).alias("shared_rides"),
        F.count_distinct(base_code).alias("active_bases"),
    )
    monthly_ride_count = F.sum("ride_count").over(Window.partitionBy("pickup_month"))
    return operator_totals.withColumn(
        "market_share", F.col("ride_count") / monthly_ride_count
    )
