"""Trip audits for duplicates, mismatched totals, refunds, fare outliers and unknown zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.feeds import (
    DELIVERY_COLUMNS,
    PERIOD_COLUMNS,
    ROUTE_COLUMNS,
    SHARED_COLUMNS,
)
from tripmill.frames import materialise
from tripmill.functions.money import to_cents, to_dollars
from tripmill.functions.wallclock import month_index
from tripmill.operators.joins import join_lookup
from tripmill.operators.quantiles import Quantile, exact_quantiles

TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")

# The charges that make up a trip's total. Only green trips have ehail_fee.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "ehail_fee",
)


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return trips duplicated within or across deliveries, with the excess revenue the duplicates add.

    Duplicates are counted map-side, and each trip's collected set of deliveries is bounded by the number of months.
    """
    dedup_keys = [
        *TIMESTAMP_COLUMNS,
        "service_type",
        *(name for name in SHARED_COLUMNS if name not in TIMESTAMP_COLUMNS),
    ]
    return (
        trips.groupBy(*dedup_keys)
        .agg(
            F.count("*").alias("copies"),
            F.size(F.collect_set(month_index(*PERIOD_COLUMNS))).alias("deliveries"),
        )
        .filter("copies > 1")
        .select(
            "service_type",
            *TIMESTAMP_COLUMNS,
            *ROUTE_COLUMNS,
            "total_amount",
            "copies",
            F.col("deliveries").cast("bigint"),
            to_dollars(to_cents("total_amount") * (F.col("copies") - 1)).alias(
                "excess_revenue"
            ),
        )
    )


def total_amount_reconciliation(trips: DataFrame) -> DataFrame:
    """Reconcile ``total_amount`` against the sum of the available charge columns, per delivery and vendor."""
    expected_cents = sum(
        F.zeroifnull(to_cents(name)) for name in CHARGE_COLUMNS if name in trips.columns
    )
    return (
        trips.withColumn("gap", to_cents("total_amount") - expected_cents)
        .groupBy(*DELIVERY_COLUMNS, "vendorid")
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("count_if(gap IS NULL) AS no_total"),
            F.expr("count_if(gap = 0) AS balanced"),
            F.expr("count_if(gap > 0) AS total_too_high"),
            F.expr("count_if(gap < 0) AS total_too_low"),
            F.expr("coalesce(sum(gap), 0) AS net_gap_cents"),
        )
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match refunds to charges by comparing their counts per trip and amount, without pairing individual rows."""
    return (
        trips.filter("total_amount <> 0 AND NOT isnan(total_amount)")
        .groupBy(
            "service_type",
            "vendorid",
            *TIMESTAMP_COLUMNS,
            *ROUTE_COLUMNS,
            F.abs(to_cents("total_amount")).alias("amount_cents"),
        )
        .agg(
            F.expr("count_if(total_amount < 0) AS refund_count"),
            F.expr("count_if(total_amount > 0) AS charge_count"),
        )
        .filter("refund_count > 0")
        .withColumn(
            "unmatched_refunds", F.expr("greatest(refund_count - charge_count, 0)")
        )
    )


def unknown_zone_audit(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the pickup and dropoff zone ids, including null, that are missing from the lookup table."""
    zone_usage = (
        rides.selectExpr(
            "service_type",
            "pickup_datetime",
            "stack(2, 'pickup', pulocationid, 'dropoff', dolocationid) AS (trip_end, locationid)",
        )
        .groupBy("service_type", "trip_end", "locationid")
        .agg(
            F.count("*").alias("trip_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    return join_lookup(
        zone_usage, zones.select("locationid"), ["locationid"], "left_anti"
    ).select(*zone_usage.columns)


def fare_outliers_by_route(
    trips: DataFrame, iqr_multiplier: float = 3, min_trips: int = 5
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` interquartile ranges outside their route's quartiles."""
    valid_fares = trips.filter(
        "pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND fare_amount > 0"
    ).select("service_type", "pickup_datetime", *ROUTE_COLUMNS, "fare_amount")
    quantile_specs = {
        "q1": Quantile(0.25, interpolated=False),
        "q3": Quantile(0.75, interpolated=False),
    }
    fare_cents = to_cents("fare_amount")
    quartiles = exact_quantiles(
        valid_fares, ROUTE_COLUMNS, fare_cents, quantile_specs
    ).filter(F.col("value_count") >= min_trips)
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    return (
        join_lookup(
            valid_fares,
            materialise(quartiles.select(*ROUTE_COLUMNS, *quantile_specs)),
            ROUTE_COLUMNS,
            "inner",
        )
        .filter(~fare_cents.between(F.col("q1") - margin, F.col("q3") + margin))
        .select(
            *valid_fares.columns,
            to_dollars("q1").alias("q1_fare"),
            to_dollars("q3").alias("q3_fare"),
        )
    )
