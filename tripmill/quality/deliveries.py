"""Completeness, timeliness and validity metrics for each monthly delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tripmill.feeds import (
    DELIVERY_COLUMNS,
    DELIVERY_DDL,
    PERIOD_COLUMNS,
    ROUTE_COLUMNS,
    SERVICES,
    SHARED_COLUMNS,
)
from tripmill.frames import create_local_df
from tripmill.functions.money import money_sum
from tripmill.functions.values import is_missing
from tripmill.functions.wallclock import month_index, month_start, months_late
from tripmill.operators.cleaning import has_zero_passengers
from tripmill.plans.layout import enumerate_deliveries

# 2 ** 14 registers: a standard error of 0.8 percent in sketches of about 8 kB.
SKETCH_BITS = 14


def audit_missing_and_zero_values(
    trips: DataFrame, columns: Sequence[str] = SHARED_COLUMNS
) -> DataFrame:
    """Count missing and zero values per delivery and column in one pass. Only numeric columns have a zero count."""
    audits = []
    for field in trips.select(*columns).schema:
        is_numeric = isinstance(field.dataType, NumericType)
        zero_count_sql = (
            f"count_if(`{field.name}` = 0)" if is_numeric else "CAST(NULL AS bigint)"
        )
        audits.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.expr("count(*) AS row_count"),
                F.count_if(is_missing(field.name, field.dataType)).alias(
                    "missing_count"
                ),
                F.expr(f"{zero_count_sql} AS zero_count"),
            )
        )
    return (
        trips.groupBy(*DELIVERY_COLUMNS)
        .agg(F.array(*audits).alias("audits"))
        .select(*DELIVERY_COLUMNS, F.inline("audits"))
    )


def month_coverage(
    rides: DataFrame, years: Sequence[int], services: Sequence[str] = SERVICES
) -> DataFrame:
    """Return row count, days covered and month-over-month volume ratio per expected delivery, even if missing."""
    pickup_day_bit = F.when(
        months_late() == 0, F.expr("shiftleft(1L, day(pickup_datetime))")
    )
    delivery_stats = (
        rides.filter(F.col("file_year").isin(list(years)))
        .groupBy(*DELIVERY_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.bit_count(F.bit_or(pickup_day_bit)).cast("bigint").alias("days_covered"),
        )
    )
    previous_month = (
        Window.partitionBy("service_type")
        .orderBy(month_index(*PERIOD_COLUMNS))
        .rangeBetween(-1, -1)
    )
    return (
        create_local_df(
            rides.sparkSession, enumerate_deliveries(services, years), DELIVERY_DDL
        )
        .join(delivery_stats, list(DELIVERY_COLUMNS), "left")
        .fillna(0, ["row_count", "days_covered"])
        .withColumn(
            "volume_ratio",
            F.try_divide("row_count", F.sum("row_count").over(previous_month)),
        )
    )


def out_of_period_trips(trips: DataFrame) -> DataFrame:
    """Aggregate each delivery's trip count and revenue by the lag in months between pickup and delivery."""
    return trips.groupBy(*DELIVERY_COLUMNS, months_late().alias("months_late")).agg(
        F.count("*").alias("trip_count"), money_sum("total_amount").alias("revenue")
    )


def cleaning_policy_impact(trips: DataFrame) -> DataFrame:
    """Compare monthly metrics on raw data, with zero-passenger trips dropped, and with null counts filled with 0."""
    is_retained = ~has_zero_passengers()
    return trips.groupBy(
        "service_type", month_start("pickup_datetime").alias("revenue_month")
    ).agg(
        F.count("*").alias("raw_trips"),
        F.count_if(is_retained).alias("dropped_trips"),
        money_sum("total_amount").alias("raw_revenue"),
        money_sum(F.when(is_retained, F.col("total_amount"))).alias("dropped_revenue"),
        F.avg("passenger_count").alias("raw_avg_passengers"),
        F.avg(F.when(is_retained, F.col("passenger_count"))).alias(
            "dropped_avg_passengers"
        ),
        F.avg(F.zeroifnull("passenger_count")).alias("filled_avg_passengers"),
    )


def build_delivery_sketches(rides: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches, a few kilobytes per delivery, for estimating distinct routes and trips."""

    def build_sketch(*columns: str) -> Column:
        # xxhash64 skips nulls, so include each column's null flag in the hash.
        return F.hll_sketch_agg(
            F.xxhash64(*columns, *map(F.isnull, columns)), SKETCH_BITS
        )

    return rides.groupBy(*DELIVERY_COLUMNS).agg(
        F.count("*").alias("row_count"),
        build_sketch(*ROUTE_COLUMNS).alias("routes"),
        build_sketch("pickup_datetime", "dropoff_datetime", *ROUTE_COLUMNS).alias(
            "trips"
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per delivery and per year from the sketches alone. Yearly rows have a null month."""
    return sketches.groupingSets(
        [DELIVERY_COLUMNS, ("service_type", "file_year")], *DELIVERY_COLUMNS
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
        F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("distinct_trips"),
    )
