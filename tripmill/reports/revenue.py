"""Revenue by hour, day, zone, borough and payment type.

Every report first reduces the trips with a map-side aggregation. Joins and windows then process at most one row
per zone and time period, so busy zones do not cause skew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.feeds import SHARED_COLUMNS
from tripmill.frames import create_local_df
from tripmill.functions.money import to_cents, to_dollars, money_sum
from tripmill.functions.wallclock import (
    extract_date,
    hour_start,
    month_start,
    wall_time,
)
from tripmill.operators.joins import join_lookup, join_null_safe
from tripmill.operators.zones import with_pickup_borough

TRIPS_VIEW = "trips_data"

DAILY_REVENUE_SQL = f"""
SELECT
    CAST(pickup_datetime AS DATE) AS pickup_date,
    service_type,
    count(*) AS trip_count,
    sum(CAST(rint(total_amount * 100) AS BIGINT)) / 100 AS revenue,
    avg(trip_distance) AS avg_trip_distance
FROM {TRIPS_VIEW}
GROUP BY pickup_date, service_type
"""


def _revenue_zone() -> Column:
    return F.col("pulocationid").alias("revenue_zone")


def _revenue_month() -> Column:
    return month_start("pickup_datetime").alias("revenue_month")


def run_sql(trips: DataFrame, statement: str) -> DataFrame:
    """Register the shared columns and ``service_type`` as the temp view ``trips_data``, then run ``statement``."""
    trips.select(*SHARED_COLUMNS, "service_type").createOrReplaceTempView(TRIPS_VIEW)
    return trips.sparkSession.sql(statement)


def hourly_zone_revenue(trips: DataFrame) -> DataFrame:
    """Compute hourly trip counts and revenue per service and pickup zone."""
    return trips.groupBy(
        "service_type",
        _revenue_zone(),
        hour_start("pickup_datetime").alias("revenue_hour"),
    ).agg(F.count("*").alias("trip_count"), money_sum("total_amount").alias("revenue"))


def compare_services(
    trips: DataFrame, left_service: str = "green", right_service: str = "yellow"
) -> DataFrame:
    """Compare two services per zone and month. ``revenue_gap`` is the right service's revenue minus the left's."""

    def aggregate_service(service: str) -> DataFrame:
        return (
            trips.filter(F.col("service_type") == service)
            .groupBy(_revenue_zone(), _revenue_month())
            .agg(
                F.count("*").alias(f"{service}_count"),
                F.sum(to_cents("total_amount")).alias(f"{service}_cents"),
            )
        )

    join_keys = ["revenue_zone", "revenue_month"]
    return join_null_safe(
        aggregate_service(left_service),
        aggregate_service(right_service),
        join_keys,
        "full",
    ).select(
        *join_keys,
        *(
            F.zeroifnull(f"{service}_count").alias(f"{service}_count")
            for service in (left_service, right_service)
        ),
        *(
            to_dollars(f"{service}_cents").alias(f"{service}_revenue")
            for service in (left_service, right_service)
        ),
        to_dollars(
            F.col(f"{right_service}_cents") - F.col(f"{left_service}_cents")
        ).alias("revenue_gap"),
    )


def borough_revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up revenue and tips by month, borough and service. ``level`` distinguishes subtotals from null keys."""
    per_zone = trips.groupBy(_revenue_month(), "pulocationid", "service_type").agg(
        F.count("*").alias("trips"),
        F.sum(to_cents("total_amount")).alias("total_cents"),
        F.sum(to_cents("tip_amount")).alias("tip_cents"),
    )
    # Spark's rollup returns no rows for empty input, so add a placeholder row to guarantee a grand total.
    placeholder_df = create_local_df(trips.sparkSession, [(0,)], "trips bigint")
    levels = F.lit(["service", "borough", "month", "total"])
    return (
        with_pickup_borough(per_zone, zones)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("revenue_month", "borough", "service_type")
        .agg(
            levels[F.bit_count(F.grouping_id())].alias("level"),
            F.sum("trips").alias("trip_count"),
            to_dollars(F.sum("total_cents")).alias("revenue"),
            to_dollars(F.sum("tip_cents")).alias("tips"),
        )
        .filter("trip_count > 0 OR level = 'total'")
        .select(
            "level",
            "revenue_month",
            "borough",
            "service_type",
            "trip_count",
            "revenue",
            "tips",
        )
    )


def top_zones_per_month(trips: DataFrame, zones: DataFrame, top: int = 10) -> DataFrame:
    """Return the top pickup zones by revenue for each service and month, breaking ties by lowest zone id."""
    rank_window = Window.partitionBy("service_type", "revenue_month").orderBy(
        F.desc("total_cents"), "revenue_zone"
    )
    ranked = (
        trips.filter(
            "pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND total_amount IS NOT NULL"
        )
        .groupBy("service_type", _revenue_month(), _revenue_zone())
        .agg(
            F.sum(to_cents("total_amount")).alias("total_cents"),
            F.count("*").alias("trip_count"),
        )
        .withColumn("zone_rank", F.row_number().over(rank_window))
        .filter(F.col("zone_rank") <= top)
    )
    zone_names = zones.selectExpr("locationid AS revenue_zone", "zone_name")
    return join_lookup(ranked, zone_names, ["revenue_zone"]).select(
        "service_type",
        "revenue_month",
        "zone_rank",
        "revenue_zone",
        "zone_name",
        to_dollars("total_cents").alias("revenue"),
        "trip_count",
    )


def year_over_year_revenue(trips: DataFrame, year: int) -> DataFrame:
    """Compare each zone's revenue in each pickup month of ``year`` with the same month of the previous year."""
    pickup = F.col("pickup_datetime")

    def year_start(calendar_year: int) -> Column:
        return wall_time(datetime(calendar_year, 1, 1))

    def sum_cents_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, to_cents("total_amount"))))

    change_cents = F.col("later") - F.col("earlier")
    return (
        trips.filter((pickup >= year_start(year - 1)) & (pickup < year_start(year + 1)))
        .groupBy("service_type", _revenue_zone(), F.month(pickup).alias("month_no"))
        .agg(
            sum_cents_if(pickup < year_start(year)).alias("earlier"),
            sum_cents_if(pickup >= year_start(year)).alias("later"),
        )
        .select(
            "service_type",
            "revenue_zone",
            "month_no",
            to_dollars("earlier").alias(f"revenue_{year - 1}"),
            to_dollars("later").alias(f"revenue_{year}"),
            to_dollars(change_cents).alias("revenue_change"),
            F.when(F.col("earlier") > 0, change_cents / F.col("earlier")).alias(
                "growth"
            ),
        )
    )


def rolling_zone_revenue(trips: DataFrame) -> DataFrame:
    """Compute daily revenue per pickup zone, with rolling seven-calendar-day and month-to-date totals."""
    daily_totals = (
        trips.filter(F.isnotnull("pickup_datetime"))
        .groupBy(_revenue_zone(), extract_date("pickup_datetime").alias("pickup_date"))
        .agg(F.zeroifnull(F.sum(to_cents("total_amount"))).alias("day_cents"))
    )
    week_window = (
        Window.partitionBy("revenue_zone")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-6, 0)
    )
    month_window = Window.partitionBy(
        "revenue_zone", F.trunc("pickup_date", "month")
    ).orderBy("pickup_date")
    return (
        daily_totals.withColumn("day_revenue", to_dollars("day_cents"))
        .withColumn("week_revenue", to_dollars(F.sum("day_cents").over(week_window)))
        .withColumn("month_to_date", to_dollars(F.sum("day_cents").over(month_window)))
        .drop("day_cents")
    )


def tips_by_payment_type(trips: DataFrame) -> DataFrame:
    """Compute each payment type's trip share and tip rate per service and month.

    The tip rate is total tips divided by total fares, over trips with a positive fare and a non-null tip.
    """
    has_fare_and_tip = (F.col("fare_amount") > 0) & F.isnotnull("tip_amount")
    totals = trips.groupBy("service_type", _revenue_month(), "payment_type").agg(
        F.count("*").alias("trip_count"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_count"),
        F.sum(F.when(has_fare_and_tip, to_cents("tip_amount"))).alias("tip_cents"),
        F.sum(F.when(has_fare_and_tip, to_cents("fare_amount"))).alias("fare_cents"),
    )
    monthly_trip_count = F.sum("trip_count").over(
        Window.partitionBy("service_type", "revenue_month")
    )
    return totals.select(
        "service_type",
        "revenue_month",
        "payment_type",
        "trip_count",
        (F.col("trip_count") / monthly_trip_count).alias("trip_share"),
        "tipped_count",
        F.try_divide("tip_cents", "fare_cents").alias("tip_rate"),
    )
