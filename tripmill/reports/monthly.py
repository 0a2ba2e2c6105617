"""Monthly revenue report by service and pickup zone.

The input is not cleaned: refunds, duplicates and out-of-range dates are included, and null keys form groups.
The report is derived from additive totals, so batch, incremental and streaming jobs share one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.money import to_cents, to_dollars
from tripmill.functions.wallclock import month_start

REPORT_KEYS = ("revenue_zone", "revenue_month", "service_type")

# Report measures mapped to their source columns. Downstream consumers depend on the misspelling "montly".
SUM_COLUMNS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
    "revenue_monthly_congestion_surcharge": "congestion_surcharge",
}
MEAN_COLUMNS = {
    "avg_montly_passenger_count": "passenger_count",
    "avg_montly_trip_distance": "trip_distance",
}

REPORT_INPUTS = (
    "pulocationid",
    "pickup_datetime",
    "service_type",
    *SUM_COLUMNS.values(),
    *MEAN_COLUMNS.values(),
)
TOTALS_DDL = ", ".join(
    [
        "revenue_zone bigint, revenue_month timestamp_ntz, service_type string",
        *(f"{column}_cents bigint" for column in SUM_COLUMNS.values()),
        *(
            f"{column}_sum double, {column}_count bigint"
            for column in MEAN_COLUMNS.values()
        ),
        "trip_count bigint",
    ]
)


def aggregate_revenue_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trips by report key into totals in cents, a sum and count for each mean, and ``trip_count``."""
    mean_inputs = {
        column: F.nanvl(column, F.lit(None)) for column in MEAN_COLUMNS.values()
    }
    return trips.groupBy(
        F.col("pulocationid").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *(
            F.sum(to_cents(column)).alias(f"{column}_cents")
            for column in SUM_COLUMNS.values()
        ),
        *(F.sum(value).alias(f"{column}_sum") for column, value in mean_inputs.items()),
        *(
            F.count(value).alias(f"{column}_count")
            for column, value in mean_inputs.items()
        ),
        F.count("*").alias("trip_count"),
    )


def build_report_from_totals(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the 13 report columns from ``totals``, followed by any ``extra_columns``."""
    return totals.select(
        *REPORT_KEYS,
        *(
            to_dollars(f"{column}_cents").alias(name)
            for name, column in SUM_COLUMNS.items()
        ),
        *(
            F.try_divide(f"{column}_sum", f"{column}_count").alias(name)
            for name, column in MEAN_COLUMNS.items()
        ),
        *extra_columns,
    )


def monthly_revenue(trips: DataFrame) -> DataFrame:
    """Build the report from the combined trips, using one scan and one shuffle of partial aggregates."""
    return build_report_from_totals(aggregate_revenue_totals(trips))


def trips_per_service(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service_type").count()
