"""Entry points that run each report against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.feeds import FOR_HIRE, GREEN, ROUTE_COLUMNS, YELLOW
from tripmill.functions.wallclock import extract_date
from tripmill.operators import harmonise
from tripmill.operators.user_code import with_udf_column, with_predictions
from tripmill.reports import demand, monthly, revenue, routes, scoring
from tripmill.sources.tables import Tables


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue by pickup zone and service."""
    return monthly.monthly_revenue(Tables(spark, folder).trips())


def harmonise_trip_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Union yellow and green trips on their 18 shared columns, tagging each row with its service."""
    return harmonise.harmonise(Tables(spark, folder).feeds())


def union_on_shared_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Union all three feeds on the columns common to their schemas."""
    return harmonise.union_on_shared_columns(
        Tables(spark, folder).feeds([GREEN, YELLOW, FOR_HIRE])
    )


def trips_per_service(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips per service in the combined table."""
    return monthly.trips_per_service(Tables(spark, folder).trips())


def daily_revenue_by_sql(
    spark: SparkSession, folder: str, statement: str = revenue.DAILY_REVENUE_SQL
) -> DataFrame:
    """Run SQL against the ``trips_data`` view. The default query returns revenue per day and service."""
    return revenue.run_sql(Tables(spark, folder).trips(), statement)


def hourly_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly trip counts and revenue per service and pickup zone."""
    return revenue.hourly_zone_revenue(Tables(spark, folder).trips())


def green_vs_yellow_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compare green and yellow revenue per pickup zone and month."""
    return revenue.compare_services(
        Tables(spark, folder).trips(), GREEN.service, YELLOW.service
    )


def caller_function_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return for-hire trips with the dispatch base number parsed by a Python UDF."""
    rides = Tables(spark, folder).read(FOR_HIRE)
    pickups = rides.select(
        "dispatching_base_num",
        "pulocationid",
        extract_date("pickup_datetime").alias("pickup_date"),
    )
    return with_udf_column(
        pickups, "base_number", scoring.base_number, ["dispatching_base_num"], "int"
    )


def batch_score_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each trip's duration with a user-defined model."""
    trips = (
        Tables(spark, folder)
        .trips()
        .select("service_type", "pickup_datetime", *ROUTE_COLUMNS, "trip_distance")
    )
    return with_predictions(
        trips,
        "predicted_minutes",
        scoring.pace_model,
        ["pickup_datetime", "trip_distance"],
    )


def borough_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly revenue by borough and service, with subtotals and a grand total."""
    tables = Tables(spark, folder)
    return revenue.borough_revenue_rollup(tables.trips(), tables.zones())


def top_zones_per_month(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Return the top pickup zones by revenue for each service and month."""
    tables = Tables(spark, folder)
    return revenue.top_zones_per_month(tables.trips(), tables.zones(), top)


def year_over_year_revenue(
    spark: SparkSession, folder: str, year: int = 2021
) -> DataFrame:
    """Compare each zone's monthly revenue with the same month of the previous year."""
    return revenue.year_over_year_revenue(Tables(spark, folder).trips(), year)


def rolling_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue per zone, with rolling seven-day and month-to-date totals."""
    return revenue.rolling_zone_revenue(Tables(spark, folder).trips())


def tips_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each payment type's trip share and tip rate per service and month."""
    return revenue.tips_by_payment_type(Tables(spark, folder).trips())


def service_share_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each service's share of pickups per borough and month."""
    tables = Tables(spark, folder)
    return demand.service_share_by_borough(tables.rides(), tables.zones())


def for_hire_operator_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each for-hire operator's monthly ride count, market share, shared rides and active bases."""
    return demand.summarise_for_hire_operators(Tables(spark, folder).read(FOR_HIRE))


def hour_of_week_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pickup count and median speed per borough, weekday and hour."""
    tables = Tables(spark, folder)
    return demand.hour_of_week_demand(tables.trips(), tables.zones())


def peak_concurrent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Find the peak number of concurrent trips per service and day, as a proxy for required fleet size."""
    return demand.peak_concurrent_trips(Tables(spark, folder).rides())


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50 and p95 trip durations per pickup zone and hour of day."""
    return demand.approx_duration_quantiles(Tables(spark, folder).rides())


def route_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the origin-destination matrix across all services."""
    return routes.route_matrix(Tables(spark, folder).rides())


def approx_frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service's most frequent routes, with approximate trip counts."""
    return routes.approx_frequent_routes(Tables(spark, folder).rides())


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank zones using PageRank weighted by trip count."""
    return routes.zone_flow_rank(Tables(spark, folder).rides())


def zone_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into catchment areas by their most frequent destinations."""
    return routes.zone_catchments(Tables(spark, folder).rides())


def fastest_zone_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortest paths, by median travel time, from the busiest zone to every reachable zone."""
    return routes.fastest_zone_paths(Tables(spark, folder).rides())
