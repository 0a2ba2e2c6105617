"""Forecast each zone's daily pickups as a recent level multiplied by weekly seasonality.

Both are exponentially weighted averages: the level decays within weeks, the seasonality within a year. Most zones
have too few trips for a reliable estimate, so each is shrunk toward a prior based on its share of citywide demand,
with less shrinkage as its own counts grow (a gamma-Poisson estimate).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.frames import checkpoint, collect_metadata_rows
from tripmill.functions.wallclock import extract_date
from tripmill.models.training import EvaluationResult

LEVEL_HALF_LIFE_DAYS = 14
PATTERN_HALF_LIFE_DAYS = 180

# A zone's own data outweighs the citywide prior once it has more than this many trips.
PRIOR_TRIPS = 50.0
WEEKDAYS = range(7)


def _sum_weekday_weights(
    first_day: date, last_day: date, half_life: int
) -> list[float]:
    """Sum the decay weights per weekday over the date range, including days without trips."""
    totals = [0.0 for _ in WEEKDAYS]
    for age in range((last_day - first_day).days + 1):
        totals[(last_day - timedelta(age)).weekday()] += 0.5 ** (age / half_life)
    return totals


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (observed + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)


def estimate_weekday_rates(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each zone's ``history_trips`` and expected weekday ``rates`` (Monday first) from daily ``trips`` counts."""
    if (last_day - first_day).days < 6:
        raise ValueError("the history must span at least a week")
    age = F.datediff(F.lit(last_day), "pickup_date")
    weighted = history.select(
        "pulocationid",
        "trips",
        F.weekday("pickup_date").alias("weekday"),
        (F.col("trips") * F.pow(0.5, age / LEVEL_HALF_LIFE_DAYS)).alias("recent"),
        (F.col("trips") * F.pow(0.5, age / PATTERN_HALF_LIFE_DAYS)).alias("usual"),
    )
    weekday_sums = [
        F.expr(f"sum(IF(weekday = {d}, usual, 0)) AS usual_{d}") for d in WEEKDAYS
    ]
    agg_exprs = [F.sum("recent").alias("recent"), *weekday_sums]
    city_recent, *city_seasonal = (
        total or 0.0 for total in collect_metadata_rows(weighted.agg(*agg_exprs))[0]
    )

    seasonal_weights = _sum_weekday_weights(first_day, last_day, PATTERN_HALF_LIFE_DAYS)
    recent_weights = _sum_weekday_weights(first_day, last_day, LEVEL_HALF_LIFE_DAYS)
    city_rates = [city_seasonal[d] / seasonal_weights[d] for d in WEEKDAYS]
    city_trend = city_recent / (
        sum(city_rates[d] * recent_weights[d] for d in WEEKDAYS) or 1.0
    )

    share = F.col("usual") / (sum(city_seasonal) or 1.0)
    level = share * city_trend * _smoothed_ratio(F.col("recent"), share * city_recent)
    rates = [
        level
        * city_rates[d]
        * _smoothed_ratio(F.col(f"usual_{d}"), share * city_seasonal[d])
        for d in WEEKDAYS
    ]
    return (
        weighted.groupBy("pulocationid")
        .agg(
            F.sum("trips").alias("history_trips"),
            F.sum("usual").alias("usual"),
            *agg_exprs,
        )
        .select("pulocationid", "history_trips", F.array(*rates).alias("rates"))
    )


def forecast_and_evaluate(
    trips: DataFrame, first_day: date, last_day: date, days_ahead: int
) -> EvaluationResult:
    """Forecast the days after ``last_day`` and evaluate against actuals. The baseline is each zone's daily mean."""
    forecast_end = last_day + timedelta(days_ahead)
    daily_counts = checkpoint(
        trips.select(
            "pulocationid", extract_date("pickup_datetime").alias("pickup_date")
        )
        .filter(
            F.isnotnull("pulocationid")
            & F.col("pickup_date").between(first_day, forecast_end)
        )
        .groupBy("pulocationid", "pickup_date")
        .agg(F.count("*").alias("trips"))
    )
    in_history = F.col("pickup_date") <= last_day
    forecasts = checkpoint(
        estimate_weekday_rates(daily_counts.filter(in_history), first_day, last_day)
        .withColumn(
            "pickup_date",
            F.explode(F.sequence(F.lit(last_day + timedelta(1)), F.lit(forecast_end))),
        )
        .join(daily_counts.filter(~in_history), ["pulocationid", "pickup_date"], "left")
        .selectExpr(
            "pulocationid",
            "pickup_date",
            "coalesce(trips, 0) AS actual_trips",
            "rates[weekday(pickup_date)] AS forecast_trips",
            f"history_trips / {(last_day - first_day).days + 1} AS baseline",
        )
    )
    metrics = forecasts.selectExpr(
        "sqrt(avg(pow(actual_trips - forecast_trips, 2))) AS root_mean_squared_error",
        "sqrt(avg(pow(actual_trips - baseline, 2))) AS baseline_root_mean_squared_error",
    )
    return EvaluationResult(forecasts.drop("baseline"), metrics.first().asDict())
