"""Predict trip duration from service type, pickup time, distance and zones.

The model is linear in log pace (minutes per mile). Traffic has a multiplicative rather than additive effect on
duration, and fitting in log space targets the median, which keeps the absolute error low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.feeds import ROUTE_COLUMNS, Period
from tripmill.functions.wallclock import trip_duration_seconds
from tripmill.models.regression import least_squares
from tripmill.models.training import (
    EvaluationResult,
    LinearModel,
    delivered_before,
    with_context_features,
)

SHORTEST_MINUTES, LONGEST_MINUTES = 1.0, 180.0
MAX_TRIP_MILES = 100
NUMERIC_FEATURES = ("is_green", "log_miles", "log_miles_squared")


def prepare_labeled_trips(trips: DataFrame) -> DataFrame:
    """Add the ``actual_minutes`` label and keep trips with a plausible duration and distance."""
    return (
        trips.withColumn("actual_minutes", trip_duration_seconds() / 60)
        .filter(F.col("actual_minutes").between(SHORTEST_MINUTES, LONGEST_MINUTES))
        .filter(f"trip_distance > 0 AND trip_distance <= {MAX_TRIP_MILES}")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    log_miles = F.log("trip_distance")
    return with_context_features(trips).withColumns(
        {"log_miles": log_miles, "log_miles_squared": log_miles * log_miles}
    )


def train(labeled_trips: DataFrame, path: str) -> None:
    train_df = _with_features(labeled_trips).withColumn(
        "label", F.expr("ln(actual_minutes / trip_distance)")
    )
    LinearModel.fit(train_df, NUMERIC_FEATURES, least_squares, path)


def predict(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_minutes`` using a saved model. Trips must have a pickup time and a positive distance."""
    scored = LinearModel.load(trips.sparkSession, path).with_score(
        _with_features(trips)
    )
    minutes = F.exp("score") * F.col("trip_distance")
    clipped_minutes = F.least(
        F.greatest(minutes, F.lit(SHORTEST_MINUTES)), F.lit(LONGEST_MINUTES)
    )
    return scored.select(*trips.columns, clipped_minutes.alias("predicted_minutes"))


def train_and_evaluate(
    trips: DataFrame, holdout_start: Period, path: str
) -> EvaluationResult:
    """Train on deliveries before ``holdout_start`` and evaluate on the rest. The baseline predicts the training median."""
    labeled_trips = prepare_labeled_trips(trips)
    is_train = delivered_before(holdout_start)
    train(labeled_trips.filter(is_train), path)
    holdout_df = labeled_trips.filter(~is_train).select(
        "service_type",
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "trip_distance",
        "actual_minutes",
    )
    predictions = predict(holdout_df, path)

    # Valid durations are whole seconds up to three hours, so there are at most 10,800 distinct values.
    duration_counts = labeled_trips.filter(is_train).groupBy("actual_minutes").count()
    median = duration_counts.agg(
        F.percentile("actual_minutes", 0.5, F.col("count"))
    ).first()[0]
    metrics = predictions.agg(
        F.avg(F.abs(F.col("actual_minutes") - F.col("predicted_minutes"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col("actual_minutes") - median)).alias(
            "baseline_mean_absolute_error"
        ),
    )
    return EvaluationResult(predictions, metrics.first().asDict())
