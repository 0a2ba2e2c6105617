"""Score trips for meter faults and overcharging that fixed rules miss.

A 90-dollar fare and a two-mile trip each pass validation, but together they are suspicious. Two regressions are
therefore fitted on normal trips: fare on distance and duration, and duration on distance and time of day.
A trip's score is the larger of its two absolute residuals, in robust standard deviations.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.frames import run_concurrently
from tripmill.functions.wallclock import trip_duration_seconds
from tripmill.models.duration import prepare_labeled_trips
from tripmill.models.regression import least_squares, weighted_sum
from tripmill.storage import Storage

FLAT_TARIFF, UNKNOWN_TARIFF = 2, 99

# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349

# Meters charge in discrete increments, so residuals of a few percent are normal even with clean training data.
MIN_SPREAD = 0.05
REFIT_MAX_STDDEVS = 4


@dataclass(frozen=True)
class RegressionSpec:
    """A linear regression for the target column ``subject``, or its logarithm, with the scale of its residuals."""

    subject: str
    terms: Sequence[str]
    logarithmic: bool
    weights: Sequence[float] = ()
    spread: float = 1.0

    def expected(self) -> Column:
        linear_predictor = weighted_sum(
            [F.expr(term) for term in self.terms], self.weights
        )
        return (
            F.exp(linear_predictor)
            if self.logarithmic
            else _clip_lower(linear_predictor, 0.01)
        )

    def departure(self) -> Column:
        """Return the standardized residual, ``log(actual / expected) / spread``. Null if an input is null."""
        return F.log(F.col(self.subject) / self.expected()) / self.spread

    def fitted_to(self, trips: DataFrame) -> RegressionSpec:
        """Fit by least squares, then refit without the outliers from the initial fit."""
        initial_fit = self._least_squares(trips)
        q1, median, q3 = trips.agg(
            F.percentile_approx(initial_fit.departure(), [0.25, 0.5, 0.75], 1000)
        ).first()[0]
        robust_stddev = max((q3 - q1) / IQR_PER_STDDEV, MIN_SPREAD)
        inliers = trips.filter(
            F.abs(initial_fit.departure() - median) <= REFIT_MAX_STDDEVS * robust_stddev
        )
        return replace(self._least_squares(inliers), spread=robust_stddev)

    def _least_squares(self, trips: DataFrame) -> RegressionSpec:
        # Weight errors relative to the target so that one extreme fare cannot dominate the fit.
        target = F.col(self.subject)
        label, sample_weight = (
            (F.log(target), None)
            if self.logarithmic
            else (target, F.pow(target + 1, -2))
        )
        weights = least_squares(
            trips, label, [F.expr(term) for term in self.terms], sample_weight
        )
        return replace(self, weights=weights, spread=1.0)


# The two unfitted regressions. Duration depends on distance, service type, daytime and rush hours.
FARE_SPEC = RegressionSpec(
    "fare", ("flat", "(1 - flat) * miles", "(1 - flat) * minutes"), logarithmic=False
)
DURATION_SPEC = RegressionSpec(
    "minutes",
    (
        "ln(miles)",
        "pow(ln(least(miles, 100)), 2)",
        "IF(service_type = 'green', 1, 0)",
        "IF(hour(pickup_datetime) BETWEEN 6 AND 19, 1, 0)",
        "IF(weekday(pickup_datetime) < 5 AND hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18, 19), 1, 0)",
    ),
    logarithmic=True,
)


def _clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip ``value`` to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower_bound, lower_bound).otherwise(value)


def _with_absolute_measures(trips: DataFrame) -> DataFrame:
    """Add the meter readings as positive values, plus a flat-tariff flag. A refund is scored like the charge it reverses."""
    return trips.withColumns(
        {
            "miles": _clip_lower(F.nanvl("trip_distance", F.lit(None)), 0.01),
            "minutes": _clip_lower(trip_duration_seconds() / 60, 0.01),
            "fare": _clip_lower(F.abs(F.nanvl("fare_amount", F.lit(None))), 0.01),
            "flat": F.expr(
                f"CAST(nullif(ratecodeid, {UNKNOWN_TARIFF}) = {FLAT_TARIFF} AS double)"
            ),
        }
    )


@dataclass(frozen=True)
class AnomalyModel:
    """Anomaly detector based on fare and duration regressions fitted on normal trips."""

    fare: RegressionSpec
    duration: RegressionSpec

    @classmethod
    def learn(cls, trips: DataFrame) -> AnomalyModel:
        train_df = _with_absolute_measures(
            prepare_labeled_trips(trips).filter("fare_amount > 0")
        ).dropna(subset=["fare", "flat"])
        return cls(
            *run_concurrently(
                trips.sparkSession,
                lambda spec: spec.fitted_to(train_df),
                [FARE_SPEC, DURATION_SPEC],
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        params = {
            spec.subject: {"weights": spec.weights, "spread": spec.spread}
            for spec in (self.fare, self.duration)
        }
        Storage(spark).write_text(path, json.dumps(params, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnomalyModel:
        params = json.loads(Storage(spark).read_text(path))

        def restore_params(spec: RegressionSpec) -> RegressionSpec:
            return replace(
                spec,
                weights=params[spec.subject]["weights"],
                spread=params[spec.subject]["spread"],
            )

        return cls(restore_params(FARE_SPEC), restore_params(DURATION_SPEC))

    def score(self, trips: DataFrame, threshold: float = 6.0) -> DataFrame:
        """Add expected values, residuals, a non-null ``anomaly_score``, and a ``finding`` for scores above ``threshold``.

        A trip with an unknown tariff is scored against the tariff that fits it better.
        """

        def with_tariff_residual(
            df: DataFrame, flat: float, output_col: str
        ) -> DataFrame:
            return df.withColumn("flat", F.lit(flat)).withColumn(
                output_col, F.abs(self.fare.departure())
            )

        readings = _with_absolute_measures(trips).withColumnRenamed("flat", "stated")
        imputed_trips = with_tariff_residual(
            with_tariff_residual(readings, 0.0, "if_metered"), 1.0, "if_flat"
        ).withColumn(
            "flat",
            F.expr("coalesce(stated, IF(if_flat < least(if_metered, 1), 1D, 0D))"),
        )
        fare_residual = F.col("fare_departure")
        duration_residual = F.col("duration_departure")
        score = F.greatest(F.abs(fare_residual), F.abs(duration_residual), F.lit(0.0))
        # A faulty clock or odometer also distorts the expected fare, so it is the likelier cause when both are anomalous.
        finding = (
            F.when(duration_residual > threshold, "too_slow")
            .when(duration_residual < -threshold, "too_fast")
            .when(fare_residual > threshold, "overcharged")
            .when(fare_residual < -threshold, "undercharged")
        )
        return imputed_trips.select(
            *trips.columns,
            self.fare.expected().alias("expected_fare"),
            self.duration.expected().alias("expected_minutes"),
            self.fare.departure().alias("fare_departure"),
            self.duration.departure().alias("duration_departure"),
        ).withColumns({"anomaly_score": score, "finding": finding})


def evaluate_thresholds(
    model: AnomalyModel, inspected: DataFrame, step: float = 0.5
) -> DataFrame:
    """Compute flagged counts, precision and recall per score ``threshold``, using the inspector's ``finding`` as the label.

    Open and unclear cases are excluded. Scores are rounded down to multiples of ``step``, with one row per non-empty
    bucket; scores are logarithmic, so there are few buckets regardless of the number of trips.
    """
    labeled_trips = inspected.filter(
        "finding IN ('ok', 'meter_fault', 'overcharge')"
    ).withColumnRenamed("finding", "truth")
    count_conditions = {
        "flagged": "true",
        "meter_faults": "truth = 'meter_fault'",
        "overcharges": "truth = 'overcharge'",
    }
    cumulative_window = Window.orderBy(F.desc("threshold"))
    true_positives = F.col("meter_faults") + F.col("overcharges")
    return (
        model.score(labeled_trips)
        .groupBy((F.floor(F.col("anomaly_score") / step) * step).alias("threshold"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_conditions}
        )
        .withColumn("precision", true_positives / F.col("flagged"))
        .withColumn(
            "recall",
            F.try_divide(
                true_positives, F.max(true_positives).over(Window.partitionBy())
            ),
        )
    )
