"""Entry points that train and apply the models on a directory of tables.

Each saves its model and any ``metrics`` under ``output``, which defaults to a scratch path in shared storage.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.feeds import ROUTE_COLUMNS, Period
from tripmill.frames import create_local_df
from tripmill.models import duration, forecast, tips, zone_types
from tripmill.models.anomalies import AnomalyModel, evaluate_thresholds
from tripmill.models.training import EvaluationResult
from tripmill.sources.tables import Tables
from tripmill.storage import join, scratch_path

logger = logging.getLogger(__name__)

DEFAULT_HOLDOUT_START = (2021, 10)


def _report_evaluation(result: EvaluationResult, output: str) -> DataFrame:
    logger.info("held-out results of %s: %s", output, result.metrics)
    metrics = create_local_df(
        result.predictions.sparkSession,
        result.metrics.items(),
        "metric string, value double",
    )
    metrics.coalesce(1).write.json(join(output, "metrics"), "overwrite")
    return result.predictions


def learn_trip_duration(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    held_out_from: Period = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Train on earlier deliveries and return the holdout trips with their actual and predicted durations."""
    output = output or scratch_path(spark, "duration")
    trips = Tables(spark, folder).trips()
    return _report_evaluation(
        duration.train_and_evaluate(trips, held_out_from, join(output, "model")), output
    )


def learn_tip_likelihood(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    held_out_from: Period = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Train on earlier deliveries and return the card-paid holdout trips with their predicted tip probability."""
    output = output or scratch_path(spark, "tips")
    trips = Tables(spark, folder).trips()
    return _report_evaluation(
        tips.train_and_evaluate(trips, held_out_from, join(output, "model")), output
    )


def forecast_zone_demand(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    history: tuple[date, date] = (date(2020, 1, 1), date(2021, 11, 30)),
    days_ahead: int = 31,
) -> DataFrame:
    """Return each zone's forecast and actual pickups for the days after the ``history`` date range."""
    result = forecast.forecast_and_evaluate(
        Tables(spark, folder).trips(), *history, days_ahead
    )
    return _report_evaluation(result, output or scratch_path(spark, "forecast"))


def cluster_zones_by_demand(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Group pickup zones into four clusters by their hourly demand profile."""
    profiles = zone_types.build_hourly_profiles(Tables(spark, folder).trips())
    return zone_types.cluster_zones(
        profiles, join(output or scratch_path(spark, "zone_types"), "centres")
    )


def learn_trip_anomalies(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train the anomaly model and return every trip with its fare or duration anomaly score and likely fault."""
    path = join(output or scratch_path(spark, "anomalies"), "model.json")
    trips = Tables(spark, folder).trips()
    AnomalyModel.learn(trips).save(spark, path)
    readings = trips.select(
        "service_type",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_COLUMNS,
        "ratecodeid",
        "trip_distance",
        "fare_amount",
    )
    return AnomalyModel.load(spark, path).score(readings)


def anomaly_threshold_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the precision and recall of each anomaly threshold against the faults that inspectors found."""
    tables = Tables(spark, folder)
    return evaluate_thresholds(
        AnomalyModel.learn(tables.trips()), tables["inspected_trips"]
    )
