"""Predict whether a trip gets a tip from its service, pickup time, zones and fare.

Only card payments are used, because cash tips are not recorded.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.feeds import ROUTE_COLUMNS, Period
from tripmill.models.regression import logistic_regression
from tripmill.models.training import (
    EvaluationResult,
    LinearModel,
    delivered_before,
    with_context_features,
)

CARD_PAYMENT_TYPE = 1
# Only the log-transformed fare is used, so that a few outliers cannot distort the fit.
NUMERIC_FEATURES = ("is_green", "log_fare")


def prepare_labeled_trips(trips: DataFrame) -> DataFrame:
    """Keep card-paid trips with a positive fare, a pickup time and a recorded tip, and add the ``tipped`` label."""
    return trips.filter(
        f"payment_type = {CARD_PAYMENT_TYPE} AND fare_amount > 0 AND tip_amount IS NOT NULL AND pickup_datetime IS NOT NULL"
    ).withColumn("tipped", F.col("tip_amount") > 0)


def _with_features(trips: DataFrame) -> DataFrame:
    return with_context_features(trips).withColumn("log_fare", F.log("fare_amount"))


def train(labeled_trips: DataFrame, path: str) -> None:
    train_df = _with_features(labeled_trips).withColumn(
        "label", F.col("tipped").cast("double")
    )
    LinearModel.fit(train_df, NUMERIC_FEATURES, logistic_regression, path)


def predict(trips: DataFrame, path: str) -> DataFrame:
    """Add ``tip_probability`` using a saved model. Trips must have a pickup time and a positive fare."""
    scored_df = LinearModel.load(trips.sparkSession, path).with_score(
        _with_features(trips)
    )
    return scored_df.select(
        *trips.columns, F.expr("1 / (1 + exp(-score)) AS tip_probability")
    )


def train_and_evaluate(
    trips: DataFrame, holdout_start: Period, path: str
) -> EvaluationResult:
    """Train on file periods before ``holdout_start`` and evaluate on the rest."""
    labeled_df = prepare_labeled_trips(trips)
    is_train = delivered_before(holdout_start)
    train(labeled_df.filter(is_train), path)
    test_df = labeled_df.filter(~is_train).select(
        "service_type", "pickup_datetime", *ROUTE_COLUMNS, "fare_amount", "tipped"
    )
    predictions = predict(test_df, path)
    eval_df = predictions.selectExpr(
        "tip_probability AS rawPrediction", "CAST(tipped AS double) AS label"
    )
    auc = (
        None
        if test_df.isEmpty()
        else BinaryClassificationEvaluator(numBins=0).evaluate(eval_df)
    )
    return EvaluationResult(predictions, {"area_under_roc": auc})
