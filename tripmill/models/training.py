"""Shared utilities for the trip models: time and location features, the train/test split, and a linear model."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.feeds import GREEN, ROUTE_COLUMNS, Period
from tripmill.frames import materialise
from tripmill.functions.wallclock import iso_weekday
from tripmill.models.regression import weighted_sum
from tripmill.operators.joins import join_lookup
from tripmill.storage import Storage, WorkFolder, join, unique_name

CATEGORICAL_FEATURES = ("time_slot", *ROUTE_COLUMNS)
MODEL_METADATA_FILE = "model.json"

# The trip count at which a category's mean and the global mean get equal weight.
SMOOTHING_TRIPS = 20

Regression = Callable[[DataFrame, Column, Sequence[Column]], list[float]]


class EvaluationResult(NamedTuple):
    """Predictions and evaluation metrics for the holdout set."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def delivered_before(period: Period) -> Column:
    year, month = period
    return F.expr(
        f"file_year < {year:d} OR (file_year = {year:d} AND file_month < {month:d})"
    )


def with_context_features(trips: DataFrame) -> DataFrame:
    """Add ``is_green`` and ``time_slot``, the pickup hour encoded as 0-23 on weekdays and 24-47 on weekends."""
    is_weekend = (iso_weekday("pickup_datetime") > 5).cast("int")
    return trips.withColumns(
        {
            "is_green": (F.col("service_type") == GREEN.service).cast("double"),
            "time_slot": is_weekend * 24 + F.hour("pickup_datetime"),
        }
    )


def _write_target_encodings(train_df: DataFrame, path: str) -> DataFrame:
    """Write and return the smoothed label mean minus the global mean for each categorical value, including null."""
    by_value = train_df.unpivot(
        "label", list(CATEGORICAL_FEATURES), "category", "value"
    ).groupBy("category", "value")
    sums = by_value.agg(F.count("*").alias("trips"), F.sum("label").alias("total"))
    with WorkFolder(train_df.sparkSession, "effects") as work_dir:
        stats_df = materialise(sums, join(work_dir, "sums"))
        global_mean = stats_df.agg(
            F.try_divide(F.sum("total"), F.sum("trips"))
        ).first()[0]
        if global_mean is None:
            raise ValueError("there are no usable trips to learn from")
        encoding = (F.col("total") - F.col("trips") * global_mean) / (
            F.col("trips") + SMOOTHING_TRIPS
        )
        return materialise(
            stats_df.select("category", "value", encoding.alias("effect")), path
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model over numeric features and target-encoded categorical features.

    The encodings (``effects``) are stored as a table with one row per time slot and zone id, so any cardinality works.
    Scoring uses column expressions and three lookup joins. Values unseen in training are encoded as 0.
    """

    numbers: Sequence[str]
    effects: DataFrame
    weights: Sequence[float] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_features: Sequence[str],
        regression: Regression,
        path: str,
    ) -> None:
        """Fit on ``label`` and save to ``path``. Any existing model there stays usable until the save completes."""
        encodings_dir = unique_name("effects")
        unfitted_model = cls(
            numeric_features,
            _write_target_encodings(train_df, join(path, encodings_dir)),
        )
        weights = regression(
            unfitted_model._with_effects(train_df),
            F.col("label"),
            unfitted_model._terms(),
        )
        metadata = {
            "numbers": numeric_features,
            "effects": encodings_dir,
            "weights": weights,
        }
        Storage(train_df.sparkSession).write_text(
            join(path, MODEL_METADATA_FILE), json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        metadata = json.loads(Storage(spark).read_text(join(path, MODEL_METADATA_FILE)))
        return cls(
            metadata["numbers"],
            spark.read.parquet(join(path, metadata["effects"])),
            metadata["weights"],
        )

    def with_score(self, df: DataFrame) -> DataFrame:
        return self._with_effects(df).withColumn(
            "score", weighted_sum(self._terms(), self.weights)
        )

    def _terms(self) -> list[Column]:
        return [
            *map(F.col, self.numbers),
            *(F.zeroifnull(f"{feature}_effect") for feature in CATEGORICAL_FEATURES),
        ]

    def _with_effects(self, df: DataFrame) -> DataFrame:
        for feature in CATEGORICAL_FEATURES:
            encodings_df = self.effects.filter(F.col("category") == feature)
            lookup_df = encodings_df.selectExpr(
                f"value AS {feature}", f"effect AS {feature}_effect"
            )
            df = join_lookup(df, lookup_df, [feature], null_safe=True)
        return df
