"""A quality classifier: kernel ridge regression over text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition of the labelled rows
computes partial normal equations, Spark sums them, and only the sum is collected and solved. Isotonic regression then
maps ridge scores to probabilities. It is fitted on leave-one-out scores, so both steps use all labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.frames import collect_metadata_rows
from tripmill.functions import ColumnOrName
from tripmill.llm.arrays import make_text_udf
from tripmill.llm.corpus import workspace
from tripmill.llm.text_statistics import NUM_STATISTICS, text_statistics
from tripmill.operators.joins import fits_broadcast

QUALITY_THRESHOLD = 0.3
NUM_FOURIER_FEATURES = 512
RIDGE_PENALTY = 0.03
ROWS_PER_PARTITION = 20_000
# Measured in standard deviations of each statistic.
KERNEL_BANDWIDTH = 2 * math.sqrt(NUM_STATISTICS)
# Limits the scaling of statistics that are nearly constant across the labelled rows.
MIN_STDDEV = 0.05
CALIBRATION_DECIMALS = 2


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Cosine features whose inner products approximate a Gaussian kernel, followed by an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, count: int, seed: int) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), count)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` and the calibration curve from ridge scores (``knots``) to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is high quality, based only on its full content. Never null."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            ridge_scores = self.features(text_statistics(texts)) @ self.weights
            return pa.array(
                np.interp(ridge_scores.round(9), self.knots, self.probabilities)
            )

        return make_text_udf(predict_proba, "double")(text)


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``statistics`` and ``label`` for each labelled row. Texts are never shuffled, regardless of label count."""
    statistics_udf = make_text_udf(
        lambda texts: _matrix_to_lists(text_statistics(texts)), "array<double>"
    )
    texts = documents.select("doc_id", "text")
    if fits_broadcast(labels):
        return texts.join(F.broadcast(labels), "doc_id").select(
            statistics_udf("text").alias("statistics"), "label"
        )
    return (
        texts.select("doc_id", statistics_udf("text").alias("statistics"))
        .join(labels, "doc_id")
        .drop("doc_id")
    )


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix ``X.T @ X`` and the vector ``X.T @ y`` for features ``X`` and labels ``y``."""
    num_features = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_features, num_features + 1))
        for batch in batches:
            design = features(_lists_to_matrix(batch["statistics"]))
            total += np.column_stack(
                [design.T @ design, design.T @ batch["label"].to_numpy()]
            )
        yield pa.record_batch(
            {"equation": np.arange(num_features), "terms": _matrix_to_lists(total)}
        )

    def sum_equation(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            _lists_to_matrix(batch["terms"]).sum(axis=0, keepdims=True)
            for batch in batches
        )
        yield pa.record_batch(
            {"equation": [key[0].as_py()], "terms": _matrix_to_lists(total)}
        )

    schema = "equation bigint, terms array<double>"
    equations = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("equation")
        .applyInArrow(sum_equation, schema)
    )
    augmented_matrix = np.array([terms for _, terms in sorted(equations.collect())])
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _invert_matrix(positive_definite: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by Gauss-Jordan elimination. Such a matrix needs no pivoting.

    ``numpy.linalg.inv`` can deadlock in its threaded solver once the process has forked, as it does to start the JVM.
    """
    matrix = positive_definite.copy()
    for pivot in range(len(matrix)):
        column = matrix[:, pivot].copy()
        matrix[:, pivot], matrix[pivot, pivot] = 0, 1
        row = matrix[pivot] / column[pivot]
        matrix -= np.outer(column, row)
        matrix[pivot] = row
    return matrix


def _compute_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    inverse_gram: np.ndarray,
    weights: np.ndarray,
) -> DataFrame:
    """Return each example's ``label`` and the ``score`` that a model fitted without it would predict."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design = features(_lists_to_matrix(batch["statistics"]))
            labels = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", design @ inverse_gram, design)
            yield pa.record_batch(
                {
                    "score": (design @ weights - leverage * labels) / (1 - leverage),
                    "label": labels,
                }
            )

    return examples.mapInArrow(score_partition, "score double, label double")


def fit_isotonic_curve(
    score_bins: list[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators on ``(score, row count, label sum)`` bins. Return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for score, row_count, label_sum in sorted(score_bins):
        pool = np.array([score * row_count, label_sum, row_count])
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sum, label_sum, row_count = np.transpose(pools)
    return score_sum / row_count, label_sum / row_count


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    num_fourier_features: int = NUM_FOURIER_FEATURES,
    ridge_penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents whose ``doc_id`` has a label: 1 for high quality and 0 for low quality.

    Null labels and ids are ignored, and multiple labels for one id are averaged. Duplicate document rows count as
    separate examples. With only one class, every text gets that label as its score; with no examples, it scores 0.5.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label).cast("double").alias("label")
    ).dropna()
    with workspace(documents.sparkSession, "quality") as store:
        examples = store(
            _build_training_examples(
                documents,
                store(
                    valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
                ),
            )
        )
        stddev_exprs = (
            F.stddev_pop(F.col("statistics")[index]) for index in range(NUM_STATISTICS)
        )
        row_count, *stddevs = examples.agg(
            F.count("*"), *map(F.zeroifnull, stddev_exprs)
        ).first()
        features = FourierFeatures.draw(
            np.maximum(stddevs, MIN_STDDEV) * KERNEL_BANDWIDTH,
            num_fourier_features,
            seed,
        )
        if not row_count:
            return QualityModel(
                features,
                np.zeros(num_fourier_features + 1),
                np.zeros(1),
                np.full(1, 0.5),
            )

        examples = examples.coalesce(math.ceil(row_count / ROWS_PER_PARTITION))
        gram, rhs = _compute_normal_equations(examples, features)
        inverse_gram = _invert_matrix(gram + ridge_penalty * np.eye(len(gram)))
        weights = (inverse_gram * rhs).sum(axis=1)
        scores = _compute_leave_one_out_scores(
            examples, features, inverse_gram, weights
        )
        score_bins = scores.groupBy(F.round("score", CALIBRATION_DECIMALS)).agg(
            F.count("*"), F.sum("label")
        )
        return QualityModel(
            features, weights, *fit_isotonic_curve(collect_metadata_rows(score_bins))
        )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, unchanged."""
    return documents.filter(model.score() >= threshold)
