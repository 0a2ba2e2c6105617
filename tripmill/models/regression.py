"""Fit linear model coefficients on a full DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_sum(terms: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the linear combination of ``terms``, using the first weight as the intercept."""
    intercept, *coefficients = weights
    return sum(
        (term * coef for term, coef in zip(terms, coefficients, strict=True)),
        F.lit(intercept),
    )


def least_squares(
    rows: DataFrame,
    label: Column,
    terms: Sequence[Column],
    importance: Column | None = None,
) -> list[float]:
    """Return the minimum-norm least squares solution: the intercept, then one coefficient per term.

    The normal equations are sums of products, so a single aggregation computes them. Spark ML solves the same
    equations, but scans the data twice and outside whole-stage codegen.
    """
    variables = [F.lit(1.0), *terms, label]
    variables_df = rows.select(
        (F.lit(1.0) if importance is None else importance).alias("importance"),
        *(
            variable.cast("double").alias(f"x{index}")
            for index, variable in enumerate(variables)
        ),
    )
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    sums = variables_df.selectExpr(
        *(f"sum(importance * x{i} * x{j})" for i, j in pairs)
    ).first()
    if sums[0] is None:
        raise ValueError("there are no usable trips to learn from")
    gram_matrix = np.zeros((len(variables), len(variables)))
    for (i, j), total in zip(pairs, sums, strict=True):
        gram_matrix[i, j] = gram_matrix[j, i] = total
    return np.linalg.lstsq(gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=1e-10)[
        0
    ].tolist()


def logistic_regression(
    rows: DataFrame, label: Column, terms: Sequence[Column]
) -> list[float]:
    """Fit a logistic regression on a 0/1 label and return the intercept, then one coefficient per term."""
    train_df = rows.select(
        label.alias("label"), array_to_vector(F.array(*terms)).alias("features")
    )
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-5).fit(train_df)
    return [model.intercept, *model.coefficients.toArray().tolist()]
