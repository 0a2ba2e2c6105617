from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tripmill.frames import create_local_df
from tripmill.llm import quality
from tripmill.llm.quality import drop_low_quality, fit_quality_model, fit_isotonic_curve
from tripmill.llm.queries import is_held_out, quality_scores
from tripmill.llm.text_statistics import NUM_STATISTICS, text_statistics


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def test_statistics_are_finite_and_batch_independent():
    batch_stats = text_statistics(pa.array(EDGE_CASE_TEXTS))
    assert (
        batch_stats.shape == (len(EDGE_CASE_TEXTS), NUM_STATISTICS)
        and np.isfinite(batch_stats).all()
    )
    assert not batch_stats[:2].any()
    for index, text in enumerate(EDGE_CASE_TEXTS):
        assert (
            text_statistics(pa.array([text], pa.string()))[0] == batch_stats[index]
        ).all()


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_curve(
        [(0.0, 2, 0), (0.25, 1, 1), (0.5, 3, 1), (1.0, 4, 4)]
    )
    assert knots.tolist() == [0.0, 0.4375, 1.0] and probabilities.tolist() == [
        0.0,
        0.5,
        1.0,
    ]


def test_predicts_held_out_labels_without_leakage(spark, medium_tables, tmp_path):
    labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet")
    scores = quality_scores(spark, medium_tables).orderBy("doc_id").toPandas()
    held_out = scores[scores.held_out].merge(labels_df.toPandas())
    assert len(scores) == 1000 and scores.score.between(0, 1).all()
    assert (held_out.predicted == held_out.quality).mean() >= 0.95
    assert (
        (held_out.score - held_out.quality) ** 2
    ).mean() < 0.4 * held_out.quality.var()

    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    retrained_scores = quality_scores(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    assert retrained_scores.score.tolist() == pytest.approx(
        scores.score.tolist(), abs=1e-6
    )


def test_training_and_scoring_handle_edge_case_rows_and_labels(spark, monkeypatch):
    monkeypatch.setattr(quality, "fits_broadcast", lambda df: False)
    clean_rows = [(doc_id, generate_text(doc_id, 50 + doc_id)) for doc_id in range(40)]
    # Synthetic text, deliberately corrupted.
    corrupted_rows = [
        (doc_id, generate_text(doc_id, doc_id).replace(" ", "### "))
        for doc_id in range(40, 80)
    ]
    df = with_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                *corrupted_rows,
                *make_edge_case_documents(),
                (90, generate_text(1, 200_000)),
            ],
        )
    )
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(0, 80, 2)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (9000, 0),
    ]
    model = fit_quality_model(df, labels(spark, label_rows))
    assert all(0 <= score <= 1 for (score,) in df.select(model.score()).collect())
    filtered_df = drop_low_quality(df, model)
    assert filtered_df.columns == df.columns
    assert {row.doc_id for row in filtered_df.collect()} & set(range(80)) == set(
        range(40)
    )


@pytest.mark.parametrize(
    ("known", "expected"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, known, expected):
    df = documents(spark, [(1, "some text"), (2, "other words here"), (3, None)])
    model = fit_quality_model(df, labels(spark, known))
    assert {score for (score,) in df.select(model.score()).collect()} == {expected}
