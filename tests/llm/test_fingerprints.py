from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tripmill.frames import create_local_df
from tripmill.llm.fingerprints import (
    fingerprint,
    fingerprint_array,
    fingerprint_similarity,
)


def generalised_jaccard(left, right):
    left = Counter(left.split())
    right = Counter(right.split())
    return (left & right).total() / (left | right).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    def salt_words(text, trial):
        return " ".join(f"{word}_{trial}" for word in text.split())

    cases = [
        ("a b c", "a a b b c c"),
        ("a " * 9 + "b", "a" + " b" * 9),
        ("a " * 1000, "a " * 700),
        (generate_text(1, 300, 40), generate_text(2, 200, 40)),
        ("a b", "c d"),
    ]
    rows = [
        (case, salt_words(a, trial), salt_words(b, trial))
        for case, (a, b) in enumerate(cases)
        for trial in range(200)
    ]
    pairs_df = create_local_df(spark, rows, "case int, left string, right string")
    collision_rates = dict(
        pairs_df.groupBy("case")
        .agg(F.avg(fingerprint_similarity(fingerprint("left"), fingerprint("right"))))
        .collect()
    )
    assert collision_rates == pytest.approx(
        {case: generalised_jaccard(*pair) for case, pair in enumerate(cases)}, abs=0.015
    )


def test_fingerprint_depends_only_on_input_text(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300_000)]
    fingerprints_by_id = dict(
        documents(spark, enumerate(texts)).select("doc_id", fingerprint()).collect()
    )
    arrays_df = create_local_df(
        spark, [(texts[::-1],), (None,), ([None],)], "texts array<string>"
    )
    batch_result, null_array_result, null_element_result = (
        row[0] for row in arrays_df.select(fingerprint_array("texts")).collect()
    )
    assert batch_result[::-1] == [
        fingerprints_by_id[doc_id] for doc_id in range(len(texts))
    ]
    assert null_array_result == [] and null_element_result == ["0" * 256] == [
        fingerprints_by_id[1]
    ] == [fingerprints_by_id[2]]
    assert len(set(batch_result)) == len(texts) - 2
    assert documents(spark, []).select(fingerprint()).collect() == []
