from __future__ import annotations

import random

import pytest

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tripmill.llm import packets
from tripmill.llm.substring_dedup import remove_repeated_passages


@pytest.mark.parametrize(("window_words", "vocabulary"), [(13, 2), (4, 7), (1, 3000)])
def test_multi_block_dedup_matches_brute_force(
    spark, monkeypatch, window_words, vocabulary
):
    monkeypatch.setattr(packets, "ENTRIES_PER_BUNDLE", 500)
    texts = [generate_text(seed, seed * 5, vocabulary) for seed in range(60)]
    texts += [
        f"{generate_text(seed, 20)} {generate_text(0, 60)} {generate_text(seed + 50, 5)}"
        for seed in range(100, 140)
    ]
    texts += [generate_text(1000, 40_000), generate_text(1000, 30_000) + " tail"]
    random.Random(0).shuffle(texts)
    rows = [*reversed(list(enumerate(texts))), *make_edge_case_documents()]
    deduped_rows = remove_repeated_passages(
        documents(spark, rows), window_words, 16, bucket_text_bytes=20_000
    ).collect()
    actual = [
        (row.doc_id, row.n_words, brute_force.split_words(row.text))
        for row in deduped_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force.remove_repeated_substrings(rows, window_words), key=repr
    )
    assert all(
        row.n_words - row.n_removed == len(brute_force.split_words(row.text))
        for row in deduped_rows
    )


def test_multi_stage_index_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(packets, "MAX_FAN_OUT", 3)
    texts = [
        f"{generate_text(seed, 30)} {generate_text(seed % 7, 40)} {generate_text(0, 20)}"
        for seed in range(60)
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    deduped_rows = remove_repeated_passages(
        documents(spark, rows), bucket_text_bytes=2000
    ).collect()
    actual = [
        (row.doc_id, row.n_words, brute_force.split_words(row.text))
        for row in deduped_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force.remove_repeated_substrings(rows, 13), key=repr
    )


def test_removes_window_across_factor_boundary_and_preserves_remaining_whitespace(
    spark,
):
    rows = [
        (1, "a b c d"),
        (2, "c d e"),
        (3, " x\n\na  b c d\te  y\n"),
        (4, "z \n a b c "),
        (5, None),
        (6, "A b c"),
    ]
    expected = [
        (1, "a b c d", 4, 0, []),
        (2, "c d e", 3, 0, []),
        (3, " x\n\ny\n", 7, 5, [(1, 6)]),
        (4, "z", 4, 3, [(1, 4)]),
        (5, None, 0, 0, []),
        (6, "A b c", 3, 0, []),
    ]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window_words=3
    )
    assert_rows_equal(
        deduped_df,
        [
            (doc_id, text, *CONFLICTING_COLUMNS, *stats)
            for doc_id, text, *stats in expected
        ],
    )
