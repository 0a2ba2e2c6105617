from __future__ import annotations

import random

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tripmill.frames import create_local_df
from tripmill.llm import near_duplicates, packets, setsketch
from tripmill.llm.arrays import mix64
from tripmill.llm.components import connected_components
from tripmill.llm.corpus import workspace
from tripmill.llm.near_duplicates import (
    _find_isolated_nodes,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tripmill.llm.queries import near_duplicate_components
from tripmill.llm.shingles import SimilarityConfig


def sketch_range(start, end):
    return setsketch.sketch(
        mix64(np.arange(start, end, dtype=np.uint64)), np.array([0, end - start])
    )


def test_merged_sketches_equal_sketch_of_union():
    assert (
        setsketch.merge(sketch_range(0, 700), sketch_range(400, 1500))
        == sketch_range(0, 1500)
    ).all()


@pytest.mark.parametrize(
    ("start", "end"),
    [(0, 9000), (1000, 10_000), (0, 4500), (6000, 30_000), (9000, 9100)],
)
def test_estimate_approximates_jaccard_similarity(start, end):
    exact_similarity = (min(end, 9000) - start) / max(end, 9000)
    query_sketch = sketch_range(0, 9000)[0]
    candidate_sketches = sketch_range(start, end)
    estimate = setsketch.estimate_similarity(
        query_sketch, 9000, candidate_sketches, np.array([end - start])
    )
    assert estimate == pytest.approx(exact_similarity, abs=0.08)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
    ]
    with workspace(spark, "test") as store:
        roots_df = connected_components(
            create_local_df(spark, edges, "node bigint, root bigint"), store
        )
        assert_rows_equal(
            roots_df,
            [
                *((node, 0) for node in range(1, 100)),
                *((node, 200) for node in [*range(201, 260), 999]),
            ],
        )


@pytest.mark.parametrize(
    "shingles_per_bucket", [near_duplicates.SHINGLES_PER_BUCKET, 200]
)
def test_prunes_candidates_that_share_only_boilerplate(
    spark, monkeypatch, shingles_per_bucket
):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BUCKET", shingles_per_bucket)
    monkeypatch.setattr(packets, "MAX_FAN_OUT", 4)
    texts = [
        f"{generate_text(0, 70)} {generate_text(seed, 20)}" for seed in range(1, 30)
    ] + [generate_text(0, 84), generate_text(0, 104)]
    rows = [(node, len(text.split()) - 4, text) for node, text in enumerate(texts)]
    candidates_df = create_local_df(
        spark, rows, "node bigint, n_shingles bigint, text string"
    )
    assert_rows_equal(
        _find_isolated_nodes(candidates_df, SimilarityConfig()), zip(range(29))
    )


def test_large_clusters_match_brute_force(spark):
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 70)
    texts = [apply_random_edits(base_text, seed, seed % 8) for seed in range(160)]
    texts += [
        f"{boilerplate} {generate_text(seed // 2, 12 + seed % 2)}"
        for seed in range(200, 320)
    ]
    texts += [generate_text(3, num_words) for num_words in range(40, 200, 6)]
    texts += [
        generate_text(4, 83),
        generate_text(4, 103),
        generate_text(5, 82),
        generate_text(5, 103).upper(),
        generate_text(6, 30_000),
        generate_text(6, 29_000),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_documents()]
    groups_df = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=4), cell_weight=9000
    )
    assert_rows_equal(groups_df, brute_force.near_duplicate_groups(rows, 4))


def test_sample_corpus_matches_brute_force(spark, small_tables):
    rows = (
        spark.read.parquet(f"{small_tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*group, group[0] == group[2])
        for group in brute_force.near_duplicate_groups(rows, 4)
    ]
    assert_rows_equal(near_duplicate_components(spark, small_tables), expected)


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    text_c = generate_text(3, 200)
    expected_rows = [
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (5, None),
        (6, ""),
        (7, ""),
    ]
    duplicate_rows = [
        (1, text_a),
        (2, apply_random_edits(text_a, 1, 2)),
        (None, text_b),
        (None, text_c),
    ]
    df = with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    assert_rows_equal(
        drop_near_duplicates(df),
        [(*row, *CONFLICTING_COLUMNS) for row in expected_rows],
    )
