from __future__ import annotations

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tripmill.frames import create_local_df
from tripmill.llm import decontamination
from tripmill.llm.decontamination import (
    find_contaminated_spans,
    contamination,
    drop_contaminated,
)

BENCHMARK_ITEM = " ".join(f"q{index}" for index in range(30))


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def slice_item(start, end):
    return " ".join(BENCHMARK_ITEM.split()[start:end])


def test_finds_all_matching_ngrams_of_every_length(spark):
    # A vocabulary of two or three words produces many coincidental matches and hash ties.
    items = [(length, generate_text(length, length, 3)) for length in range(3, 14)] + [
        (20, generate_text(20, 60, 2))
    ]
    items += [
        *enumerate(EDGE_CASE_TEXTS, 30),
        (None, BENCHMARK_ITEM),
        (50, generate_text(9000, 40)),
        (50, generate_text(9000, 40)),
    ]
    rows = [
        (doc_id, generate_text(100 + doc_id, doc_id * 3, 2 + doc_id % 2))
        for doc_id in range(40)
    ]
    rows += [
        *make_edge_case_documents(),
        (41, f"{generate_text(1, 50_000)} {slice_item(3, 17)}"),
        (42, "äöü ÄÖÜ i̇stanbul οδοσ ONE"),
    ]
    contamination_df = contamination(
        with_conflicting_columns(documents(spark, rows)), benchmark(spark, items)
    )
    assert_rows_equal(contamination_df, brute_force.compute_contamination(rows, items))


def test_spans_require_ten_words_ignoring_case_and_punctuation(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FINGERPRINT_BYTES", 0)
    rows = [
        (1, f"a b {slice_item(5, 14)} c"),
        (2, f"a b {slice_item(5, 15).upper().replace(' ', ',_')} c"),
        (3, f"{slice_item(0, 12)} gap {slice_item(15, 30)}"),
    ]
    spans_df = find_contaminated_spans(
        documents(spark, rows), benchmark(spark, [(7, BENCHMARK_ITEM)])
    )
    assert_rows_equal(spans_df, [(2, 7, 2, 12), (3, 7, 0, 12), (3, 7, 13, 28)])


def test_drops_only_contaminated_rows(spark):
    clean_rows = [*make_edge_case_documents(), (1, slice_item(0, 9))]
    df = with_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                (1, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
                (2, BENCHMARK_ITEM),
                (2, BENCHMARK_ITEM),
            ],
        )
    )
    decontaminated_df = drop_contaminated(df, benchmark(spark, [(7, BENCHMARK_ITEM)]))
    assert decontaminated_df.columns == df.columns
    assert_rows_equal(
        decontaminated_df, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows]
    )


def test_handles_empty_tables(spark):
    assert_rows_equal(
        contamination(documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])),
        [(1, 30, 0, [])],
    )
    assert contamination(
        documents(spark, []), benchmark(spark, [(7, BENCHMARK_ITEM)])
    ).isEmpty()
