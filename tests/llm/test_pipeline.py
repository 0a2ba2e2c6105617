from __future__ import annotations

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tripmill.frames import create_local_df


def write_tables(spark, data_dir, rows, labels, items):
    df = with_conflicting_columns(documents(spark, rows))
    df = df.selectExpr("*", "bigint(length(text)) AS n_chars", "1 AS n_words")
    df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return df


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(30)}
    # Synthetic text, deliberately corrupted.
    low_quality = {
        doc_id: generate_text(doc_id, 150).replace(" ", "!!! ")
        for doc_id in range(30, 50)
    }
    benchmark_item = generate_text(100, 30)
    unique_text = generate_text(101, 100)
    duplicates = {60: clean[1], 61: apply_random_edits(clean[2], 1, 2)}
    overlapping = {
        70: f"{unique_text} {generate_text(3, 60)}",
        71: generate_text(4, 80),
    }
    contaminated = {80: f"{generate_text(102, 120)} {benchmark_item}"}
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(50)]
    input_df = write_tables(
        spark,
        tmp_path,
        (clean | low_quality | duplicates | overlapping | contaminated).items(),
        labels,
        [(1, benchmark_item)],
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    expected_by_stage = [
        clean | remaining
        for remaining in (
            duplicates | overlapping | contaminated,
            overlapping | contaminated,
            {70: unique_text} | contaminated,
            {70: unique_text},
        )
    ]
    for (name, _), texts in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert stage_df.dtypes == input_df.dtypes
        assert_rows_equal(
            stage_df,
            [
                (doc_id, text, *CONFLICTING_COLUMNS, len(text), 1)
                for doc_id, text in texts.items()
            ],
        )
    assert sorted(row.doc_id for row in packed_df.collect()) == sorted(
        expected_by_stage[-1]
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    write_tables(spark, tmp_path, make_edge_case_documents(), [], [(None, None)])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    # Both copies of the null, empty and whitespace-only texts are kept: texts without words never match as duplicates.
    assert_rows_equal(
        packed_df.select("doc_id"), zip([*range(9000, 9011), -1, -1, None])
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
