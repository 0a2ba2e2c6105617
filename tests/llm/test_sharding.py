from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tripmill.frames import create_local_df
from tripmill.llm.queries import NUM_SHARDS, document_shards
from tripmill.llm.sharding import assign_shards, document_size, write_shards


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def assert_balanced_shards(rows, num_shards):
    target_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    for shard in range(num_shards):
        assert abs(
            sum(row.size for row in rows if row.shard == shard) - target_size
        ) <= max(max_row_size, 0.002 * target_size)


def test_splits_skewed_key_across_shards(spark):
    rng = random.Random(1)
    records = [
        (n, "hot" if n % 3 == 0 else f"k{rng.randrange(900)}", rng.randrange(1, 90))
        for n in range(9000)
    ]
    df = create_local_df(spark, records, "doc_id bigint, source string, size int")
    rows = assign_shards(df, 12, "source", "size", max_range_bytes=5000).collect()
    assert_balanced_shards(rows, 12)
    assert_contiguous_slots(rows)
    ordered_keys = [
        (row.source, row.doc_id)
        for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert ordered_keys == sorted((source, doc_id) for doc_id, source, _ in records)


def test_documents_are_balanced_across_shards(spark, medium_tables):
    rows = document_shards(spark, medium_tables).collect()
    assert len({row.doc_id for row in rows}) == len(rows) == 1000
    assert_balanced_shards(rows, NUM_SHARDS)
    assert_contiguous_slots(rows)


def test_writes_all_edge_case_rows(spark, tmp_path):
    rows = [*make_edge_case_documents(), (1, generate_text(1, 100_000))]
    df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "shard", F.lit("old")
    )
    write_shards(
        assign_shards(df, 3, F.left("text", F.lit(5)), document_size()),
        str(tmp_path / "shards"),
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert all(
        row[name] == name for row in written_rows for name in CONFLICTING_COLUMNS
    )
    assert {row.shard for row in written_rows} <= {0, 1, 2}
    assert_contiguous_slots(written_rows)


def test_empty_table_has_no_shards(spark):
    sharded_df = assign_shards(documents(spark, []), 4, "text", document_size())
    assert (
        sharded_df.columns == ["doc_id", "text", "shard", "slot"]
        and sharded_df.isEmpty()
    )
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0, "text", document_size())
