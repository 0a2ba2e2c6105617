from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tripmill.frames import create_local_df
from tripmill.llm.packing import assemble_sequences, generate_bin_patterns, pack_pieces
from tripmill.llm.queries import TOKENIZER_NAME, packed_pieces
from tripmill.llm.tokens import Encoder, tokenize_and_chunk


def get_tokenizer_path(name=TOKENIZER_NAME):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def compute_expected_chunks(rows, max_tokens, tokenizer_name=TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -max_tokens))
        ):
            start = max(end - max_tokens, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x85",
        "\x1c",
        "a",
        "the",
        "'s",
        "'",
        "é",
        "😀",
        "7",
        "!",
    ]
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randrange(25)))
        for _ in range(3000)
    ]
    tokenizer_json = Path(get_tokenizer_path()).read_text()
    word_encoder = Encoder(tokenizer_json, by_word=True)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch in (texts, [""], [" "], ["", "a ", "b", " c", ""]):
        token_ids, offsets = word_encoder.encode(pa.array(batch))
        assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
            tokenizer.encode(text).ids for text in batch
        ]


def test_other_tokenizers_use_full_text_encoding(spark):
    rows = make_edge_case_documents()
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), get_tokenizer_path("word_bpe_49k.json"), piece_tokens=50
    )
    assert_rows_equal(chunks_df, compute_expected_chunks(rows, 50, "word_bpe_49k.json"))


@pytest.mark.parametrize("seed", range(10))
def test_each_bin_contains_longest_remaining_chunk_and_maximises_fill(seed):
    rng = random.Random(seed)
    length_counts = Counter(rng.randrange(5, 70) for _ in range(13))
    for pattern, num_bins in generate_bin_patterns(length_counts.copy(), 100):
        longest, *rest = sorted(length_counts.elements(), reverse=True)
        subset_sums = {
            longest + sum(subset)
            for size in range(len(rest) + 1)
            for subset in combinations(rest, size)
        }
        assert longest in pattern and sum(pattern.elements()) == max(
            total for total in subset_sums if total <= 100
        )
        length_counts.subtract(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert set(length_counts.values()) == {0}


def test_packing_preserves_all_tokens_of_edge_case_rows(spark):
    rows = [
        *make_edge_case_documents(),
        (1, generate_text(1, 20_000)),
        (2, "a" + " a" * 62),
        (3, "a" + " a" * 63),
    ]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, rows)),
        get_tokenizer_path(),
        piece_tokens=64,
    )
    extra_columns = [name for name in CONFLICTING_COLUMNS if name != "start"]
    packed_df = pack_pieces(
        chunks_df.selectExpr(
            "*", *(f"'kept' AS `{name}`" for name in [*extra_columns, "offset"])
        ),
        64,
    )
    expected = [
        (*row, *["kept"] * len(extra_columns))
        for row in compute_expected_chunks(rows, 64)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assert_contiguous_packing(packed_rows, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, small_tables):
    rows = (
        spark.read.parquet(f"{small_tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = packed_pieces(spark, small_tables).collect()
    expected = [
        (*row[:4], zlib.crc32(row[4])) for row in compute_expected_chunks(rows, 2048)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert assert_contiguous_packing(packed_rows, 2048) <= 1.02 * math.ceil(
        sum(row.length for row in packed_rows) / 2048
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10 tokens"):
        pack_pieces(
            create_local_df(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            10,
        )
