"""Synthetic test documents covering typical inputs and edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.frames import create_local_df

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  Leading and\x0btrailing \x0c space\n",
    "ÄÖÜ äöü İstanbul ΟΔΟΣ no\u00a0break\u2003wide 😀 日本語",
    "nul\x00and\x1cseparator\x85controls",
    "again " * 300,
]
CONFLICTING_COLUMNS = [
    "document",
    "words",
    "node",
    "start",
    "row",
    "position",
    "range",
    "block",
    "score",
    "a.b",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        words[rng.randrange(len(words))] = f"e{seed}x{edit_index}"
    return " ".join(words)


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return two copies of each edge-case text, followed by a duplicate row, a duplicate id and null ids."""
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS * 2, first_id))
    duplicate_text = generate_text(first_id, 40)
    other_text = generate_text(first_id + 1, 40)
    return [
        *edge_case_rows,
        (-1, duplicate_text),
        (-1, duplicate_text),
        (-1, other_text),
        (None, duplicate_text),
        (None, generate_text(first_id + 2, 40)),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
