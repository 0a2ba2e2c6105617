"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import combinations

from tests.llm.samples import Document


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: Sequence[str], ngram_size: int) -> list[tuple[str, ...]]:
    return (
        [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        if ngram_size
        else []
    )


def near_duplicate_groups(
    rows: Sequence[Document], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = [
        set(windows(words, min(shingle_size, len(words))))
        for words in (split_words(lowercase_ascii(text)) for _, text in rows)
    ]
    groups = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            for index in merged:
                groups[index] = merged
    min_ids = [
        min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        )
        for group in groups
    ]
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(
            rows, shingle_sets, min_ids, strict=True
        )
    ]


def remove_repeated_substrings(
    rows: Sequence[Document], ngram_size: int
) -> list[tuple]:
    """Return each row's id, original word count and the words remaining after substring deduplication."""
    min_id_by_ngram: dict[tuple, int] = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: row[0],
        reverse=True,
    ):
        min_id_by_ngram.update(
            dict.fromkeys(windows(split_words(text), ngram_size), doc_id)
        )
    results = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(windows(words, ngram_size)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + ngram_size))
        results.append(
            (
                doc_id,
                len(words),
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
            )
        )
    return results


def compute_contamination(
    rows: Sequence[Document], items: Sequence[Document], ngram_size: int = 10
) -> list[tuple]:
    def extract_normalised_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    results = []
    for doc_id, text in rows:
        words = extract_normalised_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_text in items:
            length = min(ngram_size, len(extract_normalised_words(item_text)))
            item_ngrams = set(windows(extract_normalised_words(item_text), length))
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ngrams:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return results
