"""Executor-side helpers for substring deduplication: block indexing and relative Lempel-Ziv factorisation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tripmill.llm.arrays import (
    WordWindows,
    EncodedWords,
    list_offsets,
    offsets_to_parent_indices,
    run_offsets,
)

PARSE_TYPE = "struct<text:string,n_words:bigint,n_removed:bigint,spans:array<struct<start:bigint,end:bigint>>>"
REFERENCE_FIELDS = ["later", "earlier", "block"]
WHITESPACE = b" \t\n\v\f\r"


def build_postings(
    doc_ids: np.ndarray, texts: pa.Array, window_words: int, block_windows: int
) -> np.ndarray:
    """Return a three-row array with one column per window: its hash, document id and starting block index."""
    words = EncodedWords.of(texts)
    windows = WordWindows.of(words.hashes(), words.offsets, window_words)
    window_counts = np.diff(windows.offsets)
    blocks = (
        windows.starts - np.repeat(words.offsets[:-1], window_counts)
    ) // block_windows
    return np.stack(
        [windows.hashes.view(np.int64), np.repeat(doc_ids, window_counts), blocks]
    )


def deduplicate_references(references: np.ndarray) -> np.ndarray:
    table = pa.table(list(references), REFERENCE_FIELDS)
    distinct = table.group_by(REFERENCE_FIELDS, use_threads=False).aggregate([])
    return np.stack([column.to_numpy() for column in distinct.columns])


def _find_duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that occur more than once, grouped by hash."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    equals_previous = np.zeros(len(hashes) + 1, dtype=bool)
    equals_previous[1:-1] = sorted_hashes[1:] == sorted_hashes[:-1]
    return order[equals_previous[:-1] | equals_previous[1:]]


def keep_earliest_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep one posting per hash, from the lowest document id, and emit references to it for the other documents.

    Like postings, references are a three-row array: later document id, earlier document id and its block index.
    """
    hashes, doc_ids, blocks = postings
    duplicate_indices = _find_duplicate_indices(hashes)
    group_offsets = run_offsets(hashes[duplicate_indices])
    group_indices = offsets_to_parent_indices(group_offsets)
    grouped_doc_ids = doc_ids[duplicate_indices]
    is_later = (
        grouped_doc_ids
        > np.minimum.reduceat(grouped_doc_ids, group_offsets[:-1])[group_indices]
    )
    earliest_indices = np.minimum.reduceat(
        np.where(is_later, len(hashes), duplicate_indices), group_offsets[:-1]
    )
    source_indices = earliest_indices[group_indices[is_later]]
    references = np.stack(
        [grouped_doc_ids[is_later], doc_ids[source_indices], blocks[source_indices]]
    )
    keep_mask = np.ones(len(hashes), dtype=bool)
    keep_mask[duplicate_indices] = duplicate_indices == earliest_indices[group_indices]
    return postings.compress(keep_mask, axis=1), deduplicate_references(references)


def _match_length(
    codes: np.ndarray, position: int, source: int, max_length: int
) -> int:
    """Return the common prefix length, in words, at two positions. The step size grows so short matches stay cheap."""
    length, step = 0, 64
    while length < max_length:
        end = min(length + step, max_length)
        mismatches = (
            codes[position + length : position + end]
            != codes[source + length : source + end]
        )
        if mismatches.any():
            return length + int(mismatches.argmax())
        length, step = end, step * 4
    return max_length


def _find_long_factors(
    words: EncodedWords, seeds: np.ndarray, sources: np.ndarray, window_words: int
) -> Iterator[tuple[int, int]]:
    """Greedily extend each seed match against its source, and yield the spans of at least ``window_words`` words.

    A window that overlaps the end of a factor may match another block, so parsing resumes at the first window
    that is not fully contained in the factor.
    """

    def count_remaining_words(positions: np.ndarray) -> np.ndarray:
        return (
            words.offsets[np.searchsorted(words.offsets, positions, "right")]
            - positions
        )

    max_lengths = np.minimum(
        count_remaining_words(seeds), count_remaining_words(sources)
    )
    seed_index = 0
    while seed_index < len(seeds):
        start = int(seeds[seed_index])
        end = start + _match_length(
            words.codes, start, int(sources[seed_index]), int(max_lengths[seed_index])
        )
        if end - start >= window_words:
            yield start, end
        seed_index = max(
            seed_index + 1, int(seeds.searchsorted(end - window_words + 1))
        )


def _find_seeds(
    words: EncodedWords, text_to_row: np.ndarray, num_rows: int, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Match windows of the first ``num_rows`` texts to their row's blocks by hash. Return both sides' start positions."""
    windows = WordWindows.of(words.hashes(), words.offsets, window_words)
    keys = windows.hashes + text_to_row[
        offsets_to_parent_indices(windows.offsets)
    ].astype(np.uint64)
    blocks_start = windows.offsets[num_rows]
    block_keys, first_indices = np.unique(keys[blocks_start:], return_index=True)
    if not len(block_keys):
        return windows.starts[:0], windows.starts[:0]
    candidates = np.minimum(
        np.searchsorted(block_keys, keys[:blocks_start]), len(block_keys) - 1
    )
    matches = np.flatnonzero(block_keys[candidates] == keys[:blocks_start])
    return (
        windows.starts[matches],
        windows.starts[blocks_start + first_indices[candidates[matches]]],
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove word spans and their trailing whitespace. A span that ends the text also has its leading whitespace removed."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_starts = np.append(
        np.flatnonzero(in_word & np.append(True, ~in_word[:-1])), len(text)
    )
    boundaries = [
        0,
        *(word_starts[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return (
        remaining_text.rstrip(WHITESPACE)
        if boundaries[-2] == len(text)
        else remaining_text
    )


def parse_texts(texts: pa.Array, blocks: pa.Array, window_words: int) -> pa.Array:
    """Factorise each text against its reference blocks, and remove factors of at least ``window_words`` words."""
    num_rows = len(texts)
    words = EncodedWords.of(pa.concat_arrays([texts, blocks.flatten()]))
    text_to_row = np.concatenate(
        [np.arange(num_rows), offsets_to_parent_indices(list_offsets(blocks))]
    )
    spans: list[list[dict[str, int]]] = [[] for _ in range(num_rows)]
    for start, end in _find_long_factors(
        words, *_find_seeds(words, text_to_row, num_rows, window_words), window_words
    ):
        row = int(words.offsets.searchsorted(start, "right")) - 1
        row_offset, row_spans = int(words.offsets[row]), spans[row]
        if row_spans and row_spans[-1]["end"] >= start - row_offset:
            row_spans[-1]["end"] = end - row_offset
        else:
            row_spans.append({"start": start - row_offset, "end": end - row_offset})

    original_texts = texts.cast(pa.binary()).to_pylist()
    deduplicated = [
        _remove_spans(text, row_spans) if row_spans else text
        for text, row_spans in zip(original_texts, spans, strict=True)
    ]
    fields = {
        "text": pa.array(deduplicated, pa.binary()).view(pa.string()),
        "n_words": pa.array(words.counts[:num_rows]),
        "n_removed": pa.array(
            [
                sum(span["end"] - span["start"] for span in row_spans)
                for row_spans in spans
            ],
            pa.int64(),
        ),
        "spans": pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
