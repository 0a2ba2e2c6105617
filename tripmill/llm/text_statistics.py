"""Language-agnostic surface features of a text: character, word, line and repetition statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.arrays import (
    WordWindows,
    EncodedWords,
    list_offsets,
    offsets_to_parent_indices,
    run_offsets,
    utf8_bytes,
)

# ASCII character classes. Two additional classes cover the remaining ASCII characters and all non-ASCII characters.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
)
REPEATED_NGRAM_SIZES = (2, 5, 12)
SHORT_WORD, LONG_WORD = 3, 20
NUM_STATISTICS = len(CHARACTER_CLASSES) + 2 + len(REPEATED_NGRAM_SIZES) + 9


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    other_ascii, non_ascii, continuation = range(
        len(CHARACTER_CLASSES), len(CHARACTER_CLASSES) + 3
    )
    byte_to_class = np.repeat(
        np.uint8([other_ascii, continuation, non_ascii]), [0x80, 0x40, 0x40]
    )
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = utf8_bytes(texts)
    num_classes = continuation + 1
    bin_indices = (
        np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    return np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )[:, :continuation]


def _count_repeats(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's duplicate count (excluding first occurrences) and the frequency of its most common value."""
    num_lists = len(offsets) - 1
    sorted_keys = np.sort(
        offsets_to_parent_indices(offsets) << 40
        | (values.astype(np.int64) & (1 << 40) - 1)
    )
    group_offsets = run_offsets(sorted_keys)
    list_indices = sorted_keys[group_offsets[:-1]] >> 40
    max_frequencies = np.zeros(num_lists, np.int64)
    np.maximum.at(max_frequencies, list_indices, np.diff(group_offsets))
    return (
        np.diff(offsets) - np.bincount(list_indices, minlength=num_lists),
        max_frequencies,
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: square roots of ratios and log-scaled lengths. An empty text gives all zeros."""
    class_counts = _count_character_classes(texts)
    num_characters = class_counts.sum(axis=1)
    words = EncodedWords.of(texts)
    hashes = words.hashes()
    text_indices = offsets_to_parent_indices(words.offsets)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    line_offsets = list_offsets(lines)
    repeated_lines, _ = _count_repeats(
        lines.flatten().dictionary_encode().indices.to_numpy(), line_offsets
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts))

    ngram_windows = [
        WordWindows.of(hashes, words.offsets, ngram_size)
        for ngram_size in REPEATED_NGRAM_SIZES
    ]
    word_counts = [
        *_count_repeats(words.codes, words.offsets),
        *(
            _count_repeats(windows.hashes, windows.offsets)[0]
            for windows in ngram_windows
        ),
        sum_per_text(word_lengths == 1),
        sum_per_text(word_lengths <= SHORT_WORD),
        sum_per_text(word_lengths >= LONG_WORD),
    ]
    num_words = np.maximum(words.counts, 1)
    num_lines = np.diff(line_offsets)
    ratios = [
        *(class_counts.T / np.maximum(num_characters, 1)),
        *(word_counts / num_words),
        repeated_lines / num_lines,
    ]
    lengths = [
        words.counts,
        sum_per_text(word_lengths) / num_words,
        words.counts / num_lines,
    ]
    return np.column_stack([*np.sqrt(ratios), *np.log1p(lengths)])
