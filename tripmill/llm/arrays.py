"""Executor-side NumPy helpers. Ragged arrays are stored as one flat array, with ``offsets`` marking list boundaries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024
SLICE_BYTES = 2 * 1024 * 1024
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_hash_constants(*shape: int) -> np.ndarray:
    """Generate deterministic, pseudorandom odd 32-bit integers for use as hash function parameters."""
    counter = np.arange(1, np.prod(shape) + 1, dtype=np.uint64)
    return (mix64(counter * np.uint64(GOLDEN_RATIO_64)).astype(np.uint32) | 1).reshape(
        shape
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, dtype=bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and their offsets."""
    binary_array = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets into ``lists.flatten()``, treating null lists as empty."""
    return counts_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def byte_sizes(column: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string or list of strings."""
    if pa.types.is_list(column.type):
        return np.diff(
            counts_to_offsets(byte_sizes(column.flatten()))[list_offsets(column)]
        )
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def slice_by_size(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the session's Arrow batch size unless it is already configured.

    Each batch is copied several times outside the JVM heap, so Spark's 64 MB default costs hundreds of megabytes
    per core that no memory setting accounts for. The setting is read at execution time, so it is not restored.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def make_text_udf(
    batch_fn: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``batch_fn`` on about ``max_bytes`` of text at a time to bound memory use."""

    def apply(*columns: pa.Array) -> pa.Array:
        row_slices = slice_by_size(sum(map(byte_sizes, columns)), max_bytes)
        return pa.concat_arrays(
            [
                batch_fn(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts, stored as ``codes`` into a shared ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = (
            words if non_empty.all() else words.filter(non_empty)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts_to_offsets(non_empty)[list_offsets(word_lists)],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a hash for each word that is stable across tasks."""
        return self.vocabulary_hashes()[self.codes]


def sliding_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    window_count = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:window_count].copy()
    for offset in range(1, window_size):
        combined *= np.uint64(GOLDEN_RATIO_64)
        combined += hashes[offset : offset + window_count]
    return mix64(combined)


class WordWindows(NamedTuple):
    """Hashed word n-grams within each text. ``starts`` indexes into the flattened words of all texts."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, word_offsets: np.ndarray, window_size: int
    ) -> WordWindows:
        counts = np.maximum(np.diff(word_offsets) - window_size + 1, 0)
        starts = concat_ranges(word_offsets[:-1], counts)
        return cls(
            sliding_hashes(word_hashes, window_size)[starts],
            starts,
            counts_to_offsets(counts),
        )
