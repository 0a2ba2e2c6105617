"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmill.llm.arrays import (
    EncodedWords,
    limit_arrow_batch_size,
    byte_sizes,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    slice_by_size,
    utf8_bytes,
)
from tripmill.storage import Storage

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 64 * 1024 * 1024
# Words are deduplicated within a slice before encoding, so larger slices save work.
SLICE_BYTES = 6 * 1024 * 1024
WORDS_PER_CALL = 64
# A character whose UTF-8 encoding starts with one of these bytes may be whitespace.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets = np.ascontiguousarray(offsets)
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _can_encode_by_word(config: dict) -> bool:
    """Return whether tokens reproduce the text byte for byte and never cross a word boundary (its leading space)."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = pre_tokenizer.get("add_prefix_space") or config.get("normalizer")
    has_subword_markers = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    has_unsafe_added_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or " " in token["content"]
        or not token["content"].isascii()
        for token in config.get("added_tokens", ())
    )
    covers_all_bytes = (
        model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    return (
        is_byte_level
        and covers_all_bytes
        and not (modifies_text or has_subword_markers or has_unsafe_added_tokens)
    )


def _split_on_word_boundaries(texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
    """Split before each word's leading space. Also return a mask of the distinct words that start with such a space."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[
        space_indices[~np.isin(data[space_indices + 1], WHITESPACE_LEAD_BYTES)]
    ] = True
    is_boundary[offsets[1:] - 1] = False
    is_leading_space = is_boundary.copy()
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    dict_array = _build_string_array(data, boundaries).dictionary_encode()
    words = EncodedWords(
        dict_array.dictionary,
        dict_array.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
    can_concat = np.zeros(len(words.vocabulary), dtype=bool)
    can_concat[words.codes] = is_leading_space[boundaries[:-1]]
    return words, can_concat


class Encoder:
    """Produce the same ids as tokenizing each full text, encoding each distinct word only once when that is safe."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            return self._encode_each(texts.fill_null(""))
        words, can_concat = _split_on_word_boundaries(texts)
        ids, id_offsets = self._encode_words(words.vocabulary, can_concat)
        # Copy each word's ids as a single byte string to avoid building a per-token index.
        data, offsets = utf8_bytes(
            _build_string_array(ids, id_offsets * TOKEN_ID_DTYPE.itemsize).take(
                words.codes
            )
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[words.offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        def encode(text: str) -> np.ndarray:
            return np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                TOKEN_ID_DTYPE,
            )

        ids = list(map(encode, texts.to_pylist()))
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *ids]), counts_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _encode_words(
        self, words: pa.Array, can_concat: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated batches, then recover per-word offsets from the token byte lengths."""
        data, offsets = utf8_bytes(words)
        is_batch_start = ~can_concat | (np.arange(len(words)) % WORDS_PER_CALL == 0)
        ids, _ = self._encode_each(
            _build_string_array(data, offsets[np.append(is_batch_start, True)])
        )
        return ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, piece_tokens: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    chunk_counts = -(-doc_lengths // piece_tokens)
    doc_indices = offsets_to_parent_indices(counts_to_offsets(chunk_counts))
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * piece_tokens
    )
    starts = np.maximum(ends - piece_tokens, 0)
    byte_offsets = pa.py_buffer(
        counts_to_offsets(ends - starts) * TOKEN_ID_DTYPE.itemsize
    )
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(), len(doc_indices), [None, byte_offsets, pa.py_buffer(ids)]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": packed_ids.cast(pa.binary()),
        }
    )


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    piece_tokens: int = SEQUENCE_TOKENS,
    eod_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Encode each text with a ``tokenizers`` file, append ``eod_id``, and split into chunks of up to ``piece_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Only a document's first chunk can be short, so its end keeps a full context window.
    Every row is encoded regardless of its id, including duplicates; an empty text yields only ``eod_id``.
    """
    spark = documents.sparkSession
    storage = Storage(spark)
    if storage.size(tokenizer_path) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{tokenizer_path} is larger than the {MAX_TOKENIZER_BYTES} bytes that a tokenizer may have"
        )
    tokenizer_json = storage.read_text(tokenizer_path)
    by_word = _can_encode_by_word(json.loads(tokenizer_json))
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(broadcast_json.value, by_word)
            doc_ids, texts = batch.columns
            for row_slice in slice_by_size(byte_sizes(texts), SLICE_BYTES):
                ids, offsets = encoder.encode(texts[row_slice])
                ids_with_eod = np.insert(ids, offsets[1:], eod_id)
                yield _build_chunk_batch(
                    doc_ids[row_slice],
                    ids_with_eod,
                    offsets + np.arange(len(offsets)),
                    piece_tokens,
                )

    limit_arrow_batch_size(spark)
    input_df = documents.select(F.col("doc_id").cast("long"), F.make_valid_utf8("text"))
    return input_df.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
