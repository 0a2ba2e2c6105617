"""Document fingerprints by consistent weighted sampling (Ioffe, 2010).

Each text is a bag of words, split on ASCII whitespace with A to Z lower-cased, and weighted by term frequency.
The probability that two texts match on a sample equals their generalised Jaccard similarity: the sum of the minimum
weights over the sum of the maximum weights. A fingerprint has four hexadecimal digits per sample. It depends only on
the text, so identical texts have identical fingerprints; a text without words gets all zeros. No shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions import ColumnOrName, as_column
from tripmill.llm.arrays import (
    EncodedWords,
    list_offsets,
    generate_hash_constants,
    offsets_to_parent_indices,
    run_offsets,
    make_text_udf,
)

NUM_SAMPLES = 64
DIGITS_PER_SAMPLE = 4
# Texts in the same slice share the random draws for their words, so larger slices save work.
SLICE_BYTES = 6 * 1024 * 1024


def _compute_sample_hashes(texts: pa.Array, num_samples: int) -> np.ndarray:
    """Return one row per text with a 16-bit hash of each sample, a (word, quantised weight) pair."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    occurrences = np.sort(offsets_to_parent_indices(words.offsets) << 32 | words.codes)
    term_offsets = run_offsets(occurrences)
    terms = occurrences[term_offsets[:-1]]
    text_starts = run_offsets(terms >> 32)[:-1]
    weighted_terms, inverse = np.unique(
        np.diff(term_offsets) << 32 | terms & 0xFFFFFFFF, return_inverse=True
    )
    log_weight = np.log(weighted_terms >> 32).astype(np.float32)
    hashes = words.vocabulary_hashes()[weighted_terms & 0xFFFFFFFF]
    low = hashes.astype(np.uint32)
    high = (hashes >> 32).astype(np.uint32)

    def draw_uniform(multipliers: np.ndarray) -> np.ndarray:
        bits = (low * multipliers[0] + high * multipliers[1]) >> 8 | 1
        return bits.view(np.int32).astype(np.float32) * np.float32(2**-24)

    sample_hashes = np.zeros((len(texts), num_samples), np.uint16)
    sort_keys = np.empty((len(weighted_terms), 2), "<u4")
    for sample, constants in enumerate(generate_hash_constants(num_samples, 6, 2)):
        stride = -np.log(draw_uniform(constants[0]) * draw_uniform(constants[1]))
        scale = -np.log(draw_uniform(constants[2]) * draw_uniform(constants[3]))
        shift = draw_uniform(constants[4])
        step = np.floor(log_weight / stride + shift)
        # Positive floats sort like their bits. With the score in the upper half, the minimum key also holds its hash.
        sort_keys[:, 1] = (scale * np.exp(stride * (shift - step - 1))).view(np.uint32)
        sort_keys[:, 0] = (
            low + step.astype(np.int32).view(np.uint32) * constants[5, 0]
        ) * constants[5, 1] >> 16
        min_keys = np.minimum.reduceat(
            sort_keys.view("<u8").ravel()[inverse], text_starts
        )
        sample_hashes[terms[text_starts] >> 32, sample] = min_keys.astype(np.uint16)
    return sample_hashes


def fingerprint_array(texts: ColumnOrName, num_samples: int = NUM_SAMPLES) -> Column:
    """Fingerprint each text in an array, such as the versions of a document. A null array gives an empty array."""

    def compute_fingerprints(lists: pa.Array) -> pa.Array:
        hex_digests = [
            row.tobytes().hex()
            for row in _compute_sample_hashes(lists.flatten(), num_samples).astype(
                ">u2"
            )
        ]
        return pa.ListArray.from_arrays(
            list_offsets(lists).astype(np.int32), pa.array(hex_digests, pa.string())
        )

    return make_text_udf(compute_fingerprints, "array<string>", SLICE_BYTES)(texts)


def fingerprint(text: ColumnOrName = "text", num_samples: int = NUM_SAMPLES) -> Column:
    return fingerprint_array(F.array(text), num_samples)[0]


def fingerprint_similarity(
    left: ColumnOrName, right: ColumnOrName, num_samples: int = NUM_SAMPLES
) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of samples on which two fingerprints match."""
    left, right = as_column(left).cast("binary"), as_column(right).cast("binary")
    matches = [
        F.substring(left, start, DIGITS_PER_SAMPLE)
        == F.substring(right, start, DIGITS_PER_SAMPLE)
        for start in range(1, num_samples * DIGITS_PER_SAMPLE, DIGITS_PER_SAMPLE)
    ]
    return (
        F.aggregate(
            F.array(*matches),
            F.lit(0),
            lambda acc, is_match: acc + is_match.cast("int"),
        )
        / num_samples
    )
