"""SetSketch (Ertl, 2021): a probabilistic summary of a set in a few hundred bytes.

Each register stores the minimum of the elements' exponentially distributed hashes, quantised to levels that are a
factor ``BASE`` apart. The collision probability of a register is at least the sets' Jaccard similarity, so registers
support LSH banding like MinHash values. The sketch of a union is the element-wise maximum of the sketches.
"""

from __future__ import annotations

import numpy as np

from tripmill.llm.arrays import generate_hash_constants

BASE = 1.1
RATE = 20.0
NUM_REGISTERS = 252
SIMILARITY_STEPS = 50


def sketch(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of one-byte registers per set of 64-bit hashes. Duplicates are ignored; empty sets give zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    elements_u32 = elements.astype(np.uint32)
    minima = np.empty((NUM_REGISTERS, len(non_empty)), np.uint32)
    hashes = np.empty_like(elements_u32)
    for register, (salt, multiplier) in enumerate(
        generate_hash_constants(NUM_REGISTERS, 2)
    ):
        np.multiply(
            np.bitwise_xor(elements_u32, salt, out=hashes), multiplier, out=hashes
        )
        minima[register] = np.minimum.reduceat(hashes, starts)
    exponential = -np.log1p(-(minima.T + 0.5) / 2**32) / RATE
    registers = np.zeros((len(offsets) - 1, NUM_REGISTERS), np.uint8)
    registers[non_empty] = np.clip(
        np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 255
    )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the maximum registers per band with a false negative rate of at most ``miss_rate`` at this similarity."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (NUM_REGISTERS // width) <= miss_rate
        ),
        default=1,
    )


def has_matching_band(
    query: np.ndarray, candidates: np.ndarray, width: int
) -> np.ndarray:
    num_bands = NUM_REGISTERS // width
    return (
        (candidates == query)[:, : num_bands * width]
        .reshape(len(candidates), num_bands, width)
        .all(axis=2)
        .any(axis=1)
    )


def estimate_similarity(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
) -> np.ndarray:
    """Return the maximum likelihood Jaccard similarity of the query with each candidate. All sets must be non-empty.

    The likelihood models the joint counts of greater, smaller and equal registers, given the set cardinalities.
    """

    def probability_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
        return np.maximum(
            -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE), 1e-12
        )

    num_greater = (query > candidates).sum(axis=1, keepdims=True)
    num_smaller = (query < candidates).sum(axis=1, keepdims=True)
    query_fraction = (query_size / (query_size + candidate_sizes))[:, None]
    candidate_fraction = 1 - query_fraction
    max_similarity = np.minimum(
        query_fraction / candidate_fraction, candidate_fraction / query_fraction
    )
    similarity_grid = max_similarity * np.linspace(0, 1, SIMILARITY_STEPS + 1)
    p_greater = probability_greater(
        query_fraction - candidate_fraction * similarity_grid
    )
    p_smaller = probability_greater(
        candidate_fraction - query_fraction * similarity_grid
    )
    tie_log_likelihood = (NUM_REGISTERS - num_greater - num_smaller) * np.log1p(
        -p_greater - p_smaller
    )
    log_likelihood = (
        num_greater * np.log(p_greater)
        + num_smaller * np.log(p_smaller)
        + tie_log_likelihood
    )
    return similarity_grid[np.arange(len(candidates)), log_likelihood.argmax(axis=1)]
