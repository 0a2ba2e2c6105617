"""Executor-side helpers for near-duplicate detection: sketching texts and clustering a bounded batch of them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripmill.llm.arrays import (
    EncodedWords,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_hashes,
)
from tripmill.llm.setsketch import (
    NUM_REGISTERS,
    SIMILARITY_STEPS,
    band_width,
    estimate_similarity,
    has_matching_band,
    sketch,
)

SKETCH_TYPE = "struct<digest:binary,n_shingles:bigint,registers:binary>"
ESTIMATE_MARGIN_STDDEVS = 6
MULTIPLE_NODES = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if the Jaccard similarity of their word shingles is at least ``percent``.

    ``miss_rate`` bounds the probability that a pair at the threshold shares no LSH band. It drops steeply above that.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )

    @property
    def band_width(self) -> int:
        return band_width(self.percent / 100, self.miss_rate)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair to be verified."""
        threshold = self.percent / 100
        return (
            threshold
            - ESTIMATE_MARGIN_STDDEVS
            * math.sqrt(threshold * (1 - threshold) / NUM_REGISTERS)
            - 1 / SIMILARITY_STEPS
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A non-empty text shorter than a shingle gets one."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = sliding_hashes(hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(sliding_hashes(hashes[start:end], max(end - start, 1)))
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(sorted_shingles[run_offsets(sorted_shingles)[:-1]])
    return shingle_sets


def sketch_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the 128-bit digest, cardinality and sketch registers of each text's shingle set."""
    shingle_sets = build_shingle_sets(texts, shingle_words)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    registers = sketch(np.concatenate(shingle_sets), counts_to_offsets(sizes))
    digests = pa.array(
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        pa.binary(),
    )
    packed_registers = pa.array([row.tobytes() for row in registers], pa.binary())
    return pa.StructArray.from_arrays(
        [digests, pa.array(sizes), packed_registers],
        ["digest", "n_shingles", "registers"],
    )


def reduce_shingle_postings(postings: np.ndarray) -> np.ndarray:
    """Reduce a two-row array of shingles and nodes to one column per shingle, with its node or ``MULTIPLE_NODES``."""
    shingles, nodes = postings.take(np.argsort(postings[0]), axis=1)
    group_offsets = run_offsets(shingles)
    return np.stack(
        [
            shingles[group_offsets[:-1]],
            np.where(
                np.diff(group_offsets) == 1, nodes[group_offsets[:-1]], MULTIPLE_NODES
            ),
        ]
    )


def merge_linked_labels(
    tile: pa.Table,
    labels: np.ndarray,
    config: SimilarityConfig,
    num_left_rows: int | None = None,
) -> np.ndarray:
    """Assign near-duplicate rows their minimum component label. ``tile`` needs ``text`` and ``registers`` columns.

    Pairs are filtered by LSH band, then by estimated similarity, and verified on the full shingle sets. Pairs that
    already share a label are skipped. If ``num_left_rows`` is set, only that many leading rows are compared with the rest.
    """
    shingle_sets = build_shingle_sets(
        tile["text"].combine_chunks(), config.shingle_words
    )
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    offsets = counts_to_offsets(sizes)
    distinct_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint8
    ).reshape(-1, NUM_REGISTERS)
    labels, width = labels.copy(), config.band_width

    for row in range(len(shingle_sets) - 1 if num_left_rows is None else num_left_rows):
        candidates = np.arange(
            row + 1 if num_left_rows is None else num_left_rows, len(shingle_sets)
        )
        candidates = candidates[labels[candidates] != labels[row]]
        candidates = candidates[
            has_matching_band(registers[row], registers[candidates], width)
        ]
        if not len(candidates):
            continue
        estimates = estimate_similarity(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[estimates >= config.least_estimate]
        in_current_row = np.zeros(len(distinct_shingles), dtype=bool)
        in_current_row[shingle_ids[offsets[row] : offsets[row + 1]]] = True
        is_shared = in_current_row[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        intersection_sizes = np.add.reduceat(
            is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * intersection_sizes
            >= config.percent * (sizes[row] + sizes[candidates] - intersection_sizes)
        ]
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
