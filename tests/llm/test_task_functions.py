"""Tests for task-level functions, including batches whose texts are all empty or shorter than one window."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tripmill.llm import packets
from tripmill.llm.arrays import byte_sizes, slice_by_size
from tripmill.llm.relative_lz import keep_earliest_postings, parse_texts, build_postings
from tripmill.llm.shingles import sketch_texts


def test_slices_respect_size_limit_and_isolate_oversized_text():
    texts = pa.array(["ab", None, "cd", "e" * 9, "", "é"])
    assert list(slice_by_size(byte_sizes(texts), 4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


@pytest.mark.parametrize("texts", [[None], ["", " \n"], ["one", None]])
def test_slices_without_windows(texts):
    text_array = pa.array(texts, pa.string())
    word_counts = [len((text or "").split()) for text in texts]
    assert sketch_texts(text_array, 5).field("n_shingles").to_pylist() == word_counts
    for entries in keep_earliest_postings(
        build_postings(np.arange(len(texts)), text_array, 13, 256)
    ):
        assert list(packets.pack_entries(entries, 7)) == []
    parsed = parse_texts(text_array, pa.nulls(len(texts), pa.list_(pa.string())), 13)
    assert (
        parsed.field("text").to_pylist() == texts
        and parsed.field("n_words").to_pylist() == word_counts
    )


def test_packets_round_trip_all_entries_in_bounded_bundles(monkeypatch):
    monkeypatch.setattr(packets, "ENTRIES_PER_BUNDLE", 100)
    entries = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (3, 1000))
    bundles = list(packets.unpack_entries(packets.pack_entries(entries, 300), 3))
    assert max(bundle.shape[1] for bundle in bundles) < 120
    assert sorted(np.hstack(bundles).T.tolist()) == sorted(entries.T.tolist())
