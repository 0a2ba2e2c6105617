"""Removing passages that an earlier document already holds, by relative Lempel-Ziv parsing.

Every document is cut into overlapping reference blocks, and all of them are indexed by the 64-bit hashes of their
windows. The index tells each document which blocks of earlier documents can give it a long factor: one block for
each of its windows that occurs earlier. The document is then factored greedily against those blocks, comparing the
words themselves, and its long factors are the duplicate spans.

Each task reduces its postings to one per window before the shuffle, and each document refers to one earlier copy of
a passage, not to all. The work therefore stays linear however many documents share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.frames import materialise
from tripmill.llm.arrays import (
    limit_arrow_batch_size,
    byte_sizes,
    slice_by_size,
    make_text_udf,
)
from tripmill.llm.corpus import with_struct_fields, workspace
from tripmill.llm.packets import PACKET_SCHEMA, ShuffleRoute, unpack_entries
from tripmill.llm.relative_lz import (
    PARSE_TYPE,
    REFERENCE_FIELDS,
    deduplicate_references,
    keep_earliest_postings,
    parse_texts,
    build_postings,
)
from tripmill.operators.joins import join_lookup
from tripmill.storage import unique_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 13
BLOCK_WINDOWS = 256
# The text whose postings a task holds at once, before the shuffle and after it.
BUCKET_TEXT_BYTES = 6 * 1024 * 1024


def _find_references(
    documents: DataFrame, window_words: int, block_windows: int, bucket_text_bytes: int
) -> DataFrame:
    """Which ``block`` of which ``earlier`` document each ``later`` document has a window in common with.

    The windows of one block fall into many buckets, and each of those finds the same reference. References therefore
    stay packed until they have met by their later document, and become rows only once they are distinct.
    """
    buckets = (
        1
        + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // bucket_text_bytes
    )
    nothing = np.empty((3, 0), np.int64)
    route = ShuffleRoute.to(buckets, len(nothing))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            texts = batch["text"]
            for part in slice_by_size(byte_sizes(texts), bucket_text_bytes):
                postings, references = keep_earliest_postings(
                    build_postings(ids[part], texts[part], window_words, block_windows)
                )
                yield from route.send(postings, is_reference=False)
                yield from route.send(references, is_reference=True)

    def resolve(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        _, is_reference = key
        if is_reference.as_py():
            yield from batches
            return
        postings = nothing
        for bundle in unpack_entries(batches, len(nothing)):
            postings, references = keep_earliest_postings(np.hstack([postings, bundle]))
            yield from route.send(references, is_reference=True)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        references = nothing
        for bundle in unpack_entries(batches, len(nothing)):
            references = deduplicate_references(np.hstack([references, bundle]))
        yield pa.record_batch(list(references), REFERENCE_FIELDS)

    limit_arrow_batch_size(documents.sparkSession)
    labelled_packets = f"{PACKET_SCHEMA}, is_reference boolean"
    # Sorting makes a repeated task form the same slices, so its packets fit those that were read of its first try.
    indexed = documents.sortWithinPartitions("doc_id", "text").mapInArrow(
        index, labelled_packets
    )
    resolved = (
        route.gather(indexed, "is_reference")
        .applyInArrow(resolve, labelled_packets)
        .drop("is_reference")
    )
    return route.gather(resolved).applyInArrow(
        unite, ", ".join(f"{name} bigint" for name in REFERENCE_FIELDS)
    )


def _extract_block_texts(
    documents: DataFrame, wanted: DataFrame, window_words: int, block_windows: int
) -> DataFrame:
    """The words of the ``blocks`` that are wanted of each ``earlier`` document."""
    first_word = (F.col("block") * block_windows + 1).cast("int")
    return (
        join_lookup(
            documents.withColumnRenamed("doc_id", "earlier"),
            wanted,
            ["earlier"],
            "inner",
        )
        .select(
            "earlier",
            "blocks",
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .select("earlier", "words", F.explode_outer("blocks").alias("block"))
        .withColumn(
            "words",
            F.concat_ws(
                " ", F.slice("words", first_word, block_windows + window_words - 1)
            ),
        )
    )


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_windows: int = BLOCK_WINDOWS,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
) -> DataFrame:
    """Cut from each ``text`` every window of so many words that a document with a smaller ``doc_id`` also holds.

    Words are split at ASCII white space and compared exactly, on the input and not on what is left of it. The rest
    of a text keeps its white space, and a null text stays null. Adds ``n_words`` (before the cut), ``n_removed`` and
    ``spans``, the removed runs of words from ``start`` up to ``end``.

    Every row comes back. Rows with equal ids take nothing from each other, nor does a document from itself. A null
    id is neither smaller nor larger than any, so such a row neither loses a passage nor causes a loss.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    named = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    ).dropna()
    with workspace(documents.sparkSession, "repeated_passages") as store:
        references = store(
            _find_references(named, window_words, block_windows, bucket_text_bytes)
        )
        wanted = store(
            references.groupBy("earlier").agg(F.collect_set("block").alias("blocks"))
        )
        blocks = store(
            _extract_block_texts(named, wanted, window_words, block_windows).distinct()
        )
        delivered = join_lookup(references, blocks, ["earlier", "block"], "inner")
        dictionaries = materialise(
            delivered.groupBy("later").agg(F.collect_list("words"))
        )

    later = unique_name("later")
    dictionary = unique_name("dictionary")
    joined = documents.join(
        dictionaries.toDF(later, dictionary), F.col("doc_id") == F.col(later), "left"
    )
    # As a nondeterministic function it runs once, even under a filter on its result.
    parse = make_text_udf(
        partial(parse_texts, window_words=window_words), PARSE_TYPE
    ).asNondeterministic()
    return with_struct_fields(joined, parse("text", dictionary)).drop(later, dictionary)
