"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The leftmost minimum n-gram hash in each window of words is selected as a fingerprint. The selection depends only on
the window's words, so a window shared by a document and a benchmark item always has the same fingerprint in both.
Fingerprints are joined, and each hit is expanded to its surrounding windows, which are compared word for word. There
are no false negatives, and hash collisions cause no false matches. Items that share an n-gram share one fingerprint
row, so common phrases do not fan out the join. Texts are not shuffled as long as the benchmark's fingerprints fit
within ``MAX_FINGERPRINT_BYTES``.

A benchmark has the columns ``item_id`` and ``text``. A word is a run of digits, letters and non-ASCII characters,
with A to Z lower-cased. An item shorter than a window counts as one window, and an item without words matches
nothing. Duplicate rows in either table count once; rows with the same id but different text are evaluated separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.frames import collect_metadata_rows, materialise
from tripmill.llm.corpus import document_key, join_documents, lower_ascii, null_to_empty
from tripmill.operators.joins import join_lookup

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIXED_CASE_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
WINDOW_WORDS = 10
NGRAM_WORDS = 6
PREFIX_WORD_COUNTS = (3, 1)
MAX_FINGERPRINT_BYTES = 64 * 1024 * 1024


def _extract_words() -> Column:
    return F.regexp_extract_all(
        lower_ascii(null_to_empty("text")), F.lit(WORD_PATTERN), 0
    ).alias("words")


def _window_starts(length: Column | int) -> Column:
    """Return the start index of every window of ``length`` words, or null if the text is shorter."""
    last_start = F.size("words") - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _hash_ngrams(length: int, ngram_words: int) -> Column:
    """Return a struct of the window ``length``, the number of n-grams per window (``reach``) and all n-gram hashes."""
    ngram_words = min(ngram_words, length)
    hashes = F.transform(
        _window_starts(ngram_words),
        lambda start: F.xxhash64(
            *(F.get("words", start + i) for i in range(ngram_words))
        ),
    )
    return F.struct(
        F.lit(length).alias("length"),
        F.lit(length - ngram_words + 1).alias("reach"),
        hashes.alias("grams"),
    )


def _winnow(df: DataFrame, lengths: Sequence[int], ngram_words: int) -> DataFrame:
    """Return one row per window ``length`` and ``fingerprint`` of each text's ``words``, with its word index in ``at``.

    Rows keep the full word array, which is free within whole-stage codegen. Drop it before any shuffle.
    """

    def min_hash_index(start: Column) -> Column:
        window_hashes = F.slice("grams", start + 1, F.col("reach"))
        return (
            start
            + F.array_position(window_hashes, F.array_min(window_hashes)).cast("int")
            - 1
        )

    start = F.col("start")
    # Outer generators stop Spark from inferring filters that would tokenise each text again.
    return (
        df.select(
            "*",
            F.inline_outer(
                F.array(*(_hash_ngrams(length, ngram_words) for length in lengths))
            ),
        )
        .select("*", F.explode_outer(_window_starts(F.col("length"))).alias("start"))
        .filter(
            F.when(start == 0, True).otherwise(
                min_hash_index(start) != min_hash_index(start - 1)
            )
        )
        .withColumn("at", min_hash_index(start))
        .withColumn("fingerprint", F.coalesce(F.get("grams", "at"), F.lit(0)))
    )


def find_matching_windows(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    ngram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Return every benchmark window match: ``document``, ``item_id`` and the word range [``start``, ``end``)."""
    if min(window_words, ngram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    window_width = F.least(F.size("words"), F.lit(window_words))
    items = materialise(benchmark.select("item_id", _extract_words())).filter(
        window_width > 0
    )
    # Short items are looked up by prefix, so documents are winnowed at no more than three window lengths.
    search_length = F.coalesce(
        *(
            F.when(window_width >= length, length)
            for length in (window_words, *PREFIX_WORD_COUNTS)
        )
    )
    lengths = sorted(
        length
        for (length,) in collect_metadata_rows(items.select(search_length).distinct())
    ) or [window_words]
    item_fingerprints = (
        _winnow(items, lengths, ngram_words)
        .filter(
            (F.col("length") == search_length)
            & (F.col("start") + window_width <= F.size("words"))
        )
        .select("fingerprint", window_width.alias("width"))
    )
    item_windows = items.select(
        "*", F.explode(_window_starts(window_width)).alias("start")
    ).select(
        "item_id",
        F.array_join(F.slice("words", F.col("start") + 1, window_width), " ").alias(
            "window"
        ),
    )

    first_start = F.greatest(F.col("at") - F.col("reach") + 1, F.lit(0))
    last_start = F.least("at", F.size("words") - F.col("length"))
    doc_fingerprints = _winnow(
        documents.select(document_key(), _extract_words()), lengths, ngram_words
    ).select(
        "document",
        "fingerprint",
        F.sequence(first_start, last_start).alias("starts"),
        F.slice("words", first_start + 1, F.col("reach") + window_words - 1).alias(
            "context"
        ),
    )
    hits = join_lookup(
        doc_fingerprints,
        materialise(item_fingerprints.distinct()),
        ["fingerprint"],
        "inner",
        max_broadcast_bytes=MAX_FINGERPRINT_BYTES,
    )
    window = F.slice("context", F.col("shift") + 1, F.col("width"))
    candidates = hits.select(
        "*", F.posexplode_outer("starts").alias("shift", "start")
    ).select(
        "document",
        "start",
        (F.col("start") + F.size(window)).alias("end"),
        F.concat_ws(" ", window).alias("window"),
    )
    matches = join_lookup(
        candidates, materialise(item_windows.distinct()), ["window"], "inner"
    )
    return matches.select("document", "item_id", "start", "end").distinct()


def _max_previous_end(*keys: str) -> Column:
    """Return the maximum ``end`` of the preceding matches in the same partition."""
    return F.max("end").over(
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def find_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Merge each item's overlapping or adjacent matches into spans: ``doc_id``, ``item_id``, ``start`` and ``end``."""
    keys = ("document", "item_id")
    is_span_start = F.col("start") > F.coalesce(_max_previous_end(*keys), F.lit(-1))
    return (
        find_matching_windows(documents, benchmark, window_words)
        .withColumn("opening", F.when(is_span_start, F.col("start")))
        .withColumn(
            "start", F.max("opening").over(Window.partitionBy(*keys).orderBy("start"))
        )
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
        .select("document.doc_id", "item_id", "start", "end")
    )


def contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words in matched windows) and the sorted ``item_ids`` for every row.

    Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    """
    new_word_count = F.greatest(
        F.col("end") - F.greatest("start", _max_previous_end("document")), F.lit(0)
    )
    stats = (
        find_matching_windows(documents, benchmark, window_words)
        .withColumn("fresh_words", new_word_count)
        .groupBy("document")
        .agg(
            F.sum("fresh_words").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_words = F.regexp_count(
        null_to_empty("text"), F.lit(MIXED_CASE_WORD_PATTERN)
    ).cast("long")
    return join_lookup(
        documents.select(document_key(), n_words.alias("n_words")),
        materialise(stats),
        ["document"],
    ).select(
        "document.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose text contains any benchmark window, leaving the other rows unchanged."""
    contaminated = (
        find_matching_windows(documents, benchmark, window_words)
        .select("document")
        .distinct()
    )
    return join_documents(documents, materialise(contaminated), "anti")
