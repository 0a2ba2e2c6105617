"""Queries that run the operators with production parameters on a directory of ``<name>.parquet`` tables.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``), ``benchmark``
(``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``). Results contain digests instead of long values.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.frames import create_local_df
from tripmill.llm.corpus import null_to_empty
from tripmill.llm.decontamination import contamination
from tripmill.llm.near_duplicates import near_duplicate_groups
from tripmill.llm.packing import pack_pieces
from tripmill.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from tripmill.llm.sharding import assign_shards, document_size
from tripmill.llm.shingles import SimilarityConfig
from tripmill.llm.substring_dedup import remove_repeated_passages
from tripmill.llm.tokens import tokenize_and_chunk
from tripmill.llm.url_filter import ALLOW, BLOCK, classify_urls
from tripmill.llm.warc import (
    list_archive_files,
    read_chunks,
    build_record_index,
    write_archives,
)
from tripmill.sources.tables import Tables
from tripmill.storage import scratch_path

NUM_SHARDS = 40
NUM_FOLDS = 5
TOKENIZER_NAME = "byte_bpe_50k.json"
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def is_held_out() -> Column:
    """Return whether a document is in the evaluation fold, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def default_tokenizer() -> str:
    """Return the URI of the tokenizer file in the local directory set by ``TOKENIZER_DIR``."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_NAME).absolute()}"


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and keeping identical texts adjacent."""
    metadata = Tables(spark, sf_dir)["documents"].select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    )
    return assign_shards(metadata, NUM_SHARDS, "text_hash", "size").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    tables = Tables(spark, sf_dir)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination(tables["documents"], tables["benchmark"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents at 80 percent similarity of four-word shingles, and flag the one to keep in each group."""
    groups = near_duplicate_groups(
        Tables(spark, sf_dir)["documents"], SimilarityConfig(shingle_words=4)
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared scratch directory, then read them back and return record metadata."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(Tables(spark, sf_dir)["pages"], archive_dir)
    records = build_record_index(read_chunks(list_archive_files(spark, archive_dir)))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching rule and verdict. Pages that match no rule are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return classify_urls(
        Tables(spark, sf_dir)["pages"].select("page_id", "url"), rules
    ).drop("url")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without the held-out labels."""
    tables = Tables(spark, sf_dir)
    model = fit_quality_model(
        tables["documents"], tables["labels"].filter(~is_held_out())
    )
    scored = tables["documents"].select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word windows found in earlier documents, and return word counts and a digest of the remaining words."""
    normalised_text = F.trim(
        F.regexp_replace(null_to_empty("text"), r"\s{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(
        Tables(spark, sf_dir)["documents"].select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each tokenized document chunk's position in the packed sequences and a checksum of its token ids."""
    chunks = tokenize_and_chunk(
        Tables(spark, sf_dir)["documents"], tokenizer_file or default_tokenizer()
    )
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
