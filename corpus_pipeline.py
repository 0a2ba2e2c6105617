"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Its output is written as Parquet and read back as the next stage's ``docs``, so losing an
executor recomputes at most part of one stage. All stages except the last preserve their input columns.

See each stage's operator for how it handles nulls, duplicate rows, ties and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.frames import materialise
from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.near_duplicates import drop_near_duplicates
from tripmill.llm.packing import pack_pieces
from tripmill.llm.quality import drop_low_quality, fit_quality_model
from tripmill.llm.queries import default_tokenizer, is_held_out
from tripmill.llm.substring_dedup import remove_repeated_passages
from tripmill.llm.tokens import tokenize_and_chunk
from tripmill.sources.tables import Tables
from tripmill.storage import join, scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels outside the held-out fold and drop low-quality documents."""
    train_labels = Tables(spark, sf_dir)["labels"].filter(~is_held_out())
    return drop_low_quality(docs, fit_quality_model(docs, train_labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that lose all their words.

    If an ``n_chars`` column is present, it is recomputed for the modified documents.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("given"))
    )
    columns = {name: F.col("given")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        char_count = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, char_count).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a sequence."""
    return pack_pieces(tokenize_and_chunk(docs, default_tokenizer())).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to ``output/<stage>`` (shared scratch storage by default)."""
    output = output or scratch_path(spark, "corpus")
    docs = Tables(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), join(output, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder to hold the result of each stage")
    args = parser.parse_args()
    with SparkSession.builder.appName("corpus_pipeline").getOrCreate() as spark:
        run(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
