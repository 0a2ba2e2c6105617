"""Shared Spark helpers for document keys, large literals and intermediate tables."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.frames import materialise
from tripmill.operators.joins import join_lookup
from tripmill.storage import WorkFolder, join, unique_name

SHUFFLE_FILE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

PersistFn = Callable[[DataFrame], DataFrame]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case only A to Z, using the much faster ``lower`` when the text is all ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def document_key() -> Column:
    """Return a composite key that identifies documents even if ids are null or reused. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    ).alias("document")


def join_documents(documents: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to a lookup table whose ``document`` column holds their ``document_key``."""
    join_key = unique_name("document")
    keyed = documents.withColumn(join_key, document_key())
    return join_lookup(
        keyed, lookup.withColumnRenamed("document", join_key), [join_key], how
    ).drop(join_key)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name."""
    temp_col = unique_name("fields")
    temp_df = df.withColumn(temp_col, struct)
    return temp_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in temp_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[PersistFn]:
    """Yield a function that persists a DataFrame to the shared folder until the context exits.

    Persisted tables survive executor loss, so their upstream shuffle files are cleaned up immediately.
    """
    previous_setting = spark.conf.get(SHUFFLE_FILE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_FILE_CLEANUP_CONF, "true")
    try:
        with WorkFolder(spark, purpose) as folder:
            yield lambda df: materialise(df, join(folder, unique_name("table")))
    finally:
        spark.conf.set(SHUFFLE_FILE_CLEANUP_CONF, previous_setting)
