"""DataFrame helpers for moving small datasets to and from the driver and truncating the lineage of large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.storage import WorkFolder, join, scratch_path, get_checkpoint_dir

# Metadata (months, files, partitions) scales with the date range, not with the number of trips.
MAX_METADATA_ROWS = 500_000
MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so Spark knows its size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_metadata_rows(df: DataFrame, limit: int = MAX_METADATA_ROWS) -> list[Row]:
    """Collect month, file or partition metadata to the driver. Exceeding ``limit`` raises instead of truncating."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows of {', '.join(df.columns)}")
    return rows


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allow_missing_columns), dfs
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise(
    df: DataFrame, path: str | None = None, max_records_per_file: int = 0
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, which also enables accurate size estimates and column pruning."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    df.write.option("maxRecordsPerFile", max_records_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def summarise_with_persistence(
    df: DataFrame, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Temporarily materialise a large DataFrame for a multi-pass summary with one row per column, month or file."""
    spark = df.sparkSession
    with WorkFolder(spark, "summary") as work_dir:
        summary_df = summarise(materialise(df, join(work_dir, "rows")))
        return create_local_df(
            spark, collect_metadata_rows(summary_df), summary_df.schema
        )


def materialise_and_list_months(
    df: DataFrame, path: str, month_col: Column
) -> tuple[DataFrame, list[int]]:
    """Materialise a DataFrame and collect its distinct months in the same pass."""
    observation = Observation()
    materialised_df = materialise(
        df.observe(observation, F.collect_set(month_col).alias("months")), path
    )
    return materialised_df, sorted(observation.get["months"])


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run one Spark action per item concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
