"""Resume interrupted chunked loads by staging only the records not covered by a committed chunk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.values import integer_divide
from tripmill.functions.wallclock import wall_time
from tripmill.operators.coverage import RECORD, compute_chunk_coverage
from tripmill.operators.records import CsvText
from tripmill.sinks.database import BATCH_ROWS
from tripmill.storage import SUCCESS_MARKER, Storage, join


def _get_uncommitted_records(text: CsvText, commits: DataFrame) -> DataFrame:
    return (
        compute_chunk_coverage(
            text.records(), commits.filter("committed_at IS NOT NULL")
        )
        .filter(f"event = {RECORD} AND depth = 0")
        .selectExpr("line_id", "file_id", "records_so_far - 1 AS index", "line_text")
    )


def _build_commit_entries(
    staged_records: DataFrame, first_chunk_id: int, chunk_rows: int, now: datetime
) -> DataFrame:
    """Build commit log entries for contiguous ranges of staged records in a file, each at most ``chunk_rows`` long."""
    block = integer_divide("index", chunk_rows)
    range_key = F.col("index") - F.row_number().over(
        Window.partitionBy("file_id", "block").orderBy("index")
    )
    return (
        staged_records.withColumn("block", block)
        .withColumn("stretch", range_key)
        .groupBy("file_id", "block", "stretch")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.count("*").alias("rows_written"),
        )
        .select(
            (F.monotonically_increasing_id() + first_chunk_id).alias("chunk_id"),
            "file_id",
            "first_line_id",
            "last_line_id",
            "rows_written",
            wall_time(now).alias("committed_at"),
        )
    )


def resume_load(
    text: CsvText,
    commits: DataFrame,
    target: str,
    now: datetime,
    chunk_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Append uncommitted records to ``target/staging``, log them in ``target/commits``, and return them.

    The commit log is initialised from ``commits``. Each run adds a numbered partition to both tables and is
    committed only once its log partition is complete. The next run overwrites any uncommitted output.
    """
    spark = commits.sparkSession

    def get_run_path(table: str, run_id: int | str) -> str:
        return join(target, table, f"run={run_id}")

    committed_runs = len(
        Storage(spark).glob(join(get_run_path("commits", "*"), SUCCESS_MARKER))
    )
    if not committed_runs:
        commits.write.parquet(get_run_path("commits", 0), "overwrite")
    run_id = max(committed_runs, 1)
    log_df = spark.read.schema(commits.schema).parquet(
        *(get_run_path("commits", prior_id) for prior_id in range(run_id))
    )

    uncommitted_df = _get_uncommitted_records(text, log_df)
    uncommitted_df.write.parquet(get_run_path("staging", run_id), "overwrite")
    staged_df = spark.read.schema(uncommitted_df.schema).parquet(
        get_run_path("staging", run_id)
    )
    next_chunk_id = (log_df.agg(F.max("chunk_id")).first()[0] or 0) + 1
    _build_commit_entries(staged_df, next_chunk_id, chunk_rows, now).write.parquet(
        get_run_path("commits", run_id), "overwrite"
    )
    return staged_df
