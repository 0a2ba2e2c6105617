"""Streaming jobs that append rows to tables. Output is partitioned by batch ID, which makes replays idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.feeds import (
    ALL_FEEDS,
    DELIVERY_COLUMNS,
    DELIVERY_DDL,
    FOR_HIRE,
    PERIOD_COLUMNS,
    PERIOD_DDL,
    YELLOW,
    Feed,
)
from tripmill.frames import materialise, run_concurrently
from tripmill.functions.money import money_sum
from tripmill.operators.cleaning import drop_zero_passengers, has_zero_passengers
from tripmill.operators.harmonise import TaggedFeed, union_on_all_columns
from tripmill.operators.records import CsvText
from tripmill.operators.twins import find_duplicate_candidates, with_pickup_month
from tripmill.sinks.parquet import append_batch, replace_table
from tripmill.sources.tables import read_parquet_or_empty
from tripmill.storage import WorkFolder, join
from tripmill.streaming.runtime import StreamConfig


def ingest_csv_lines(
    lines: DataFrame, files: DataFrame, output: str, schedule: StreamConfig
) -> StreamingQuery:
    """Append valid, typed records from ``files`` to ``output/lake/<service>`` and quarantine the rest."""
    spark = lines.sparkSession
    quarantine_path = join(output, "quarantine")
    # Snapshot the file list so that a file published mid-batch cannot appear in one output but not another.
    files_snapshot_df = materialise(files)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with WorkFolder(spark, "ingest") as work_dir:
            rejected_df, valid_dfs = CsvText(files_snapshot_df, batch_df).sort_out(
                join(work_dir, "records"), *DELIVERY_COLUMNS
            )
            replace_table(rejected_df, join(quarantine_path, f"batch_id={batch_id}"))

            def append_service(service: str) -> None:
                append_batch(
                    valid_dfs[service],
                    join(output, "lake", service),
                    batch_id,
                    PERIOD_COLUMNS,
                )

            run_concurrently(spark, append_service, valid_dfs)

    return schedule.start_as_owner(lines, output, write_batch)


def read_ingestion_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return loaded and quarantined row counts for each delivery processed by ``ingest_csv_lines``."""
    loaded_df = union_on_all_columns(
        [
            TaggedFeed.of(
                feed,
                read_parquet_or_empty(
                    spark, join(output, "lake", feed.service), feed.delivered_schema
                ),
            )
            for feed in ALL_FEEDS
        ]
    )
    quarantined_df = read_parquet_or_empty(
        spark, join(output, "quarantine"), f"{DELIVERY_DDL}, reason string"
    )
    return (
        loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy(*DELIVERY_COLUMNS)
        .agg(
            F.count_if(F.isnull("reason")).alias("rows_loaded"),
            F.count("reason").alias("rows_quarantined"),
            F.max("pickup_datetime").alias("last_pickup"),
            money_sum("total_amount").alias("total_amount"),
        )
    )


def load_cleaned(
    trips: DataFrame, output: str, schedule: StreamConfig
) -> StreamingQuery:
    """Drop zero-passenger trips, append the rest to ``output/trips`` and record per-batch counts in an audit table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        audit_df = batch_df.groupBy(*PERIOD_COLUMNS).agg(
            F.count("*").alias("rows_seen"),
            F.count_if(has_zero_passengers()).alias("zero_dropped"),
        )
        append_batch(drop_zero_passengers(batch_df), join(output, "trips"), batch_id)
        append_batch(audit_df, join(output, "audit"), batch_id)

    return schedule.start_as_owner(trips, output, write_batch)


def read_cleaning_audit(
    spark: SparkSession, output: str, feed: Feed = YELLOW
) -> DataFrame:
    """Join the audit counts from ``load_cleaned`` with the actual totals in its output table, per delivery."""
    audit_df = read_parquet_or_empty(
        spark,
        join(output, "audit"),
        f"{PERIOD_DDL}, rows_seen bigint, zero_dropped bigint",
    )
    audit_totals_df = audit_df.groupBy(*PERIOD_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("rows_seen", "zero_dropped"))
    )
    loaded_totals_df = (
        read_parquet_or_empty(spark, join(output, "trips"), feed.delivered_schema)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_if(F.isnull("passenger_count")).alias("missing_kept"),
            money_sum("total_amount").alias("total_amount"),
        )
    )
    return audit_totals_df.join(loaded_totals_df, list(PERIOD_COLUMNS), "left").fillna(
        0, ["rows_loaded", "missing_kept"]
    )


def _read_stored_rides(spark: SparkSession, output: str) -> DataFrame:
    return read_parquet_or_empty(
        spark, output, f"{FOR_HIRE.ddl}, pickup_month int, batch_id string"
    )


def deduplicate_rides(
    rides: DataFrame, output: str, schedule: StreamConfig
) -> StreamingQuery:
    """Append each distinct for-hire ride to ``output`` once, no matter how late its duplicates arrive.

    Without a watermark, ``dropDuplicates`` would keep every ride in the state store indefinitely. The output table
    already holds that history, so each batch is deduplicated against the stored rows that could match it.
    Batch keys include the stream ID, so a stream with a new checkpoint can keep appending to the same table.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_key = f"{schedule.stream_id(spark)}_{batch_id}"
        with WorkFolder(spark, "deduplicate") as work_dir:
            candidates_df = find_duplicate_candidates(
                _read_stored_rides(spark, output).filter(
                    F.col("batch_id") != batch_key
                ),
                batch_df,
                work_dir,
            )
            new_rides_df = (
                batch_df.unionByName(candidates_df, allowMissingColumns=True)
                .groupBy(*FOR_HIRE.columns)
                .agg(F.count("batch_id").alias("stored"))
                .filter("stored = 0")
                .drop("stored")
            )
            append_batch(
                with_pickup_month(new_rides_df), output, batch_key, ["pickup_month"]
            )

    return schedule.start(rides, write_batch)


def read_deduplicated_rides(spark: SparkSession, output: str) -> DataFrame:
    """Read the rides written by ``deduplicate_rides``."""
    return _read_stored_rides(spark, output).select(*FOR_HIRE.columns)
