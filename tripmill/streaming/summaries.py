"""Streaming jobs that incrementally update summary tables.

Each batch is aggregated independently and merged into the affected monthly partitions. The table is the only
state, so arbitrarily late trips are accepted without accumulating state on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.feeds import SHARED_COLUMNS, build_schema_ddl
from tripmill.frames import collect_metadata_rows, materialise
from tripmill.functions import ColumnOrName
from tripmill.functions.money import to_cents, to_dollars
from tripmill.functions.wallclock import month_start, months_late, wall_time, year_month
from tripmill.operators.spells import (
    SESSIONS_DDL,
    merge_sessions,
    build_partial_sessions,
)
from tripmill.operators.zones import with_pickup_borough
from tripmill.reports.monthly import (
    REPORT_INPUTS,
    REPORT_KEYS,
    TOTALS_DDL,
    aggregate_revenue_totals,
)
from tripmill.sinks.parquet import append_batch
from tripmill.sinks.summary_table import SummaryTable, read_summary
from tripmill.sources.tables import read_parquet_or_empty
from tripmill.storage import WorkFolder, join
from tripmill.streaming.runtime import StreamConfig

WINDOWS_DDL = (
    "window_start timestamp_ntz, borough string, trip_count bigint, total_cents bigint"
)
ON_TIME_DDL = "service_type string, revenue_month timestamp_ntz, trip_count bigint, total_cents bigint"
MONTH_KEYS = ("service_type", "revenue_month")

# Spark cannot prune columns through foreachBatch, so the streams select the required columns up front.
PICKUP_COLUMNS = ("pulocationid", "pickup_datetime", "total_amount")


def _is_replay(table: SummaryTable, batch_id: int) -> bool:
    """Spark replays only its last batch. A table that is further ahead was written with another checkpoint."""
    if table.progress is not None and batch_id < table.progress:
        raise RuntimeError(
            f"batch {batch_id} was offered to a table that already holds batch {table.progress}"
        )
    return batch_id == table.progress


def _accumulate_idempotently(
    table: SummaryTable, updates_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    if not _is_replay(table, batch_id):
        table.accumulate(updates_df, keys, batch_id)


def _aggregate_revenue(trips: DataFrame, *keys: ColumnOrName) -> DataFrame:
    return trips.groupBy(*keys).agg(
        F.count("*").alias("trip_count"),
        F.sum(to_cents("total_amount")).alias("total_cents"),
    )


def track_monthly_revenue(
    trips: DataFrame, output: str, schedule: StreamConfig
) -> StreamingQuery:
    """Incrementally update the monthly revenue totals. Read them with ``jobs.revenue.read_stored_report``."""
    table = SummaryTable(trips.sparkSession, output, TOTALS_DDL, "revenue_month")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _accumulate_idempotently(
            table, aggregate_revenue_totals(batch_df), REPORT_KEYS, batch_id
        )

    return schedule.start_as_owner(trips.select(*REPORT_INPUTS), output, write_batch)


def track_borough_demand(
    trips: DataFrame,
    zones: DataFrame,
    output: str,
    schedule: StreamConfig,
    slide_minutes: int = 15,
    slides: int = 4,
) -> StreamingQuery:
    """Incrementally update pickups and revenue per borough over sliding windows of ``slides`` slide intervals.

    Trips are pre-aggregated per slide interval, so only the aggregates are expanded into the overlapping windows.
    """
    slide_duration = f"{slide_minutes} minutes"
    window_duration = f"{slide_minutes * slides} minutes"
    table = SummaryTable(trips.sparkSession, output, WINDOWS_DDL, "window_start")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_pickup_borough(batch_df, zones)
        per_slide_df = _aggregate_revenue(
            enriched_df,
            F.window("pickup_datetime", slide_duration).alias("slide"),
            "borough",
        )
        window_start = F.window("slide.start", window_duration, slide_duration)[
            "start"
        ].alias("window_start")
        per_window_df = per_slide_df.select(
            window_start, "borough", "trip_count", "total_cents"
        )
        _accumulate_idempotently(
            table, per_window_df, ["window_start", "borough"], batch_id
        )

    return schedule.start_as_owner(trips.select(*PICKUP_COLUMNS), output, write_batch)


def read_borough_demand(spark: SparkSession, output: str) -> DataFrame:
    """Read the windowed aggregates written by ``track_borough_demand``."""
    return (
        read_summary(spark, output, WINDOWS_DDL)
        .withColumn("revenue", to_dollars("total_cents"))
        .drop("total_cents")
    )


def _aggregate_monthly_revenue(trips: DataFrame) -> DataFrame:
    return _aggregate_revenue(
        trips, "service_type", month_start("pickup_datetime").alias("revenue_month")
    )


def close_months(
    trips: DataFrame, output: str, schedule: StreamConfig, grace_months: int = 1
) -> StreamingQuery:
    """Incrementally update on-time monthly totals, and record trips delivered after month close as adjustments.

    Lateness is measured against each trip's own delivery, so batching and other trips' bad timestamps do not affect it.
    """
    is_late = months_late() > grace_months
    table = SummaryTable(
        trips.sparkSession, join(output, "on_time"), ON_TIME_DDL, "revenue_month"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df.filter(is_late), join(output, "adjustments"), batch_id)
        _accumulate_idempotently(
            table,
            _aggregate_monthly_revenue(batch_df.filter(~is_late)),
            MONTH_KEYS,
            batch_id,
        )

    return schedule.start_as_owner(trips, output, write_batch)


def read_closed_months(spark: SparkSession, output: str) -> DataFrame:
    """Join each month's on-time totals with its late adjustments, as written by ``close_months``."""

    def select_metrics(totals_df: DataFrame, prefix: str) -> DataFrame:
        revenue = to_dollars("total_cents").alias(f"{prefix}_revenue")
        return totals_df.select(
            *MONTH_KEYS, F.col("trip_count").alias(f"{prefix}_trips"), revenue
        )

    on_time_df = read_summary(spark, join(output, "on_time"), ON_TIME_DDL)
    late_df = read_parquet_or_empty(
        spark,
        join(output, "adjustments"),
        f"{build_schema_ddl(SHARED_COLUMNS)}, service_type string",
    )
    return (
        select_metrics(on_time_df, "on_time")
        .join(
            select_metrics(_aggregate_monthly_revenue(late_df), "late"),
            list(MONTH_KEYS),
            "full",
        )
        .fillna(0)
    )


def _get_monthly_time_ranges(sessions_df: DataFrame) -> list[Row]:
    """Return the time range covered by each month's sessions. A session may extend well past its start month."""
    by_month = sessions_df.groupBy(year_month("first_pickup").alias("month"))
    return collect_metadata_rows(
        by_month.agg(
            F.min("first_pickup").alias("start"), F.max("last_pickup").alias("end")
        )
    )


def _find_affected_months(
    table: SummaryTable, partial_sessions_df: DataFrame, gap: timedelta
) -> list[int]:
    new_ranges = _get_monthly_time_ranges(partial_sessions_df)
    if not new_ranges:
        return []
    lower_bound = wall_time(min(time_range.start for time_range in new_ranges)) - F.lit(
        gap
    )
    affected_ranges = [
        stored
        for stored in _get_monthly_time_ranges(
            table.read().filter(F.col("last_pickup") >= lower_bound)
        )
        if any(
            stored.start - new.end <= gap and new.start - stored.end <= gap
            for new in new_ranges
        )
    ]
    return sorted({time_range.month for time_range in new_ranges + affected_ranges})


def track_busy_spells(
    trips: DataFrame,
    output: str,
    schedule: StreamConfig,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Incrementally sessionise pickups per zone. A late trip that bridges two sessions merges them."""
    table = SummaryTable(trips.sparkSession, output, SESSIONS_DDL, "first_pickup")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _is_replay(table, batch_id):
            return
        with WorkFolder(batch_df.sparkSession, "spells") as work_dir:
            partial_sessions_df = materialise(
                build_partial_sessions(batch_df, gap), join(work_dir, "pieces")
            )
            months = _find_affected_months(table, partial_sessions_df, gap)
            table.rewrite(
                merge_sessions(
                    table.read(months).unionByName(partial_sessions_df), gap
                ),
                batch_id,
                also_replacing=months,
            )

    return schedule.start_as_owner(trips.select(*PICKUP_COLUMNS), output, write_batch)


def read_busy_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the sessions written by ``track_busy_spells``."""
    return (
        read_summary(spark, output, SESSIONS_DDL)
        .withColumn("revenue", to_dollars("total_cents"))
        .drop("total_cents")
    )
