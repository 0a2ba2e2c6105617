"""Reconcile a warehouse table against the lake row by row and reload mismatched deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmill.feeds import PERIOD_COLUMNS, PERIOD_DDL, Period, get_feed
from tripmill.frames import collect_metadata_rows, create_local_df
from tripmill.operators.cleaning import fill_missing_passengers
from tripmill.sinks.journal import Journal
from tripmill.sources.tables import TripSource, delivered_in

REPORT_DDL = f"""
    {PERIOD_DDL}, lake_rows bigint, rows_before bigint, missing_rows bigint, surplus_rows bigint,
    action string, rows_after bigint
"""


def _count_row_differences(expected: DataFrame, actual: DataFrame) -> list[Row]:
    """Return the expected, actual, missing and surplus row counts for each delivery.

    One aggregation covers both sides, so nulls compare equal and duplicates are counted and combined before the shuffle.
    """
    union_df = expected.withColumn("is_stored", F.lit(False)).unionByName(
        actual.withColumn("is_stored", F.lit(True))
    )
    counts_df = union_df.groupBy(*expected.columns).agg(
        F.expr("count_if(NOT is_stored) AS wanted"),
        F.expr("count_if(is_stored) AS held"),
    )
    exprs = (
        "wanted",
        "held",
        "greatest(wanted - held, 0)",
        "greatest(held - wanted, 0)",
    )
    return collect_metadata_rows(
        counts_df.groupBy(*PERIOD_COLUMNS).agg(
            *(F.expr(f"sum({expr})") for expr in exprs)
        )
    )


def _get_table_rewrite_journal(spark: SparkSession, table: str) -> Journal:
    """Return a journal for rewriting a table from itself, kept outside the table directory, which a rewrite clears."""
    details = {
        row.col_name: row.data_type
        for row in spark.sql("DESCRIBE EXTENDED IDENTIFIER(?)", [table]).collect()
    }

    def overwrite_table(df: DataFrame, _: dict) -> None:
        spark.catalog.refreshTable(table)
        df.write.insertInto(table, overwrite=True)

    return Journal(spark, f"{details['Location'].rstrip('/')}_repairs", overwrite_table)


def repair_from_lake(source: TripSource, service: str, table: str) -> DataFrame:
    """Repair a catalog table to contain each lake delivery exactly once, with missing passenger counts set to 0.

    Returns the row differences and the action (``kept`` or ``repaired``) for each lake delivery. Rows from other
    deliveries are preserved. If the table is partitioned by ``file_year`` and ``file_month``, only mismatched
    partitions are overwritten; otherwise the whole table is rewritten. Rerun the job to recover from an interruption.
    """
    spark, feed = source.spark, get_feed(service)
    partition_columns = {
        column.name.lower()
        for column in spark.catalog.listColumns(table)
        if column.isPartition
    }
    journal = (
        None
        if partition_columns == set(PERIOD_COLUMNS)
        else _get_table_rewrite_journal(spark, table)
    )
    spark.catalog.refreshTable(table)
    columns = spark.table(table).columns
    periods = source.periods(feed)

    def read_expected(selected_periods: Sequence[Period]) -> DataFrame:
        return fill_missing_passengers(source.read(feed, selected_periods))

    def read_actual(selected_periods: Sequence[Period]) -> DataFrame:
        return spark.table(table).filter(delivered_in(selected_periods))

    diff_counts = dict.fromkeys(periods, (0, 0, 0, 0))
    diff_counts |= {
        row[:2]: row[2:]
        for row in _count_row_differences(read_expected(periods), read_actual(periods))
    }
    mismatched = [
        period
        for period, (_, _, missing, surplus) in diff_counts.items()
        if missing or surplus
    ]
    if journal is None:
        for year, month in mismatched:
            partition_df = (
                read_expected([(year, month)]).select(*columns).drop(*PERIOD_COLUMNS)
            )
            target = f"IDENTIFIER(:name) PARTITION (file_year = {year:d}, file_month = {month:d})"
            spark.sql(
                f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}",
                {"name": table},
                rows=partition_df,
            )
    elif mismatched:
        unchanged_df = spark.table(table).filter(
            ~delivered_in(mismatched).eqNullSafe(True)
        )
        journal.commit(
            unchanged_df.unionByName(read_expected(mismatched)),
            {"deliveries": mismatched},
        )

    rows_after = {
        period: 0 if period in mismatched else count
        for period, (_, count, _, _) in diff_counts.items()
    }
    rows_after |= {
        row[:2]: row[2]
        for row in collect_metadata_rows(
            read_actual(mismatched).groupBy(*PERIOD_COLUMNS).count()
        )
    }
    report_rows = [
        (*p, *diff_counts[p], "repaired" if p in mismatched else "kept", rows_after[p])
        for p in periods
    ]
    return create_local_df(spark, report_rows, REPORT_DDL)
