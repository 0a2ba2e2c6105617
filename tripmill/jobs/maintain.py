"""Copy a lake to another store and compact its files. Both operations preserve all rows, columns and types."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.feeds import (
    DELIVERY_COLUMNS,
    DELIVERY_DDL,
    PERIOD_COLUMNS,
    SERVICES,
    Delivery,
)
from tripmill.frames import (
    collect_metadata_rows,
    create_local_df,
    materialise,
    run_concurrently,
)
from tripmill.functions.money import money_sum
from tripmill.functions.values import integer_divide
from tripmill.operators.joins import join_lookup
from tripmill.sinks.journal import Journal, CommitMetadata
from tripmill.sinks.lake import replace_months
from tripmill.sources.lake import Lake
from tripmill.sources.tables import delivered_in
from tripmill.storage import Storage, WorkFolder, join


def describe_lake(lake: Lake, year: int | None = None) -> DataFrame:
    """Return path, file and row counts, pickup range and total amount per complete partition, optionally for a year."""
    deliveries = [
        delivery for service in SERVICES for delivery in lake.deliveries(service, year)
    ]
    partitions = [
        (*delivery, lake.layout.path(delivery), len(lake.data_files(delivery)))
        for delivery in deliveries
    ]
    stats_df = (
        lake.trips(deliveries)
        .groupBy(*DELIVERY_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            money_sum("total_amount").alias("total_amount"),
        )
    )
    partitions_df = create_local_df(
        lake.spark,
        partitions,
        f"{DELIVERY_DDL}, relative_path string, file_count bigint",
    )
    return partitions_df.join(stats_df, list(DELIVERY_COLUMNS), "left").fillna(
        0, ["row_count"]
    )


def publish_lake(
    spark: SparkSession, source: str, target: str, year: int | None = None
) -> Lake:
    """Copy each complete monthly partition to the same relative path under ``target``, without a shuffle."""
    storage = Storage(spark)
    if storage.qualify(source) == storage.qualify(target):
        raise ValueError("a lake cannot be published onto itself")
    source_lake = Lake(spark, source)
    target_lake = Lake(spark, target)

    def copy_schema_group(group: tuple[list[Delivery], StructType]) -> None:
        deliveries, schema = group
        replace_months(target_lake, deliveries, source_lake.scan(deliveries, schema))

    run_concurrently(
        spark,
        copy_schema_group,
        source_lake.schema_groups(source_lake.deliveries(year=year)),
    )
    return target_lake


def _write_compacted(lake: Lake, rows: DataFrame, note: CommitMetadata) -> None:
    """Overwrite the planned partitions, skipping any that were rewritten between an interruption and this restart.

    Every file in a partition except the last is full, so file sizes match the plan even if one task writes several.
    """
    planned = {
        Delivery(*delivery): finished_at for delivery, finished_at in note["months"]
    }
    pending = [
        d
        for d, finished_at in planned.items()
        if lake.finished_at(d) in (None, finished_at)
    ]
    repartitioned_df = rows.filter(delivered_in(d.period for d in pending)).repartition(
        *PERIOD_COLUMNS, "_file_no"
    )
    replace_months(
        lake,
        pending,
        repartitioned_df.drop("_file_no"),
        max_rows_per_file=note["max_rows_per_file"],
    )


def _compact_group(
    lake: Lake,
    journal: Journal,
    deliveries: Sequence[Delivery],
    schema: StructType,
    max_rows_per_file: int,
) -> None:
    """Compact partitions that share a schema, assigning rows to output files by source file offset plus row index."""
    source_file = F.col("_metadata.file_name").alias("_file")
    offset_window = (
        Window.partitionBy(*PERIOD_COLUMNS)
        .orderBy("_file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with WorkFolder(lake.spark, "compact") as work_dir:
        counts_df = (
            lake.scan(deliveries, schema).groupBy(*PERIOD_COLUMNS, source_file).count()
        )
        offsets_df = counts_df.withColumn(
            "_offset", F.zeroifnull(F.sum("count").over(offset_window))
        )
        files_df = materialise(offsets_df, join(work_dir, "files"))
        partition_sizes = collect_metadata_rows(
            files_df.groupBy(*PERIOD_COLUMNS).agg(F.sum("count"), F.max("count"))
        )

        to_compact = []
        for year, month, row_count, largest_file_rows in partition_sizes:
            delivery = Delivery(deliveries[0].service_type, year, month)
            min_file_count = (row_count + max_rows_per_file - 1) // max_rows_per_file
            if (
                largest_file_rows > max_rows_per_file
                or len(lake.data_files(delivery)) > min_file_count
            ):
                to_compact.append(delivery)
        if not to_compact:
            return

        indexed_df = lake.scan(to_compact, schema).select(
            "*", source_file, F.col("_metadata.row_index").alias("_index")
        )
        planned_df = join_lookup(
            indexed_df, files_df.drop("count"), [*PERIOD_COLUMNS, "_file"]
        ).select(
            *schema.names,
            *PERIOD_COLUMNS,
            integer_divide(F.col("_offset") + F.col("_index"), max_rows_per_file).alias(
                "_file_no"
            ),
        )
        months = [(delivery, lake.finished_at(delivery)) for delivery in to_compact]
        journal.commit(
            planned_df, {"months": months, "max_rows_per_file": max_rows_per_file}
        )


def compact_lake(
    lake: Lake, max_rows_per_file: int = 1_000_000, services: Iterable[str] = SERVICES
) -> None:
    """Rewrite each partition as the fewest files within ``max_rows_per_file``, skipping those already compact."""
    if max_rows_per_file < 1:
        raise ValueError("a file must be allowed at least one row")

    def compact_service(service: str) -> None:
        journal = Journal(
            lake.spark,
            join(lake.root, "_compaction", service),
            partial(_write_compacted, lake),
        )
        for deliveries, schema in lake.schema_groups(lake.deliveries(service)):
            _compact_group(lake, journal, deliveries, schema, max_rows_per_file)

    run_concurrently(lake.spark, compact_service, services)
