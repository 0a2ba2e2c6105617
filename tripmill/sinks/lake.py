"""Overwrite any number of a lake's monthly partitions in a single Spark job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.feeds import PERIOD_COLUMNS, Delivery
from tripmill.frames import create_local_df, run_concurrently
from tripmill.functions.values import integer_divide
from tripmill.functions.wallclock import month_index
from tripmill.sources.lake import Lake
from tripmill.storage import SUCCESS_MARKER, WorkFolder, join, unique_name


def repartition_evenly(
    df: DataFrame, files_per_month: int, sequence_column: str
) -> DataFrame:
    """Repartition so that each month is written as ``files_per_month`` files of similar size.

    Rows are assigned round-robin by the integer ``sequence_column``, with a hashed starting offset for each round.
    Hash partitioning could send two of a month's files to the same task, which would write them as one file.
    """
    if files_per_month < 1:
        raise ValueError("a month needs at least one file")
    spark = df.sparkSession
    num_partitions = max(files_per_month, spark.sparkContext.defaultParallelism)
    offset = F.hash(integer_divide(sequence_column, files_per_month)).cast("bigint")
    file_index = F.pmod(
        F.pmod(sequence_column, files_per_month) + offset, files_per_month
    )
    return df.repartitionById(
        num_partitions,
        F.pmod(
            month_index(*PERIOD_COLUMNS) * files_per_month + file_index, num_partitions
        ).cast("int"),
    )


def replace_months(
    lake: Lake,
    deliveries: Sequence[Delivery],
    df: DataFrame,
    compression: str = "snappy",
    max_rows_per_file: int = 0,
) -> None:
    """Overwrite the partitions of one service's deliveries with ``df`` and write a success marker to each.

    Rows are partitioned by ``file_year`` and ``file_month``, which are not stored, and must belong to ``deliveries``.
    Each task writes one file per month it holds. Other months are untouched, and a month keeps its old files
    until all new ones are written. A delivery with no rows is truncated.
    """
    if not deliveries:
        return
    old_files = {delivery: lake.data_files(delivery) for delivery in deliveries}
    data_schema = df.drop(*PERIOD_COLUMNS).schema
    _overwrite_partitions(
        lake,
        list(old_files),
        df.select(*data_schema.names, *PERIOD_COLUMNS),
        compression,
        max_rows_per_file,
    )

    def finalise_partition(delivery: Delivery) -> None:
        folder = lake.folder(delivery)
        has_no_new_rows = lake.data_files(delivery) == old_files[delivery]
        if has_no_new_rows:
            create_local_df(lake.spark, [], data_schema).write.parquet(
                folder, "overwrite", compression=compression
            )
        lake.storage.touch(join(folder, SUCCESS_MARKER))

    run_concurrently(lake.spark, finalise_partition, old_files)


def _overwrite_partitions(
    lake: Lake,
    deliveries: Sequence[Delivery],
    df: DataFrame,
    compression: str,
    max_rows_per_file: int,
) -> None:
    """Overwrite the delivery directories as partitions of a short-lived external table.

    ``partitionBy`` can only write ``key=value`` directories, whereas table partitions support custom locations.
    """
    spark = lake.spark
    table = unique_name("tripmill_months")
    # Use named parameters because Spark 4.1 binds long lists of positional parameters out of order.
    locations = {
        f"folder_{delivery.file_year}_{delivery.file_month}": lake.storage.qualify(
            lake.folder(delivery)
        )
        for delivery in deliveries
    }
    partition_specs = " ".join(
        f"PARTITION (file_year = {year:d}, file_month = {month:d}) LOCATION :folder_{year}_{month}"
        for _, year, month in deliveries
    )
    with WorkFolder(spark, "_writing", parent=lake.root) as work_dir:
        spark.sql(
            f"""
            CREATE TABLE {table} ({df.schema.toDDL()}) USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic', compression :codec, maxRecordsPerFile :max_rows)
            PARTITIONED BY (file_year, file_month) LOCATION :home
            """,
            args={
                "codec": compression,
                "max_rows": str(max_rows_per_file),
                "home": lake.storage.qualify(work_dir),
            },
        )
        try:
            spark.sql(f"ALTER TABLE {table} ADD {partition_specs}", args=locations)
            df.write.insertInto(table, overwrite=True)
            if len(spark.sql(f"SHOW PARTITIONS {table}").collect()) > len(locations):
                raise ValueError(
                    "some rows belong to none of the deliveries being replaced, and were not stored"
                )
        finally:
            spark.sql(f"DROP TABLE {table}")
