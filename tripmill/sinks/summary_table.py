"""A Parquet table of aggregates, updated incrementally by merging in changes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.frames import (
    collect_metadata_rows,
    create_local_df,
    materialise_and_list_months,
)
from tripmill.functions.wallclock import year_month
from tripmill.sinks.journal import Journal, CommitMetadata
from tripmill.sinks.parquet import overwrite_partitions
from tripmill.sources.tables import read_parquet_or_empty
from tripmill.storage import WorkFolder, join

PARTITION = "year_month"


def read_summary(
    spark: SparkSession, path: str, ddl: str, months: Sequence[int] | None = None
) -> DataFrame:
    """Read the summary table, optionally filtered to the given months."""
    df = read_parquet_or_empty(spark, path, f"{ddl}, {PARTITION} int")
    return (
        df if months is None else df.filter(F.col(PARTITION).isin(list(months)))
    ).drop(PARTITION)


class SummaryTable:
    """An aggregate table partitioned by the month of ``time_column``, so a merge rewrites only affected months.

    Each merge is committed together with the caller's ``progress``, such as a batch id. Checking ``progress``
    before merging gives exactly-once semantics, regardless of where an earlier run failed.
    Partitions are replaced one at a time, so a concurrent reader may see a partially applied merge.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str, time_column: str):
        self._spark = spark
        self._path = path
        self._ddl = ddl
        self._time_column = time_column
        self._schema = StructType.fromDDL(ddl)
        self._journal = Journal(spark, join(path, "_journal"), self._publish)

    @property
    def progress(self) -> Any:
        return self._journal.last_note.get("progress")

    def read(self, months: Sequence[int] | None = None) -> DataFrame:
        return read_summary(self._spark, self._path, self._ddl, months)

    def accumulate(
        self, changes: DataFrame, keys: Sequence[str], progress: Any
    ) -> None:
        """Upsert ``changes`` by ``keys``, summing the non-key columns of matching rows."""
        sums = [
            F.sum(name).alias(name) for name in self._schema.names if name not in keys
        ]
        with WorkFolder(self._spark, "merge") as work_dir:
            staged_df, months = materialise_and_list_months(
                changes, join(work_dir, "changes"), year_month(self._time_column)
            )
            self.rewrite(
                self.read(months).unionByName(staged_df).groupBy(*keys).agg(*sums),
                progress,
            )

    def rewrite(
        self, df: DataFrame, progress: Any, also_replacing: Sequence[int] = ()
    ) -> None:
        """Overwrite the monthly partitions present in ``df`` and truncate any others listed in ``also_replacing``."""
        self._journal.commit(
            df.to(self._schema),
            {"progress": progress, "also_replacing": list(also_replacing)},
        )

    def _publish(self, df: DataFrame, metadata: CommitMetadata) -> None:
        partitioned_df = df.withColumn(PARTITION, year_month(self._time_column))
        overwrite_partitions(
            partitioned_df.hint("rebalance", PARTITION), self._path, [PARTITION]
        )
        if requested_months := set(metadata["also_replacing"]):
            written_months = {
                month
                for (month,) in collect_metadata_rows(
                    partitioned_df.select(PARTITION).distinct()
                )
            }
            for month in requested_months - written_months:
                empty_df = create_local_df(self._spark, [], self._schema)
                empty_df.write.parquet(
                    join(self._path, f"{PARTITION}={month}"), "overwrite"
                )
