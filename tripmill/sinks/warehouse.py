"""Create and append to warehouse tables through the session catalog or a Spark connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tripmill.storage import Storage, scratch_path, unique_name


@dataclass(frozen=True)
class Warehouse:
    """Writer for warehouse tables.

    ``connector`` is a data source name such as ``bigquery``. ``options`` holds settings such as its staging bucket.
    """

    connector: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, df: DataFrame, table: str) -> None:
        """Save ``df`` as a new table. Fail without making changes if the table already exists."""
        if self.connector:
            df.write.save(
                format=self.connector, mode="errorifexists", table=table, **self.options
            )
        else:
            df.write.saveAsTable(
                table, format="parquet", mode="errorifexists", **self.options
            )

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to an existing table, matching columns by name. Rows are not deduplicated."""
        if self.connector:
            df.write.save(
                format=self.connector, mode="append", table=table, **self.options
            )
            return
        target_columns = df.sparkSession.table(table).columns
        if extra_columns := {name.lower() for name in df.columns}.difference(
            name.lower() for name in target_columns
        ):
            raise ValueError(
                f"{table} has no place for {', '.join(sorted(extra_columns))}"
            )
        df.select(*target_columns).write.insertInto(table)


CATALOG = Warehouse()


def scratch_database(spark: SparkSession) -> str:
    """Create a catalog database in shared storage, for use when the caller does not specify a table name."""
    name = unique_name("tripmill")
    location = Storage(spark).qualify(scratch_path(spark, "warehouse"))
    spark.sql(f"CREATE DATABASE {name} LOCATION ?", args=[location])
    return name
