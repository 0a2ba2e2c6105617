"""Load deliveries from the lake into warehouse tables with an append or an insert-only merge."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tripmill.feeds import (
    DELIVERY_COLUMNS,
    DELIVERY_DDL,
    PERIOD_COLUMNS,
    SHARED_COLUMNS,
    Delivery,
    Period,
    build_schema_ddl,
    get_feed,
)
from tripmill.frames import collect_metadata_rows, create_local_df, materialise
from tripmill.functions.values import is_missing
from tripmill.functions.wallclock import month_index
from tripmill.operators.cleaning import fill_missing_passengers
from tripmill.operators.twins import find_duplicate_candidates, with_pickup_month
from tripmill.sinks.warehouse import CATALOG, Warehouse
from tripmill.sources.tables import TripSource, read_metered_trips
from tripmill.storage import WorkFolder, join

logger = logging.getLogger(__name__)

# Deduplication key for trips. Pickup time comes first because it is highly selective.
TRIP_KEY_COLUMNS = tuple(
    dict.fromkeys(["pickup_datetime", "service_type", *SHARED_COLUMNS])
)


def append_deliveries(
    source: TripSource,
    service: str,
    periods: Iterable[Period],
    table: str,
    warehouse: Warehouse = CATALOG,
    with_delivery: bool = True,
) -> DataFrame:
    """Append deliveries to an existing table, with missing passenger counts set to 0. A rerun duplicates the rows.

    Returns one audit row that counts missing values before and after filling, collected during the write.
    ``with_delivery`` indicates whether the table has the ``file_year`` and ``file_month`` columns.
    """
    trips_df = source.read(get_feed(service), periods)
    if not with_delivery:
        trips_df = trips_df.drop(*PERIOD_COLUMNS)
    missing_count = F.count_if(
        is_missing("passenger_count", trips_df.schema["passenger_count"].dataType)
    ).alias("missing")
    before_fill = Observation()
    after_fill = Observation()
    filled_df = fill_missing_passengers(trips_df.observe(before_fill, missing_count))
    warehouse.append(
        filled_df.observe(after_fill, missing_count, F.count("*").alias("rows")), table
    )
    audit = (
        after_fill.get["rows"],
        before_fill.get["missing"],
        after_fill.get["missing"],
    )
    logger.info(
        "%s: appended %d trips; missing passenger counts went from %d to %d",
        table,
        *audit,
    )
    return create_local_df(
        source.spark,
        [audit],
        "rows_appended bigint, missing_before bigint, missing_after bigint",
    )


def _flag_new_trips(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one row per incoming trip and delivery, with its ``copies`` count; ``is_new`` flags the first occurrence.

    Duplicates are counted before the shuffle, so the window processes each trip at most once per delivery.
    """
    counts_df = incoming.groupBy(*TRIP_KEY_COLUMNS, *PERIOD_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    occurrences_df = counts_df.unionByName(
        existing.select(*TRIP_KEY_COLUMNS), allowMissingColumns=True
    )
    existing_first_window = Window.partitionBy(*TRIP_KEY_COLUMNS).orderBy(
        month_index(*PERIOD_COLUMNS).asc_nulls_first()
    )
    return occurrences_df.withColumn(
        "is_new", F.row_number().over(existing_first_window) == 1
    ).filter("copies > 0")


def merge_deliveries(
    source: TripSource, deliveries: Sequence[Delivery], table: str
) -> DataFrame:
    """Insert yellow and green trips missing from a catalog table, deduplicated to their earliest delivery.

    Deliveries are processed in one batch, with the same result as merging them sequentially, oldest first.
    Existing rows are never modified, so rerunning the job completes an interrupted merge.
    """
    spark = source.spark
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({build_schema_ddl(SHARED_COLUMNS)}, {DELIVERY_DDL}, pickup_month int)
        USING parquet PARTITIONED BY (pickup_month)
        """,
        args=[table],
    )
    # An interrupted run may have written a month's files without registering the partition.
    spark.catalog.recoverPartitions(table)
    incoming_df = read_metered_trips(source, deliveries)
    with WorkFolder(spark, "merge") as work_dir:
        existing_df = find_duplicate_candidates(
            spark.table(table), incoming_df, work_dir
        )
        flagged_df = materialise(
            _flag_new_trips(incoming_df, existing_df), join(work_dir, "classified")
        )
        new_trips_df = with_pickup_month(
            flagged_df.filter("is_new").drop("is_new", "copies")
        )
        CATALOG.append(new_trips_df.hint("rebalance", "pickup_month"), table)
        report_df = flagged_df.groupBy(*DELIVERY_COLUMNS).agg(
            F.expr("sum(copies) AS rows_offered"),
            F.expr("sum(IF(is_new, 0, copies)) AS already_stored"),
            F.expr("sum(IF(is_new, 1, 0)) AS rows_inserted"),
            F.expr("sum(IF(is_new, copies - 1, 0)) AS repeats_dropped"),
        )
        return create_local_df(
            spark, collect_metadata_rows(report_df), report_df.schema
        )
