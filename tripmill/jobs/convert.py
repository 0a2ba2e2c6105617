"""Convert the raw zone, the for-hire files and the zone lookup from CSV to Parquet."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmill.feeds import (
    DELIVERY_COLUMNS,
    DELIVERY_DDL,
    FOR_HIRE,
    PERIOD_COLUMNS,
    PERIOD_DDL,
    Delivery,
)
from tripmill.frames import collect_metadata_rows, create_local_df
from tripmill.functions.money import money_sum
from tripmill.jobs.store import store_files
from tripmill.operators.joins import join_lookup
from tripmill.operators.records import CsvText
from tripmill.plans.layout import (
    PUBLISHED_FILE,
    RAW_FOLDER,
    SERVICE_FOLDER,
    ZONES_FOLDER,
    enumerate_deliveries,
)
from tripmill.sinks.parquet import save_mode
from tripmill.sources import transfer
from tripmill.sources.csv_files import (
    CsvFile,
    UnpackedText,
    published_files,
    read_csv,
    unpack,
)
from tripmill.sources.fetch import FetchError, transfer_files
from tripmill.sources.lake import Lake
from tripmill.storage import Storage, WorkFolder, join

logger = logging.getLogger(__name__)

# In order of precedence: a month with multiple files takes the first status that applies to any of them.
MONTH_STATUSES = ("failed", "loaded", "empty", "missing")


def list_raw_files(
    spark: SparkSession, raw_root: str, deliveries: Iterable[Delivery]
) -> list[CsvFile]:
    """List the deliveries' CSV files in the raw zone, assigning sequential file IDs from 0."""
    storage = Storage(spark)
    delivery_paths = [
        (delivery, path)
        for delivery in deliveries
        for path in storage.glob(
            join(raw_root, RAW_FOLDER.path(delivery), "[^._]*.{csv,csv.gz}")
        )
    ]
    return [CsvFile(file_id, *entry) for file_id, entry in enumerate(delivery_paths)]


def get_month_statuses(
    deliveries: Iterable[Delivery], csv_text: UnpackedText
) -> dict[Delivery, str]:
    """Classify each month as ``loaded`` (loadable), ``missing``, ``empty`` or ``failed`` from its unpacked files."""
    statuses = dict.fromkeys(deliveries, "missing")
    file_metadata_df = csv_text.described_files.select(
        "file_id", "readable", *DELIVERY_COLUMNS
    )
    for file_id, readable, *delivery_fields in collect_metadata_rows(file_metadata_df):
        delivery = Delivery(*delivery_fields)
        file_status = (
            ("loaded" if csv_text.record_counts[file_id] else "empty")
            if readable
            else "failed"
        )
        statuses[delivery] = min(
            statuses[delivery], file_status, key=MONTH_STATUSES.index
        )
    for delivery, status in statuses.items():
        if status != "loaded":
            logger.warning("%s has nothing to load: %s", delivery, status)
    return statuses


def convert_months(
    raw_root: str,
    lake: Lake,
    deliveries: Sequence[Delivery],
    files_per_month: int | None,
) -> dict[Delivery, str]:
    """Convert months in the raw zone to typed Parquet and return the status of each.

    All records in a readable file are loaded; malformed or missing fields become null. Months that are
    ``missing``, ``empty`` or ``failed`` are skipped, leaving their existing lake data unchanged.
    """
    files = list_raw_files(lake.spark, raw_root, dict.fromkeys(deliveries))
    with WorkFolder(lake.spark, "convert") as work_dir:
        csv_text = unpack(lake.spark, files, work_dir)
        statuses = get_month_statuses(deliveries, csv_text)
        files_to_load = {
            file.file_id: file.delivery
            for file in files
            if statuses[file.delivery] == "loaded"
        }
        store_files(
            csv_text,
            files_to_load,
            lake,
            checked=False,
            files_per_month=files_per_month,
        )
    return statuses


def get_loaded_months(statuses: Mapping[Delivery, str]) -> list[Delivery]:
    return [delivery for delivery, status in statuses.items() if status == "loaded"]


def build_conversion_report(lake: Lake, statuses: Mapping[Delivery, str]) -> DataFrame:
    """Report each month's status, with metrics computed from the lake for the loaded months."""
    metrics_df = (
        lake.trips(get_loaded_months(statuses))
        .groupBy(*DELIVERY_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count(pickup_datetime, dropoff_datetime) AS timed_rows"),
            F.count_distinct("pulocationid").alias("pickup_zones"),
            money_sum("total_amount").alias("total_amount"),
        )
    )
    rows = [(*delivery, status) for delivery, status in statuses.items()]
    status_df = create_local_df(lake.spark, rows, f"{DELIVERY_DDL}, status string")
    return status_df.join(metrics_df, list(DELIVERY_COLUMNS), "left").fillna(
        0, ["row_count", "timed_rows", "pickup_zones"]
    )


def raw_to_lake(
    spark: SparkSession,
    services: Iterable[str],
    years: Iterable[int],
    raw_root: str,
    lake_root: str,
    files_per_month: int | None = 8,
) -> DataFrame:
    """Convert every month of the given services and years, and return a per-month report on the written data."""
    lake = Lake(spark, lake_root)
    return build_conversion_report(
        lake,
        convert_months(
            raw_root, lake, enumerate_deliveries(services, years), files_per_month
        ),
    )


def _run_strict_checks(csv_text: CsvText) -> list[Row]:
    """Return validation results for files whose header exactly matches the declared column names and order."""
    valid_header_df = csv_text.described_files.filter("header_names = declared").select(
        *csv_text.files.columns
    )
    return collect_metadata_rows(
        CsvText(valid_header_df, csv_text.lines).checked_files()
    )


def _get_line_numbers(csv_text: CsvText, line_ids: dict[int, int]) -> dict[int, int]:
    """Convert one line ID per file to a 1-based line number, counting the header as line 1."""
    if not line_ids:
        return {}
    target_lines_df = create_local_df(
        csv_text.lines.sparkSession, line_ids.items(), "file_id bigint, wanted bigint"
    )
    leading_lines_df = join_lookup(
        csv_text.only(line_ids).lines, target_lines_df, ["file_id"], "inner"
    ).filter("line_id <= wanted")
    return {
        file_id: count + 1
        for file_id, count in collect_metadata_rows(
            leading_lines_df.groupBy("file_id").count()
        )
    }


def for_hire_to_parquet(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_month: int | None = 24,
    overwrite: bool = False,
) -> DataFrame:
    """Convert all for-hire files under ``source`` to ``target/fhvhv/YYYY/MM`` and return a per-file report.

    The entire file is rejected if its header does not match the declared schema (``bad_header``) or any record
    is invalid (``bad_records``, with the line number in ``first_bad_line``).
    """
    lake = Lake(spark, target, SERVICE_FOLDER)
    storage = Storage(spark)
    source_paths = storage.glob(join(source, PUBLISHED_FILE.pattern(FOR_HIRE.service)))
    files = published_files(source, map(PUBLISHED_FILE.delivery_at, source_paths))
    existing_dirs = [
        lake.folder(file.delivery)
        for file in files
        if storage.exists(lake.folder(file.delivery))
    ]
    if existing_dirs and not overwrite:
        raise FileExistsError(f"{existing_dirs[0]} exists; ask to overwrite it")

    with WorkFolder(spark, "convert") as work_dir:
        csv_text = unpack(spark, files, work_dir)
        checks = _run_strict_checks(csv_text)
        bad_record_counts = {check.file_id: check.bad_records for check in checks}
        first_bad_lines = _get_line_numbers(
            csv_text,
            {
                check.file_id: check.first_bad_line_id
                for check in checks
                if check.bad_records
            },
        )
        files_to_load = {
            file.file_id: file.delivery
            for file in files
            if bad_record_counts.get(file.file_id) == 0
        }
        store_files(
            csv_text, files_to_load, lake, checked=True, files_per_month=files_per_month
        )

    def build_status_row(file: CsvFile) -> tuple:
        bad_record_count = bad_record_counts.get(file.file_id)
        status = {None: "bad_header", 0: "loaded"}.get(bad_record_count, "bad_records")
        return (
            *file.delivery.period,
            status,
            bad_record_count,
            first_bad_lines.get(file.file_id),
        )

    status_ddl = (
        f"{PERIOD_DDL}, status string, bad_records bigint, first_bad_line bigint"
    )
    status_df = create_local_df(spark, map(build_status_row, files), status_ddl)
    metrics_df = (
        lake.read(FOR_HIRE, FOR_HIRE.periods_among(files_to_load.values()))
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("sr_flag") == 1).alias("shared_rides"),
            F.count_distinct("dispatching_base_num").alias("base_count"),
        )
    )
    return status_df.join(metrics_df, list(PERIOD_COLUMNS), "left").fillna(
        0, ["row_count", "shared_rides", "base_count"]
    )


def zones_to_parquet(
    spark: SparkSession, source_uri: str, target: str, overwrite: bool = False
) -> DataFrame:
    """Write the zone lookup from a URL or storage path to ``target/zones`` as string columns, and read it back."""
    output_dir = join(target, ZONES_FOLDER)
    with WorkFolder(spark, "zones") as work_dir:
        csv_path = source_uri
        if transfer.is_http_url(source_uri):
            csv_path = join(work_dir, "zones.csv")
            (download,) = transfer_files(spark, transfer.copy, [(source_uri, csv_path)])
            if not download.ok:
                raise FetchError(f"{source_uri}: {download.error}")
        read_csv(spark, csv_path, line_breaks=True).write.parquet(
            output_dir, save_mode(overwrite)
        )
    return spark.read.parquet(output_dir)
