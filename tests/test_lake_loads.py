"""Tests for loading published files into the raw zone and the lake. All malformed lines and files are synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    Stop,
    at,
    data_files,
    green,
    csv_header,
    publish,
    record,
    stop,
    yellow,
)
from tests.comparison import assert_rows_equal
from tripmill.feeds import DELIVERY_DDL, FOR_HIRE, GREEN, YELLOW, Delivery
from tripmill.frames import create_local_df
from tripmill.jobs import convert, download, ingest, republish, store
from tripmill.operators.records import CsvText
from tripmill.plans.layout import MONTHLY_OBJECT, PUBLISHED_FILE, RAW_FILE
from tripmill.sinks.lake import replace_months
from tripmill.sources import transfer
from tripmill.sources.lake import Lake


@pytest.fixture
def host(tmp_path) -> Path:
    return tmp_path / "host"


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def read_total_amounts(lake: Lake):
    return lake.read(YELLOW)[["file_month", "total_amount"]]


def list_files_recursive(directory: Path) -> list[Path]:
    return sorted(path for path in directory.rglob("*") if path.is_file())


def test_reported_row_count_matches_rows_written(host, lake, monkeypatch):
    def write_first_row_only(target, deliveries, df, compression):
        replace_months(target, deliveries, df.limit(1), compression)

    monkeypatch.setattr(store, "replace_months", write_first_row_only)
    publish(host, yellow(1), csv_header(), record(), record())
    assert_rows_equal(
        ingest.backfill(str(host), lake, 2021, [1])[["row_count"]], [(1,)]
    )


def test_copy_failure_after_successful_probe_skips_rest_of_year(
    spark, host, tmp_path, monkeypatch
):
    monkeypatch.setattr(transfer, "probe", lambda source, target: None)
    for month in (1, 3):
        publish(host, yellow(month), csv_header())
    statuses = download.copy_to_raw_zone(
        spark, [yellow(1), yellow(2), yellow(3)], str(host), str(tmp_path / "zone")
    )
    assert list(statuses.values()) == ["copied", "missing", "not_run"]
    assert list_files_recursive(tmp_path / "zone") == [
        tmp_path / "zone" / RAW_FILE.path(yellow(1))
    ]


def test_conversion_writes_balanced_files_and_overwrites_only_loaded_months(
    spark, host, lake
):
    publish(host, yellow(1), csv_header(), record(total_amount=1), layout=RAW_FILE)
    publish(host, yellow(2), csv_header(), record(total_amount=2), layout=RAW_FILE)
    convert.raw_to_lake(spark, ["yellow"], [2021], str(host), lake.root)
    publish(host, yellow(1), csv_header(GREEN), record(GREEN), layout=RAW_FILE)
    publish(
        host,
        yellow(2),
        csv_header(),
        *[record(total_amount="x")] * 100,
        layout=RAW_FILE,
    )
    publish(host, yellow(3), csv_header(), layout=RAW_FILE)
    report_df = convert.raw_to_lake(
        spark, ["yellow"], [2021], str(host), lake.root, files_per_month=5
    )

    status_df = report_df.filter("file_month < 5")[
        ["file_month", "status", "row_count"]
    ]
    assert_rows_equal(
        status_df,
        [(1, "failed", 0), (2, "loaded", 100), (3, "empty", 0), (4, "missing", 0)],
    )
    assert_rows_equal(read_total_amounts(lake), [(1, 1.0), *[(2, None)] * 100])
    row_counts = [
        pq.read_metadata(file).num_rows for file in data_files(lake.folder(yellow(2)))
    ]
    assert len(row_counts) == 5 and max(row_counts) - min(row_counts) <= 2


def test_for_hire_conversion_rejects_invalid_files_and_requires_explicit_overwrite(
    spark, host, tmp_path
):
    valid_line = record(FOR_HIRE)
    target = tmp_path / "out"
    publish(
        host,
        Delivery("fhvhv", 2021, 1),
        csv_header(FOR_HIRE).upper(),
        *[valid_line] * 50,
    )
    publish(
        host,
        Delivery("fhvhv", 2021, 2),
        csv_header(FOR_HIRE),
        valid_line,
        "",
        valid_line + "x",
        valid_line + ",",
    )
    publish(
        host,
        Delivery("fhvhv", 2021, 3),
        ",".join(reversed(FOR_HIRE.columns)),
        valid_line,
    )
    report_df = convert.for_hire_to_parquet(spark, str(host), str(target))
    assert_rows_equal(
        report_df[["status", "bad_records", "first_bad_line", "row_count"]],
        [
            ("loaded", 0, None, 50),
            ("bad_records", 2, 4, 0),
            ("bad_header", None, None, 0),
        ],
    )
    (month_dir,) = (target / "fhvhv" / "2021").iterdir()
    assert len(data_files(month_dir)) == 24 and (month_dir / "_SUCCESS").exists()
    with pytest.raises(FileExistsError):
        convert.for_hire_to_parquet(spark, str(host), str(target))
    convert.for_hire_to_parquet(
        spark, str(host), str(target), files_per_month=2, overwrite=True
    )
    assert len(data_files(month_dir)) == 2


def test_zone_lookup_conversion_preserves_strings_and_requires_explicit_overwrite(
    spark, tmp_path
):
    lookup_path = tmp_path / "zones.csv"
    lookup_path.write_text('LocationID,Zone\n007,NA\n8,""\n9," a,\nb\\"\n')
    zones_df = convert.zones_to_parquet(spark, str(lookup_path), str(tmp_path))
    assert_rows_equal(
        zones_df[["LocationID", "Zone"]],
        [("007", "NA"), ("8", None), ("9", " a,\nb\\")],
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        convert.zones_to_parquet(spark, str(lookup_path), str(tmp_path))
    assert (
        convert.zones_to_parquet(
            spark, str(lookup_path), str(tmp_path), overwrite=True
        ).count()
        == 3
    )


def test_reload_overwrites_month_unless_file_is_invalid(spark, host, tmp_path):
    bucket = Lake(spark, str(tmp_path / "store"), MONTHLY_OBJECT)
    deliveries = [yellow(1), yellow(2), yellow(3)]
    for delivery in deliveries:
        publish(host, delivery, csv_header(), record(total_amount=1))
    ingest.load_months(str(host), bucket, deliveries)
    publish(host, yellow(1), csv_header(), record(total_amount=2))
    publish(host, yellow(2), csv_header(), record(total_amount=2), "junk")
    publish(host, yellow(3), csv_header())
    report_df = ingest.load_months(str(host), bucket, [*deliveries, yellow(4)])

    expected = [
        (1, "loaded", 1),
        (2, "failed", None),
        (3, "loaded", 0),
        (4, "missing", None),
    ]
    assert_rows_equal(report_df[["file_month", "status", "row_count"]], expected)
    assert_rows_equal(read_total_amounts(bucket), [(1, 2.0), (2, 1.0)])
    (file,) = data_files(
        tmp_path / "store" / "data" / "yellow" / "yellow_tripdata_2021-01.parquet"
    )
    assert pq.read_schema(file).names == list(YELLOW.columns)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "GZIP"


def test_load_month_loads_only_requested_delivery(host, lake):
    for month in (1, 2):
        publish(host, green(month), csv_header(GREEN), record(GREEN))
    report_df = ingest.load_month(str(host), lake, 2021, 2, "green")
    assert_rows_equal(report_df, [(*green(2), "loaded", 1, None, GREEN.ddl)])
    assert lake.deliveries() == [green(2)]


def test_backfill_stops_writing_after_first_failure(host, lake):
    for month in (1, 3):
        publish(host, green(month), csv_header(GREEN), record(GREEN))
    steps_df = ingest.backfill(str(host), lake, 2021, [3, 3, 2, 1], "green")
    assert_rows_equal(
        steps_df[["step_no", "status"]],
        enumerate(["loaded", "loaded", "missing", "not_run"], 1),
    )
    assert lake.deliveries() == [green(3)]
    assert lake.read(GREEN).count() == 1


def test_unvalidated_backfill_requests_ingest_only_published_months(
    spark, host, lake, monkeypatch
):
    original_take_in = ingest.take_in
    ingested_files = []
    monkeypatch.setattr(
        ingest,
        "take_in",
        lambda *args: ingested_files.extend(args[1]) or original_take_in(*args),
    )
    publish(host, yellow(2), csv_header(), record())
    requests_df = create_local_df(
        spark,
        [(year, None, year, [2, 3]) for year in range(1800, 2200)],
        ingest.REQUEST_DDL,
    )
    steps_df = ingest.run_backfills(str(host), lake, requests_df)
    assert_rows_equal(
        steps_df.groupBy("status").count(),
        [("loaded", 1), ("missing", 400), ("not_run", 399)],
    )
    assert [file.delivery for file in ingested_files] == [yellow(2)]


def test_incremental_load_recovers_from_interruption_then_skips_until_expiry(
    spark, host, lake, tmp_path, monkeypatch
):
    source = publish(host, yellow(1), csv_header(), record())
    files_df = create_local_df(
        spark,
        [(7, *yellow(1), str(source))],
        f"file_id bigint, {DELIVERY_DDL}, source_url string",
    )

    def run_load_after(**elapsed: int) -> str:
        now = at("2021-03-14 02:30") + timedelta(**elapsed)
        return (
            ingest.load_due_files(files_df, lake, str(tmp_path / "ledger"), now)
            .first()
            .status
        )

    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(lake.storage, "touch", stop)
        run_load_after(hours=0)
    assert run_load_after(hours=0) == "loaded"
    publish(host, yellow(1), "spoiled")
    assert run_load_after(hours=23, minutes=59) == "skipped"
    assert run_load_after(hours=24) == "failed"
    assert_rows_equal(read_total_amounts(lake), [(1, 10.0)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "ledger"))[["load_id", "outcome"]],
        [(1, "ok"), (2, "failed")],
    )


def test_stale_or_invalid_version_does_not_overwrite_stored_version(spark, lake):
    def apply_version(file_id: int, published_at: str, line: str) -> list[Path]:
        schema = f"file_id bigint, {DELIVERY_DDL}, published_at timestamp_ntz, header_line string"
        files_df = create_local_df(
            spark, [(file_id, *yellow(2), at(published_at), csv_header())], schema
        )
        lines_df = create_local_df(
            spark,
            [(file_id, 1, line)],
            "file_id bigint, line_id bigint, line_text string",
        )
        republish.apply_versions(CsvText(files_df, lines_df), lake)
        return data_files(lake.folder(yellow(2)))

    apply_version(9, "2021-03-01", record(total_amount=1))
    apply_version(5, "2021-03-02", record(total_amount=2))
    # Rewriting the partition, as compaction does, must preserve its version metadata.
    replace_months(lake, [yellow(2)], lake.read(YELLOW))
    stored_files = data_files(lake.folder(yellow(2)))
    assert apply_version(5, "2021-03-02", record(total_amount=2)) == stored_files
    assert apply_version(9, "2021-03-01", record(total_amount=1)) == stored_files
    assert apply_version(6, "2021-03-03", record(total_amount="three")) == stored_files
    assert_rows_equal(read_total_amounts(lake), [(2, 2.0)])
