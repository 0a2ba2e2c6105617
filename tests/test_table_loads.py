"""Tests for loads into database, warehouse, report, quarantine and staging tables. All malformed lines are synthetic."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    Stop,
    make_arrow_table,
    at,
    csv_text,
    data_files,
    make_feed_df,
    green,
    csv_header,
    make_trips_df,
    record,
    stop,
    make_trip,
    write_month,
    yellow,
)
from tests.comparison import assert_rows_equal
from tripmill.feeds import GREEN, YELLOW
from tripmill.frames import create_local_df
from tripmill.jobs import quarantine, resume, revenue, warehouse
from tripmill.quality.loads import reconcile_chunks
from tripmill.sinks.warehouse import Warehouse, scratch_database
from tripmill.sources.lake import Lake
from tripmill.sources.patterns import read_shared_columns
from tripmill.storage import Storage


@pytest.fixture
def table(spark) -> str:
    return f"{scratch_database(spark)}.trips"


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """January has a duplicated trip and one with null time and count; February repeats the latter and adds a new trip."""
    root = tmp_path / "lake"
    trip_with_nulls = make_trip(None, passenger_count=None)
    write_month(
        root,
        yellow(1),
        make_arrow_table(YELLOW, [make_trip(), make_trip(), trip_with_nulls]),
    )
    write_month(
        root,
        yellow(2),
        make_arrow_table(YELLOW, [trip_with_nulls, make_trip(passenger_count=4)]),
    )
    write_month(root, green(1), make_arrow_table(GREEN, [make_trip()]))
    return Lake(spark, str(root))


def test_append_fills_and_audits_null_counts_without_deduplicating(spark, lake, table):
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        warehouse.append_deliveries(lake, "yellow", [(2021, 2)], table)
    existing_df = make_feed_df(spark, YELLOW, [make_trip(passenger_count=9)])
    Warehouse().create(existing_df.select(*reversed(existing_df.columns)), table)
    for _ in range(2):
        assert_rows_equal(
            warehouse.append_deliveries(lake, "yellow", [(2021, 2)], table), [(2, 1, 0)]
        )
    assert_rows_equal(spark.table(table)[["passenger_count"]], zip([9, 0, 4, 0, 4]))


def test_append_does_not_silently_drop_columns(spark, lake, table):
    spark.catalog.createTable(table, source="parquet", schema=YELLOW.schema)
    with pytest.raises(ValueError, match="no place for file_month, file_year"):
        warehouse.append_deliveries(lake, "yellow", [(2021, 2)], table)
    warehouse.append_deliveries(lake, "yellow", [(2021, 2)], table, with_delivery=False)
    assert spark.table(table).count() == 2


def test_connector_receives_options_and_save_modes(spark, tmp_path):
    json_warehouse = Warehouse("json", {"path": str(tmp_path / "out")})
    json_warehouse.create(spark.range(2), "any")
    json_warehouse.append(spark.range(1), "any")
    with pytest.raises(AnalysisException):
        json_warehouse.create(spark.range(2), "any")
    assert spark.read.json(str(tmp_path / "out")).count() == 3


def test_merge_deduplicates_trips_and_keeps_first_delivery(spark, lake, table):
    assert_rows_equal(
        warehouse.merge_deliveries(lake, [yellow(1)], table), [(*yellow(1), 3, 0, 2, 1)]
    )
    assert_rows_equal(
        warehouse.merge_deliveries(lake, lake.deliveries(), table),
        [(*yellow(1), 3, 3, 0, 0), (*yellow(2), 2, 1, 1, 0), (*green(1), 1, 0, 1, 0)],
    )
    stored_df = spark.table(table)[["service_type", "passenger_count", "file_month"]]
    assert_rows_equal(
        stored_df,
        [("yellow", 1, 1), ("yellow", None, 1), ("yellow", 4, 2), ("green", 1, 1)],
    )


def test_report_overwrites_single_file_but_not_existing_table(
    spark, lake, table, tmp_path
):
    inputs = (f"{lake.root}/pq/green/*/*", f"{lake.root}/pq/yellow/2021/*")
    output = tmp_path / "report"
    for _ in range(2):
        assert revenue.report_to_parquet(spark, *inputs, str(output)) == {
            "yellow": 5,
            "green": 1,
        }
    assert len(data_files(output)) == 1
    revenue.report_to_warehouse(spark, *inputs, table)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        revenue.report_to_warehouse(spark, inputs[0], lake.folder(yellow(1)), table)
    assert_rows_equal(spark.table(table), spark.read.parquet(str(output)).collect())


def run_revenue_report(
    lake: Lake, pattern: str, year: int | None = None
) -> dict[str, int]:
    inputs = (f"{lake.root}/pq/{service}{pattern}" for service in ("green", "yellow"))
    return revenue.report_to_parquet(lake.spark, *inputs, f"{lake.root}/report", year)


def test_report_handles_schema_drift_and_infers_year_from_path(spark, lake):
    base_table = make_arrow_table(YELLOW, [make_trip("2020-12-01")])
    drifted_table = base_table.set_column(
        base_table.column_names.index("passenger_count"),
        "Passenger_Count",
        pa.array([3.0]),
    )
    write_month(Path(lake.root), yellow(12, 2020), drifted_table)
    assert run_revenue_report(lake, "/*/*") == {"yellow": 6, "green": 1}
    assert run_revenue_report(lake, "/*/*/*.parquet", 2021) == {"yellow": 5, "green": 1}
    assert run_revenue_report(lake, "", 2020) == {"yellow": 1, "green": 0}
    assert_rows_equal(
        spark.read.parquet(f"{lake.root}/report")[["avg_montly_passenger_count"]],
        [(3.0,)],
    )


@pytest.mark.parametrize("month", [yellow(12, 2020), yellow(3)], ids=["first", "last"])
def test_report_rejects_any_month_with_missing_column(lake, month):
    write_month(
        Path(lake.root),
        month,
        make_arrow_table(YELLOW, [make_trip()]).drop_columns("total_amount"),
    )
    with pytest.raises(ValueError, match="yellow feed lacks total_amount"):
        run_revenue_report(lake, "/*/*")


def test_validates_schema_per_file_in_flat_directory(spark, tmp_path):
    base_table = make_arrow_table(YELLOW, [make_trip()]).drop_columns(
        ["file_year", "file_month"]
    )
    pq.write_table(base_table, tmp_path / "yellow_tripdata_2020-12.parquet")
    pq.write_table(
        base_table.drop_columns("extra"), tmp_path / "yellow_tripdata_2021-01.parquet"
    )
    assert read_shared_columns(spark, YELLOW, str(tmp_path), 2020).count() == 1
    with pytest.raises(ValueError, match="lacks extra in .*2021-01"):
        read_shared_columns(spark, YELLOW, str(tmp_path))


def test_report_rejects_incomplete_partition_only_in_selected_years(lake):
    write_month(
        Path(lake.root),
        yellow(3, 2022),
        make_arrow_table(YELLOW, [make_trip()]),
        finished=False,
    )
    with pytest.raises(ValueError, match="never finished"):
        run_revenue_report(lake, "/*/*")
    assert run_revenue_report(lake, "/*/*", 2021) == {"yellow": 5, "green": 1}


@pytest.mark.parametrize(
    "stopped_at",
    ["create_text", "touch"],
    ids=["before committing", "after publishing"],
)
def test_increment_is_merged_exactly_once_after_crash(
    spark, lake, tmp_path, monkeypatch, stopped_at
):
    path = str(tmp_path / "report")
    revenue.merge_increment(lake, [yellow(1)], path)
    data_files(lake.folder(yellow(1)))[0].write_text(
        "a merged delivery must never be read again"
    )
    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(Storage, stopped_at, stop)
        revenue.merge_increment(lake, [yellow(2)], path)
    revenue.merge_increment(lake, lake.deliveries(), path)
    assert revenue.merge_increment(lake, lake.deliveries(), path) == []
    report = revenue.read_stored_report(spark, path)
    assert_rows_equal(
        report[
            [
                "service_type",
                "revenue_month",
                "avg_montly_passenger_count",
                "trip_count",
            ]
        ],
        [
            ("yellow", at("2021-01-01"), 2.0, 3),
            ("yellow", None, None, 2),
            ("green", at("2021-01-01"), 1.0, 1),
        ],
    )


def test_every_record_is_accepted_or_quarantined_after_rerun(spark, tmp_path):
    for lines in (["junk", record(), record()], [record(vendorid="4.0"), "", "junk"]):
        rejected_df = quarantine.quarantine_invalid_records(
            csv_text(spark, csv_header(), lines), str(tmp_path)
        )
    assert_rows_equal(rejected_df[["line_id"]], [(2,)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "accepted" / "yellow"))[
            ["line_id", "vendorid"]
        ],
        [(0, 4)],
    )
    assert spark.read.parquet(str(tmp_path / "accepted" / "green")).isEmpty()


def test_quarantine_job_reads_each_line_once(spark, tmp_path):
    # The malformed line is synthetic.
    text = csv_text(spark, csv_header(), ["junk", record(), record()])
    lines_read = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    instrumented_text = replace(
        text, lines=text.lines.mapInArrow(count_lines, text.lines.schema)
    )
    assert_rows_equal(
        quarantine.quarantine_invalid_records(instrumented_text, str(tmp_path))[
            ["line_id", "reason"]
        ],
        [(0, "field_count")],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "accepted" / "yellow"))[["line_id"]],
        [(1,), (2,)],
    )
    assert lines_read.value == 3


def test_file_without_records_leaves_both_quarantine_outputs_empty(spark, tmp_path):
    assert quarantine.quarantine_invalid_records(
        csv_text(spark, csv_header(), [""]), str(tmp_path)
    ).isEmpty()
    assert spark.read.parquet(str(tmp_path / "accepted" / "yellow")).isEmpty()


def test_rejected_trips_are_stored_with_rule_violations(spark, tmp_path):
    zones = create_local_df(
        spark,
        [(1, None, None), (2, "B", "Z")],
        "locationid bigint, borough string, zone_name string",
    )
    trips = make_trips_df(
        spark,
        [
            make_trip(passenger_count=None),
            make_trip(minutes=-1, passenger_count=0, dolocationid=3),
        ],
    )
    quarantine.quarantine_invalid_trips(trips, zones, str(tmp_path))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "accepted")), trips.take(1))
    violations_df = spark.read.parquet(str(tmp_path / "quarantine"))[["broken_rules"]]
    assert_rows_equal(
        violations_df, [(["reversed_time", "zero_passengers", "unknown_zone"],)]
    )


def test_resumed_load_recovers_from_second_crash_and_completes_commit_log(
    spark, tmp_path, monkeypatch
):
    text = csv_text(spark, "any", ["a", "b", "c", "", "d", "e", "f", "g"])
    now = at("2022-01-01")
    commits = create_local_df(
        spark,
        [(1, 1, 1, 1, 1, now), (2, 1, 2, 5, 3, None)],
        "chunk_id bigint, file_id bigint, first_line_id bigint, last_line_id bigint, "
        "rows_written bigint, committed_at timestamp_ntz",
    )
    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(resume, "wall_time", stop)
        resume.resume_load(text, commits, str(tmp_path), now)
    resume.resume_load(text, commits, str(tmp_path), now, chunk_rows=4)
    assert resume.resume_load(text, commits, str(tmp_path), now).isEmpty()

    staged_df = spark.read.parquet(str(tmp_path / "staging"))
    assert_rows_equal(
        staged_df[["index", "line_text"]],
        zip([0, 2, 3, 4, 5, 6], "acdefg", strict=True),
    )
    commit_log = spark.read.parquet(str(tmp_path / "commits"))
    assert commit_log[["chunk_id"]].distinct().count() == commit_log.count() == 5
    assert_rows_equal(reconcile_chunks(text, commit_log), [(1, 7, 0, 7, 0, 7, 0)])
