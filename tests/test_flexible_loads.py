"""Tests for loads with schema evolution and for warehouse table repair. All files are synthetic."""

from __future__ import annotations

import csv
import gzip

import pytest

from tests.builders import (
    Stop,
    make_arrow_table,
    at,
    make_feed_df,
    csv_header,
    publish,
    record,
    stop,
    make_trip,
    write_month,
    yellow,
)
from tests.comparison import assert_rows_equal
from tripmill.feeds import PERIOD_COLUMNS, YELLOW
from tripmill.jobs import evolve, repair
from tripmill.plans.layout import RAW_FILE
from tripmill.sinks.journal import Journal
from tripmill.sinks.warehouse import scratch_database
from tripmill.sources.growing_lake import EvolvingSchemaLake
from tripmill.sources.lake import Lake


def test_schema_evolution_adds_and_widens_columns_without_changing_stored_text(
    spark, tmp_path
):
    def load_months(*months: int):
        return evolve.load_with_schema_evolution(
            spark, "yellow", [(2021, m) for m in months], str(tmp_path), lake.root
        )

    lake = EvolvingSchemaLake(spark, str(tmp_path / "lake"))
    january_lines = (
        f"{csv_header()},Fee,code,,fee,late",
        f"{record()},1.0,007,x,x,",
        record(),
    )
    publish(tmp_path, yellow(1), *january_lines, layout=RAW_FILE)
    february_lines = (
        f"{csv_header()},code,fee,late,file_year, a.b",
        f"{record()},A1,.25,2021-03-14 02:30:00,9,",
    )
    publish(tmp_path, yellow(2), *february_lines, layout=RAW_FILE)
    publish(tmp_path, yellow(3), "no,times", "1,2", layout=RAW_FILE)
    load_months(1)
    assert lake.read(YELLOW).dtypes[20:] == [
        ("code", "bigint"),
        ("fee", "bigint"),
        ("late", "string"),
    ]

    report_df = load_months(2, 3, 4, 1)
    assert_rows_equal(
        report_df[["file_month", "status"]],
        enumerate(["loaded", "loaded", "failed", "missing"], 1),
    )
    assert_rows_equal(
        lake.read(YELLOW)[["file_month", "code", "fee", "late"]],
        [
            (1, "007", 1.0, None),
            (1, None, None, None),
            (2, "A1", 0.25, at("2021-03-14 02:30")),
        ],
    )
    january_coverage_df = evolve.column_coverage(lake, "yellow", report_df).filter(
        "added AND file_month = 1"
    )
    assert_rows_equal(
        january_coverage_df[
            [
                "column_name",
                "column_type",
                "in_header",
                "row_count",
                "value_count",
                "value_sum",
            ]
        ],
        [
            ("fee", "double", True, 2, 1, 1.0),
            ("code", "string", True, 2, 1, None),
            ("late", "timestamp", True, 2, 0, None),
            ("file_year", "bigint", False, 2, 0, None),
            (" a.b", "string", False, 2, 0, None),
        ],
    )


@pytest.mark.parametrize(
    "partitions", [list(PERIOD_COLUMNS), None], ids=["partitioned", "whole"]
)
def test_repair_reloads_only_mismatched_months(
    spark, tmp_path, monkeypatch, partitions
):
    null_count_trip = make_trip(None, passenger_count=None)
    zero_count_trip = make_trip(None, passenger_count=0)
    for month in (1, 2, 3, 4):
        write_month(
            tmp_path,
            yellow(month),
            make_arrow_table(YELLOW, [null_count_trip, null_count_trip, make_trip()]),
        )
    correct_rows = [zero_count_trip, zero_count_trip, make_trip()]
    warehouse_rows = {
        1: correct_rows,
        3: correct_rows * 2,
        4: [zero_count_trip, null_count_trip, make_trip(store_and_fwd_flag="n")],
        9: [make_trip()],
    }
    table = f"{scratch_database(spark)}.trips"
    lake = Lake(spark, str(tmp_path))
    warehouse_df = make_feed_df(
        spark,
        YELLOW,
        [
            row | {"file_month": month}
            for month, rows in warehouse_rows.items()
            for row in rows
        ],
    )
    warehouse_df.coalesce(1).write.saveAsTable(table, "parquet", partitionBy=partitions)

    if partitions:
        january_files = [
            path for path in spark.table(table).inputFiles() if "file_month=1" in path
        ]
        monthly_stats = [
            (3, 0, 0, "kept"),
            (0, 3, 0, "repaired"),
            (6, 0, 3, "repaired"),
            (3, 2, 2, "repaired"),
        ]
        expected = [
            (2021, month, 3, *stats, 3) for month, stats in enumerate(monthly_stats, 1)
        ]
        assert_rows_equal(repair.repair_from_lake(lake, "yellow", table), expected)
        assert january_files and set(january_files) <= set(
            spark.table(table).inputFiles()
        )
    else:
        with monkeypatch.context() as patched, pytest.raises(Stop):
            patched.setattr(Journal, "_finish", stop)
            repair.repair_from_lake(lake, "yellow", table)
        # Simulate the worst-case crash: the old files are deleted but the new ones are not yet in place.
        spark.sql(f"TRUNCATE TABLE {table}")
    expected_unchanged = [
        (2021, month, 3, 3, 0, 0, "kept", 3) for month in (1, 2, 3, 4)
    ]
    assert_rows_equal(
        repair.repair_from_lake(lake, "yellow", table), expected_unchanged
    )
    assert spark.table(table).filter("file_month = 9").count() == 1
