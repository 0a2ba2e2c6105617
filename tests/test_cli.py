from __future__ import annotations

import shlex

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    at,
    green,
    csv_header,
    publish,
    record,
    make_trip,
    yellow,
)
from tests.comparison import assert_rows_equal
from tripmill.cli import build_parser, run
from tripmill.cli.load import build_database
from tripmill.feeds import GREEN, YELLOW
from tripmill.plans.layout import RAW_FILE
from tripmill.sinks.warehouse import scratch_database
from tripmill.storage import unique_name


def parse(command_line: str):
    return build_parser().parse_args(shlex.split(command_line))


@pytest.fixture
def command(spark):
    def run_command(command_line: str):
        args = parse(command_line)
        return args.command(spark, args)

    return run_command


def test_end_to_end_from_source_files_to_warehouse(spark, command, tmp_path):
    publish(tmp_path, yellow(1), csv_header(), record(), record())
    publish(tmp_path, green(1), csv_header(GREEN), record(GREEN))
    bucket = tmp_path / "bucket"
    database = scratch_database(spark)
    command(f"download --source {tmp_path} --raw {tmp_path} --years 2021")
    command(f"raw-to-lake --raw {tmp_path} --lake {tmp_path} --years 2021")
    assert_rows_equal(
        command(f"compact --lake {tmp_path}")[["file_count", "row_count"]],
        [(1, 2), (1, 1)],
    )
    command(f"publish --source {tmp_path} --target {bucket}")
    assert_rows_equal(
        command(f"audit-lake --lake {bucket}")[["status"]], [("complete",)] * 2
    )

    input_args = (
        f"--input_green {bucket}/pq/green/*/* --input_yellow {bucket}/pq/yellow/2021/*"
    )
    assert_rows_equal(
        command(f"revenue-report {input_args} --output {tmp_path}/report"),
        [("yellow", 2), ("green", 1)],
    )
    command(f"revenue-table {input_args} --output {database}.revenue")
    merged_df = command(
        f"revenue-increment --lake {bucket} --months 2021-01 2021-02 --report {tmp_path}/totals"
    )
    assert_rows_equal(
        merged_df.drop("trip_count"), spark.table(f"{database}.revenue").collect()
    )
    command(
        f"merge-into-warehouse --lake {bucket} --months 2021-01 --table {database}.trips"
    )
    assert spark.table(f"{database}.trips").count() == 2

    (tmp_path / "zones.csv").write_text("LocationID,Borough,Zone\n1,Core,Harbour\n")
    command(f"convert-zones --csv {tmp_path}/zones.csv --target {bucket}")
    top_zones_df = command(f"query top_zones_per_month --tables {bucket}")[
        ["service_type", "zone_name", "revenue"]
    ]
    assert_rows_equal(
        top_zones_df, [("yellow", "Harbour", 20.0), ("green", "Harbour", 10.0)]
    )


def test_profiles_csv_and_loads_it_into_database(command, tmp_path):
    path = publish(
        tmp_path,
        yellow(3),
        csv_header(),
        record(passenger_count=0),
        record(passenger_count=3),
    )
    profile_df = command(f"profile-csv {path}").filter(
        "column_name = 'passenger_count'"
    )
    assert_rows_equal(profile_df[["count", "mean", "p75"]], [(2, 1.5, 2.25)])
    url = f"jdbc:derby:memory:{unique_name('test')};create=true"
    audit_df = command(
        f"load-database --url {path} --table_name trips --jdbc-url {url} --drop-zero-passengers"
    )
    assert_rows_equal(audit_df[["file_month", "rows_read", "rows_loaded"]], [(3, 2, 1)])


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("stream-clean --landing {landing}", (2021, 1, 2, 1, 1, 0, 10.0)),
        (
            "stream-close --yellow {landing} --green {nothing}",
            ("yellow", at("2021-01-01"), 2, 20.0, 0, 0.0),
        ),
        (
            "stream-spells --landing {landing}",
            (1, at("2021-01-05 10:00"), at("2021-01-05 10:00"), 2, 20.0),
        ),
    ],
)
def test_streaming_command_processes_all_available_files(
    command, tmp_path_factory, line, expected
):
    landing_dir, empty_dir, output_dir, checkpoint_dir = map(
        tmp_path_factory.mktemp, ["landing", "nothing", "output", "progress"]
    )
    for passengers in (0, 1):
        pq.write_table(
            make_arrow_table(YELLOW, [make_trip(passenger_count=passengers)]),
            landing_dir / f"{passengers}.parquet",
        )
    base_command = line.format(landing=landing_dir, nothing=empty_dir)
    assert_rows_equal(
        command(
            f"{base_command} --output {output_dir} --checkpoint {checkpoint_dir} --files-per-batch 1"
        ),
        [expected],
    )


def test_query_result_is_printed_and_saved(spark, small_tables, tmp_path, capsys):
    run(
        spark,
        parse(
            f"--save {tmp_path}/counts query trips_per_service --tables {small_tables}"
        ),
    )
    assert "yellow" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 2


def test_fail_on_exits_with_error_for_matching_status(spark, tmp_path):
    load_command = (
        f"web-to-lake --source {tmp_path} --lake {tmp_path}/lake --months 2021-01"
    )
    run(spark, parse(f"--fail-on failed {load_command}"))
    with pytest.raises(SystemExit, match="failed or missing: 1"):
        run(spark, parse(f"--fail-on failed --fail-on missing {load_command}"))


def test_sql_command_exposes_combined_trips_view(command, small_tables):
    assert (
        len(command(f"sql 'SELECT * FROM trips_data' --tables {small_tables}").columns)
        == 19
    )


def test_postgres_options_build_jdbc_url_and_repr_hides_password(monkeypatch):
    # These are dummy test credentials.
    monkeypatch.setenv("PGPASSWORD", "made-up-secret")
    database = build_database(
        parse(
            "load-database --url a.csv --table_name t --host db.invalid --db taxi --user loader"
        )
    )
    assert database.url == "jdbc:postgresql://db.invalid:5432/taxi"
    assert database.properties == {"user": "loader", "password": "made-up-secret"}
    assert "secret" not in repr(database)


def test_infers_ddl_loads_csv_and_preserves_new_columns(spark, command, tmp_path):
    path = publish(
        tmp_path,
        yellow(1),
        f"{csv_header()},airport_fee",
        f"{record()},1.25",
        layout=RAW_FILE,
    )
    csv_args = f"--csv {path} --time-columns {YELLOW.pickup} {YELLOW.dropoff} --table_name trips"
    ddl = command(f"define-table {csv_args}").first().statement
    assert ddl.endswith('"airport_fee" DOUBLE PRECISION)')
    url = f"jdbc:derby:memory:{unique_name('test')};create=true"
    assert_rows_equal(
        command(f"load-csv {csv_args} --lake {tmp_path}/any --jdbc-url '{url}'"),
        [(1, ddl)],
    )

    report_df = command(
        f"grow-lake --raw {tmp_path} --lake {tmp_path} --months 2021-01"
    )
    assert_rows_equal(
        report_df[["status", "added_columns"]], [("loaded", ["airport_fee"])]
    )
    table = f"{scratch_database(spark)}.trips"
    spark.catalog.createTable(table, source="parquet", schema=YELLOW.delivered_schema)
    assert_rows_equal(
        command(f"repair-warehouse --lake {tmp_path} --table {table}"),
        [(2021, 1, 1, 0, 1, 0, "repaired", 1)],
    )
