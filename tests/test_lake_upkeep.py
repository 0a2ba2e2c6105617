from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    Stop,
    make_arrow_table,
    data_files,
    make_feed_df,
    green,
    make_trip,
    write_month,
    yellow,
)
from tests.comparison import assert_rows_equal
from tripmill.feeds import GREEN, YELLOW
from tripmill.jobs import maintain
from tripmill.sinks.lake import replace_months
from tripmill.sources.lake import Lake
from tripmill.storage import Storage, WorkFolder


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path))


def make_vendor_trips(*vendor_ids: int) -> pa.Table:
    return make_arrow_table(
        YELLOW, [make_trip(vendorid=vendor_id) for vendor_id in vendor_ids]
    )


def get_file_row_counts(directory) -> list[int]:
    return sorted(pq.read_metadata(file).num_rows for file in data_files(directory))


def test_replace_months_writes_each_month_to_its_own_partition(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "it's a lake"))
    months = range(1, 13)
    df = make_feed_df(
        spark, YELLOW, [make_trip(vendorid=month, file_month=month) for month in months]
    )
    replace_months(lake, [yellow(month) for month in months], df)
    stored_vendor_ids = [
        pq.read_table(lake.folder(yellow(month)))["vendorid"].to_pylist()
        for month in months
    ]
    assert stored_vendor_ids == [[month] for month in months]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("tripmill")
    ]


def test_failed_write_preserves_existing_partition(spark, lake, tmp_path):
    write_month(tmp_path, yellow(1), make_vendor_trips(5))
    failing_df = lake.read(YELLOW).withColumn(
        "extra", F.raise_error("made-up failure").cast("double")
    )
    with pytest.raises(Exception, match="made-up failure"):
        replace_months(lake, [yellow(1)], failing_df)
    assert_rows_equal(lake.read(YELLOW)[["vendorid"]], [(5,)])


def test_replace_months_raises_on_rows_outside_target_partitions(spark, lake):
    with pytest.raises(ValueError, match="none of the deliveries"):
        replace_months(
            lake,
            [yellow(1)],
            make_feed_df(spark, YELLOW, [make_trip(), make_trip(file_month=2)]),
        )


def test_publish_preserves_unknown_columns_and_is_idempotent(spark, tmp_path):
    extended_table = make_vendor_trips(1, 2).append_column(
        "airport_fee", pa.array([1.25, None])
    )
    source_dir = write_month(tmp_path / "local", yellow(7), extended_table)
    write_month(tmp_path / "local", yellow(6), make_vendor_trips(3))
    write_month(
        tmp_path / "local", green(6, 2020), make_arrow_table(GREEN, [make_trip()])
    )
    for _ in range(2):
        bucket = maintain.publish_lake(
            spark, str(tmp_path / "local"), f"file://{tmp_path}/bucket"
        )
    assert (
        pq.read_table(bucket.folder(yellow(7))).to_pylist()
        == pq.read_table(source_dir).to_pylist()
    )
    summary_df = maintain.describe_lake(bucket, 2021)[["relative_path", "row_count"]]
    assert_rows_equal(summary_df, [("pq/yellow/2021/06", 1), ("pq/yellow/2021/07", 2)])
    assert spark.read.parquet(f"{bucket.root}/pq/green/*/*").count() == 1


def test_compaction_minimises_file_count_and_skips_compacted_partitions(lake, tmp_path):
    fragmented_dir = write_month(
        tmp_path,
        yellow(1),
        *(make_vendor_trips(*range(part, 23, 6)) for part in range(6)),
    )
    oversized_dir = write_month(
        tmp_path, yellow(2), make_vendor_trips(*[0] * 9), make_vendor_trips(0)
    )
    compact_dir = write_month(tmp_path, yellow(3), make_vendor_trips(1, 1))
    original_rows = lake.read(YELLOW).collect()
    maintain.compact_lake(lake, max_rows_per_file=5)
    assert (
        get_file_row_counts(fragmented_dir),
        get_file_row_counts(oversized_dir),
    ) == ([3, 5, 5, 5, 5], [5, 5])
    assert data_files(compact_dir) == [compact_dir / "part-0.parquet"]
    assert_rows_equal(lake.read(YELLOW), original_rows)
    compacted_files = data_files(fragmented_dir)
    maintain.compact_lake(lake, max_rows_per_file=5)
    assert data_files(fragmented_dir) == compacted_files


@pytest.mark.parametrize(
    "lost", [["part-0.parquet"], ["part-0.parquet", "part-1.parquet", "_SUCCESS"]]
)
def test_interrupted_compaction_resumes_without_reverting_later_loads(
    spark, lake, tmp_path, monkeypatch, lost
):
    january_dir = write_month(
        tmp_path, yellow(1), make_vendor_trips(1), make_vendor_trips(2, 2)
    )
    write_month(tmp_path, yellow(2), make_vendor_trips(3), make_vendor_trips(4))

    def fail_while_deleting_old_files(*args, **kwargs):
        for name in lost:
            (january_dir / name).unlink()
        raise Stop

    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(maintain, "replace_months", fail_while_deleting_old_files)
        maintain.compact_lake(lake)
    replace_months(
        lake,
        [yellow(2)],
        make_feed_df(spark, YELLOW, [make_trip(vendorid=9, file_month=2)]),
    )
    maintain.compact_lake(lake)
    assert get_file_row_counts(january_dir) == [3]
    assert_rows_equal(lake.read(YELLOW)[["vendorid"]], [(1,), (2,), (2,), (9,)])


def test_compaction_merges_schemas_across_files(lake, tmp_path):
    month_dir = write_month(
        tmp_path,
        yellow(1),
        make_vendor_trips(1),
        make_vendor_trips(2).append_column("airport_fee", pa.array([1.25])),
    )
    maintain.compact_lake(lake)
    assert set(pq.read_table(month_dir)["airport_fee"].to_pylist()) == {None, 1.25}


def test_work_folder_defaults_to_checkpoint_dir_and_deletes_only_itself(
    spark, tmp_path
):
    with WorkFolder(spark, "test") as work_dir:
        assert work_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
    (tmp_path / "keep").touch()
    with WorkFolder(spark, "test", parent=str(tmp_path)) as work_dir:
        Storage(spark).create_text(f"{work_dir}/note", "é")
        assert Storage(spark).read_text(f"{work_dir}/note") == "é"
    assert list(tmp_path.iterdir()) == [tmp_path / "keep"]
