from __future__ import annotations

import gzip
import io
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, at, green, make_trip, write_month, yellow
from tests.comparison import assert_rows_equal
from tripmill.feeds import GREEN, YELLOW
from tripmill.plans import layout
from tripmill.quality.lakes import audit_completeness
from tripmill.sources import transfer
from tripmill.sources.lake import SchemaDriftLake, Lake
from tripmill.sources.listing import list_objects


@pytest.mark.parametrize(
    "shape",
    [layout.PUBLISHED_FILE, layout.RAW_FILE, layout.LAKE_FOLDER, layout.MONTHLY_OBJECT],
)
def test_layout_path_round_trips_to_delivery(shape):
    assert shape.delivery_at(f"gs://bucket/2019/12/{shape.path(green(3))}") == green(3)


class FakeResponse(io.BytesIO):
    def __init__(self, body: bytes, length: int):
        super().__init__(body)
        self.length = length


@pytest.mark.parametrize(
    ("answers", "status", "tries"),
    [
        ([200], "ok", 1),
        ([503, "short", 500, 200], "ok", 4),
        ([503, 503, 503, "short"], "unreachable", 4),
        ([404], "missing", 1),
    ],
)
def test_download_retries_up_to_three_times_and_writes_atomically(
    monkeypatch, tmp_path, answers, status, tries
):
    responses = iter(answers)

    def fake_urlopen(url, timeout):
        response = next(responses)
        if response in (200, "short"):
            return FakeResponse(b"whole" if response == 200 else b"wh", 5)
        raise HTTPError(url, response, "refused", None, None)

    monkeypatch.setattr(transfer, "urlopen", fake_urlopen)
    outcome = transfer.run_with_retries(
        lambda: transfer.copy("https://host.invalid/a", f"file:{tmp_path}/a.gz"), 3, 0
    )
    assert outcome[:2] == (status, tries)
    assert [file.read_bytes() for file in tmp_path.iterdir()] == (
        [b"whole"] if status == "ok" else []
    )


def test_lake_reads_only_committed_and_requested_partitions(spark, tmp_path):
    root = tmp_path / "2019" / "01" / "my läke"
    trip_table = make_arrow_table(YELLOW, [make_trip()])
    write_month(root, yellow(12, 2020), trip_table)
    write_month(root, yellow(2), trip_table, trip_table)
    write_month(root, yellow(3), trip_table, finished=False)
    lake = Lake(spark, f"{root}/")
    assert lake.periods(YELLOW, 2021) == [(2021, 2)]
    assert_rows_equal(
        lake.read(YELLOW)[["file_year", "file_month"]],
        [(2020, 12), (2021, 2), (2021, 2)],
    )
    assert len(lake.read(YELLOW, [(2020, 12)]).inputFiles()) == 1
    assert lake.read(GREEN).isEmpty()
    with pytest.raises(FileNotFoundError, match="yellow 2021-03"):
        lake.read(YELLOW, [(2021, 3)])


def test_single_file_month_with_inferred_types_is_read_with_declared_schema(
    spark, tmp_path
):
    path = tmp_path / layout.MONTHLY_OBJECT.path(green(7))
    path.parent.mkdir(parents=True)
    pq.write_table(
        pa.table({"PULocationID": [7], "passenger_count": [2.0], "airport_fee": [1.0]}),
        path,
    )
    trips_df = SchemaDriftLake(spark, str(tmp_path), layout.MONTHLY_OBJECT).read(GREEN)
    assert trips_df.schema.simpleString() == GREEN.delivered_schema.simpleString()
    assert_rows_equal(
        trips_df[
            ["pulocationid", "passenger_count", "extra", "file_year", "file_month"]
        ],
        [(7, 2, None, 2021, 7)],
    )


def test_completeness_audit_classifies_partitions_listed_from_disk(spark, tmp_path):
    trip_table = make_arrow_table(YELLOW, [make_trip()])
    write_month(tmp_path, yellow(1), trip_table)
    write_month(tmp_path, yellow(2))
    (write_month(tmp_path, yellow(3), trip_table) / "part-9.parquet").touch()
    staging_dir = (
        write_month(tmp_path, yellow(4), trip_table, finished=False)
        / "_temporary"
        / "0"
    )
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.parquet").touch()
    audit_df = audit_completeness(list_objects(Lake(spark, str(tmp_path))))[
        ["status", "data_files", "leftovers"]
    ]
    assert_rows_equal(
        audit_df,
        [("complete", 1, 0), ("empty", 0, 0), ("broken", 2, 0), ("unfinished", 1, 1)],
    )
