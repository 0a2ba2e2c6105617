"""Streaming tests. Input arrives over several runs, and each stream crashes after every batch write to force a replay."""

from __future__ import annotations

from contextlib import nullcontext
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    Stop,
    make_arrow_table,
    at,
    csv_text,
    make_trips_df,
    make_trip,
)
from tests.comparison import assert_rows_equal
from tripmill.feeds import FOR_HIRE, YELLOW
from tripmill.frames import create_local_df
from tripmill.jobs.revenue import read_stored_report
from tripmill.reports.monthly import monthly_revenue
from tripmill.streaming import loads, summaries
from tripmill.streaming.runtime import StreamConfig, read_feed, read_trips


class CrashAfterWrite(StreamConfig):
    def start(self, stream, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise Stop

        return super().start(stream, write_and_crash)


class StreamDirs:
    """Landing, output and checkpoint directories for a stream under test."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.landing, self.unused, self.output, self.progress = (
            str(root / name) for name in ("in", "no", "out", "at")
        )
        Path(self.landing).mkdir()
        Path(self.unused).mkdir()

    def trips(self):
        return read_trips(self.spark, self.landing, self.unused)

    def run(self, job, inputs, batches: list[pa.Table]) -> None:
        for index, batch in enumerate(batches):
            pq.write_table(batch, f"{self.landing}/{index}.parquet")
            with pytest.raises(StreamingQueryException, match="Stop"):
                job(
                    *inputs, self.output, CrashAfterWrite(self.progress)
                ).awaitTermination()
            job(*inputs, self.output, StreamConfig(self.progress)).awaitTermination()
        self._start_over(job, inputs)

    def _start_over(self, job, inputs) -> None:
        """Replay all input as one batch with a new checkpoint and assert that the output is unchanged."""
        files_before = sorted(Path(self.output).rglob("*.parquet"))
        raises_checkpoint_error = pytest.raises(
            StreamingQueryException, match="written with another checkpoint"
        )
        with (
            nullcontext() if job is loads.deduplicate_rides else raises_checkpoint_error
        ):
            job(
                *inputs, self.output, StreamConfig(f"{self.progress}_new")
            ).awaitTermination()
        assert sorted(Path(self.output).rglob("*.parquet")) == files_before


@pytest.fixture
def site(spark, tmp_path) -> StreamDirs:
    return StreamDirs(spark, tmp_path)


def make_yellow_batches(*batches: list[dict]) -> list[pa.Table]:
    return [make_arrow_table(YELLOW, batch) for batch in batches]


def test_cleaning_audit_is_consistent_with_cleaned_table(spark, site):
    batches = make_yellow_batches(
        [make_trip(passenger_count=0, file_month=2)],
        [make_trip(passenger_count=None), make_trip(), make_trip()],
    )
    site.run(loads.load_cleaned, [read_feed(spark, site.landing, YELLOW)], batches)
    expected = [(2021, 1, 3, 0, 3, 1, 30.0), (2021, 2, 1, 1, 0, 0, None)]
    assert_rows_equal(loads.read_cleaning_audit(spark, site.output), expected)


def test_deduplicates_rides_across_restarts(spark, site):
    first = [make_trip(), make_trip(), make_trip(None)]
    second = [
        make_trip(file_month=9),
        make_trip(None),
        make_trip(dispatching_base_num="q00042"),
    ]
    batches = [make_arrow_table(FOR_HIRE, batch) for batch in (first, second, first)]
    site.run(
        loads.deduplicate_rides, [read_feed(spark, site.landing, FOR_HIRE)], batches
    )
    default_pickup = make_trip()["pickup_datetime"]
    rides = loads.read_deduplicated_rides(spark, site.output)[
        ["dispatching_base_num", "pickup_datetime"]
    ]
    assert_rows_equal(
        rides,
        [("Q00042", default_pickup), ("Q00042", None), ("q00042", default_pickup)],
    )


def test_late_trips_update_monthly_revenue_after_far_future_timestamp(spark, site):
    first = [make_trip(), make_trip("2088-01-01"), make_trip(None)]
    second = [make_trip(passenger_count=4), make_trip(None, extra=None)]
    site.run(
        summaries.track_monthly_revenue,
        [site.trips()],
        make_yellow_batches(first, second),
    )
    expected = monthly_revenue(make_trips_df(spark, first + second)).collect()
    assert_rows_equal(
        read_stored_report(spark, site.output).drop("trip_count"), expected
    )


def test_new_checkpoint_appends_rides_without_overwriting_existing_batches(spark, site):
    for landing, zone in ((site.landing, 1), (site.unused, 2)):
        pq.write_table(
            make_arrow_table(FOR_HIRE, [make_trip(pulocationid=zone), make_trip(None)]),
            f"{landing}/rides.parquet",
        )
        rides = read_feed(spark, landing, FOR_HIRE)
        loads.deduplicate_rides(
            rides, site.output, StreamConfig(f"{site.progress}_{zone}")
        ).awaitTermination()
    assert_rows_equal(
        loads.read_deduplicated_rides(spark, site.output)[["pulocationid"]],
        [(1,), (1,), (2,)],
    )


def test_each_trip_falls_in_four_wall_clock_sliding_windows(spark, site):
    zones = create_local_df(spark, [(1, "Core")], "locationid bigint, borough string")
    batches = make_yellow_batches(
        [make_trip("2021-03-14 02:30"), make_trip(None)],
        [make_trip("2021-03-14 02:29:59", total_amount=None)],
    )
    site.run(summaries.track_borough_demand, [site.trips(), zones], batches)
    metrics_by_window = {
        "01:30": (1, None),
        "01:45": (2, 10.0),
        "02:00": (2, 10.0),
        "02:15": (2, 10.0),
        "02:30": (1, 10.0),
    }
    expected = [
        (at(f"2021-03-14 {start}"), "Core", *metrics)
        for start, metrics in metrics_by_window.items()
    ]
    assert_rows_equal(summaries.read_borough_demand(spark, site.output), expected)


def test_trips_after_grace_period_become_adjustments(spark, site):
    first = [make_trip(), make_trip("2033-06-01"), make_trip(None)]
    second = [
        make_trip(file_month=2),
        make_trip(file_month=3),
        make_trip("2020-11-30", total_amount=None),
    ]
    site.run(summaries.close_months, [site.trips()], make_yellow_batches(first, second))
    metrics_by_month = {
        "2021-01-01": (2, 20.0, 1, 10.0),
        "2033-06-01": (1, 10.0, 0, 0.0),
        "2020-11-01": (0, 0.0, 1, 0.0),
    }
    expected = [
        ("yellow", at(month), *metrics) for month, metrics in metrics_by_month.items()
    ]
    assert_rows_equal(summaries.read_closed_months(spark, site.output), expected)


def test_late_trip_merges_sessions_across_month_boundary(spark, site):
    batches = make_yellow_batches(
        [make_trip("2021-01-31 23:20"), make_trip("2021-02-01 00:20")],
        [make_trip("2021-01-31 23:50")],
        [
            make_trip("2021-02-01 00:40"),
            make_trip("2021-01-31 22:49:59", pulocationid=None),
        ],
    )
    site.run(summaries.track_busy_spells, [site.trips()], batches)
    expected = [(1, at("2021-01-31 23:20"), at("2021-02-01 00:40"), 4, 40.0)]
    assert_rows_equal(summaries.read_busy_sessions(spark, site.output), expected)
