"""Compare operators that split large groups with brute-force implementations on random data with one hot key."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import at, make_trips_df, make_trip
from tests.comparison import assert_rows_equal
from tripmill.frames import create_local_df
from tripmill.operators import expiry, quantiles
from tripmill.operators.coverage import RECORD, compute_chunk_coverage
from tripmill.operators.expiry import with_serving_event
from tripmill.operators.quantiles import Quantile, exact_quantiles
from tripmill.operators.running import with_row_index
from tripmill.operators.spells import merge_sessions, build_partial_sessions


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_row_index_is_contiguous_across_slices(spark, dice):
    ids = [*dice.sample(range(-200_000, 200_000), 3000), 2**63 - 1, -(2**63)]
    rows = [(dice.choice(["hot", "hot", "cold", None]), row_id) for row_id in ids]
    expected = [
        (key, row_id, index)
        for key, group_ids in group_by_key(rows).items()
        for index, row_id in enumerate(sorted(group_ids))
    ]
    assert_rows_equal(
        with_row_index(
            create_local_df(spark, rows, "k string, id bigint"), ["k"], "id"
        ),
        expected,
    )


def test_quantiles_match_numpy(spark, dice):
    rows = [
        *(
            (
                "hot",
                dice.choice([dice.gauss(0, 5), dice.lognormvariate(0, 9), 0.0, None]),
            )
            for _ in range(3000)
        ),
        *((None, value) for value in (1.0, 2.0, 3.0, 4.0)),
        *(("hundred", float(value)) for value in range(100)),
        ("alike", 2.5),
        ("alike", 2.5),
        ("lone", -1.0),
        ("blank", None),
    ]
    probabilities = (0.0, 0.25, 0.5, 1.0)
    quantile_specs = {f"q{i}": Quantile(p) for i, p in enumerate(probabilities)} | {
        "low": Quantile(0.07, interpolated=False)
    }
    expected = []
    for key, group_values in group_by_key(rows).items():
        sorted_values = sorted(value for value in group_values if value is not None)
        expected_quantiles = (
            [
                *np.quantile(sorted_values, probabilities),
                sorted_values[math.ceil(7 * len(sorted_values) / 100) - 1],
            ]
            if sorted_values
            else []
        )
        expected.append(
            (
                key,
                len(group_values),
                len(sorted_values),
                *(expected_quantiles or [None] * 5),
            )
        )
    assert_rows_equal(
        exact_quantiles(
            create_local_df(spark, rows, "k string, v double"),
            ["k"],
            "v",
            quantile_specs,
        ),
        expected,
    )


def test_quantiles_avoid_single_task_sort_for_narrow_value_range(
    spark, monkeypatch, tmp_path
):
    values = 40.6 + 0.3 * np.random.default_rng(7).random(1_000_000) ** 3
    original_within = quantiles._within
    captured_dfs = []
    monkeypatch.setattr(
        quantiles,
        "_within",
        lambda *args: captured_dfs.append(original_within(*args)) or captured_dfs[-1],
    )
    pq.write_table(pa.table({"v": values}), tmp_path / "values.parquet")
    df = spark.read.parquet(str(tmp_path)).selectExpr("'latitude' AS k", "v")
    probabilities = (0.0, 0.25, 0.5, 1.0)
    result_df = exact_quantiles(
        df, ["k"], "v", {f"q{i}": Quantile(p) for i, p in enumerate(probabilities)}
    )
    assert_rows_equal(
        result_df,
        [("latitude", len(values), len(values), *np.quantile(values, probabilities))],
    )
    assert captured_dfs[-1].count() <= 2 * quantiles.MAX_BUCKET_VALUES


def test_chunk_coverage_counts_chunks_containing_each_record(spark, dice):
    line_ids = dice.sample(range(100_000), 500)
    chunks = [(1, dice.choice(line_ids), dice.choice(line_ids)) for _ in range(60)] + [
        (2, 0, 100_000)
    ]
    coverage_df = compute_chunk_coverage(
        create_local_df(
            spark, [(1, line_id) for line_id in line_ids], "file_id long, line_id long"
        ),
        create_local_df(
            spark, chunks, "file_id long, first_line_id long, last_line_id long"
        ),
    )
    expected = [
        (
            line_id,
            sum(
                file_id == 1 and first <= line_id <= last
                for file_id, first, last in chunks
            ),
        )
        for line_id in line_ids
    ]
    assert_rows_equal(
        coverage_df.filter(f"event = {RECORD}")[["line_id", "depth"]], expected
    )


@pytest.mark.parametrize(
    "lifetime", [timedelta(days=1), timedelta(hours=5), timedelta(minutes=90)]
)
def test_ttl_cache_replay_matches_brute_force(spark, dice, lifetime):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    events = [
        (
            dice.choice("aaab"),
            at("1969-12-20") + timedelta(hours=dice.randrange(900)),
            2**60 + i,
        )
        for i in range(400)
    ]
    expected, cache = [], {}
    for key, ts, event_id in sorted(events):
        if key not in cache or ts - cache[key][0] >= lifetime:
            cache[key] = ts, event_id
        expected.append((key, ts, event_id, cache[key][1]))
    events_df = create_local_df(session, events, "k string, t timestamp_ntz, id bigint")
    assert_rows_equal(with_serving_event(events_df, "k", "t", "id", lifetime), expected)


def test_hot_key_replay_skips_most_timestamps(spark, dice, monkeypatch):
    original_block_outcomes = expiry.block_outcomes
    captured_dfs = []
    monkeypatch.setattr(
        expiry,
        "block_outcomes",
        lambda *args: captured_dfs.append(original_block_outcomes(*args))
        or captured_dfs[-1],
    )
    seconds = sorted(dice.sample(range(30_000), 9000))
    expected = []
    cached_at = -100
    for second in seconds:
        cached_at = second if second - cached_at >= 100 else cached_at
        expected.append((second, cached_at))
    events = [
        ("hot", at("2021-01-01") + timedelta(seconds=second), second)
        for second in seconds
    ]
    events_df = create_local_df(spark, events, "k string, t timestamp_ntz, id bigint")
    assert_rows_equal(
        with_serving_event(events_df, "k", "t", "id", timedelta(seconds=100))[
            ["id", "served_by"]
        ],
        expected,
    )
    assert (
        captured_dfs[0].selectExpr("sum(size(seconds))").first()[0]
        < len(seconds) / expiry.TTLS_PER_BLOCK
    )


def test_sessionization_is_independent_of_input_batching(spark, dice):
    gap = timedelta(minutes=30)
    pickups = [
        (dice.choice([1, 1, 2]), at("2021-03-13") + dice.randrange(300) * gap / 3)
        for _ in range(200)
    ]
    expected = []
    for zone, ts in sorted(pickups):
        if not expected or expected[-1][0] != zone or ts - expected[-1][2] > gap:
            expected.append([zone, ts, ts, 0, 0])
        expected[-1][2:] = ts, expected[-1][3] + 1, expected[-1][4] + 1000
    batches = [
        make_trips_df(
            spark, [make_trip(ts, pulocationid=zone) for zone, ts in pickups[offset::2]]
        )
        for offset in (0, 1)
    ]
    initial_sessions_df = merge_sessions(build_partial_sessions(batches[0], gap), gap)
    assert_rows_equal(
        merge_sessions(
            initial_sessions_df.unionByName(build_partial_sessions(batches[1], gap)),
            gap,
        ),
        expected,
    )
