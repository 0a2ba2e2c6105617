"""Check that each approximate result is within its stated error bound of the exact value."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.builders import make_trips_df, make_trip
from tests.comparison import assert_rows_equal
from tripmill.feeds import METERED_FEEDS, ROUTE_COLUMNS
from tripmill.frames import create_local_df
from tripmill.quality import queries as quality
from tripmill.quality.deliveries import (
    build_delivery_sketches,
    estimate_distinct_counts,
)
from tripmill.reports import queries as reports
from tripmill.reports.routes import approx_frequent_routes
from tripmill.sources.tables import Tables


@pytest.fixture(params=["odd_tables", "medium_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_rank(value, sorted_values, probability, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    max_rank_error = tolerance * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - max_rank_error
        <= probability * len(sorted_values)
        <= max_rank + max_rank_error
    )


def test_profile_quantiles_are_within_rank_error_bound(spark, folder):
    tables = Tables(spark, folder)
    tables_by_service = {
        feed.service: tables.read(feed).toArrow() for feed in METERED_FEEDS
    }
    profile = quality.approx_numeric_profile(spark, folder).collect()
    assert len(profile) == 19
    for service, column, count, min_value, *quantiles, max_value in profile:
        sorted_values = sorted(
            tables_by_service[service][column].drop_null().to_pylist()
        )
        assert (count, min_value, max_value) == (
            len(sorted_values),
            min(sorted_values, default=None),
            max(sorted_values, default=None),
        )
        for probability, value in zip((0.25, 0.5, 0.75, 0.99), quantiles, strict=True):
            if sorted_values:
                assert_near_rank(value, sorted_values, probability, 0.001)
            else:
                assert value is None


@pytest.mark.parametrize("folder", ["odd_tables", "large_tables"], indirect=True)
def test_duration_quantiles_are_within_rank_error_bound(spark, folder):
    trips_pdf = Tables(spark, folder).rides().toArrow().to_pandas()
    trips_pdf["seconds"] = (
        trips_pdf.dropoff_datetime - trips_pdf.pickup_datetime
    ).dt.total_seconds()
    valid_pdf = trips_pdf[trips_pdf.seconds > 0]
    groups = valid_pdf.groupby(
        [valid_pdf.pulocationid.fillna(-1), valid_pdf.pickup_datetime.dt.hour]
    ).seconds.apply(sorted)
    durations = groups.to_dict()
    for zone, hour, count, median, p95 in reports.approx_duration_quantiles(
        spark, folder
    ).collect():
        sorted_durations = durations.pop((-1 if zone is None else zone, hour))
        assert count == len(sorted_durations)
        assert_near_rank(median, sorted_durations, 0.5, 0.01)
        assert_near_rank(p95, sorted_durations, 0.95, 0.01)
    assert not durations


def test_null_pickup_and_null_dropoff_count_as_distinct_routes(spark):
    routes = [(None, 5), (5, None), (None, None), (5, None)]
    trips_df = make_trips_df(
        spark,
        [
            make_trip(pulocationid=pickup_id, dolocationid=dropoff_id)
            for pickup_id, dropoff_id in routes
        ],
    )
    expected = [("yellow", 2021, month, 4, 3, 3) for month in (1, None)]
    assert_rows_equal(
        estimate_distinct_counts(build_delivery_sketches(trips_df)), expected
    )


def test_frequent_routes_include_all_heavy_hitters_and_exclude_rare_routes(
    spark, folder
):
    trips_df = (
        Tables(spark, folder)
        .rides()
        .dropna(subset=list(ROUTE_COLUMNS))
        .select("service_type", *ROUTE_COLUMNS)
    )
    route_counts = Counter(map(tuple, trips_df.collect()))
    service_totals = Counter(route[0] for route in route_counts.elements())
    estimates = {
        row[:3]: row for row in reports.approx_frequent_routes(spark, folder).collect()
    }
    assert estimates.keys() >= {
        route
        for route, count in route_counts.items()
        if count >= 0.002 * service_totals[route[0]]
    }
    for route, row in estimates.items():
        assert row.service_trips == service_totals[route[0]]
        assert (
            route_counts[route]
            >= 0.001 * row.service_trips
            >= abs(row.estimated_trips - route_counts[route])
        )


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    route_counts = {(1, 1): 30_000, (-2, 7): 2_000, (7, -2): 999}
    routes = [route for route, count in route_counts.items() for _ in range(count)]
    routes += [(100 + i, 5) for i in range(100_000 - len(routes))]
    random.Random(1).shuffle(routes)
    trips_df = create_local_df(
        spark, routes, "pulocationid long, dolocationid long"
    ).selectExpr("*", "'green' AS service_type")
    estimates = {
        (row.pulocationid, row.dolocationid): row
        for row in approx_frequent_routes(trips_df, 0.02).collect()
    }
    assert estimates.keys() == {(1, 1), (-2, 7)}
    for route, row in estimates.items():
        assert row.service_trips == 100_000
        assert abs(row.estimated_trips - route_counts[route]) <= 1_000
