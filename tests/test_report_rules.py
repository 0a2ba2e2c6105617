"""Tests for reports and audits against hand-computed results, covering boundary values and nulls."""

from __future__ import annotations

from datetime import date

import duckdb
import pytest

from tests.builders import at, csv_text, make_feed_df, make_trips_df, make_trip
from tests.comparison import assert_rows_equal
from tripmill.feeds import GREEN
from tripmill.frames import create_local_df
from tripmill.operators.harmonise import TaggedFeed
from tripmill.quality import loads, profiles, trips
from tripmill.reports.demand import peak_concurrent_trips
from tripmill.reports.monthly import monthly_revenue
from tripmill.reports.revenue import rolling_zone_revenue


def test_monthly_revenue_aggregates_all_rows_and_ignores_null_values(spark):
    last_second = "2021-01-31 23:59:59"
    rows = [
        make_trip("2021-01-01", passenger_count=0, tip_amount=0.1),
        make_trip(last_second, passenger_count=None, trip_distance=None, file_month=7),
        make_trip(
            last_second,
            passenger_count=3,
            trip_distance=5.0,
            fare_amount=-9.0,
            tip_amount=None,
            total_amount=-10.0,
        ),
        make_trip("2021-02-01", congestion_surcharge=2.5),
        *[
            make_trip(
                None,
                service_type="green",
                pulocationid=None,
                passenger_count=None,
                total_amount=None,
            )
        ]
        * 2,
    ]
    expected = [
        (
            1,
            at("2021-01-01"),
            "yellow",
            9.0,
            0.0,
            1.5,
            0.3,
            0.0,
            0.9,
            10.0,
            None,
            1.5,
            3.5,
        ),
        (
            1,
            at("2021-02-01"),
            "yellow",
            9.0,
            0.0,
            0.5,
            0.2,
            0.0,
            0.3,
            10.0,
            2.5,
            1.0,
            2.0,
        ),
        (None, None, "green", 18.0, 0.0, 1.0, 0.4, 0.0, 0.6, None, None, None, 2.0),
    ]
    assert set(monthly_revenue(make_trips_df(spark, rows)).collect()) == set(expected)


def test_peak_concurrency_treats_pickup_as_inclusive_and_dropoff_as_exclusive(spark):
    rows = [
        make_trip("2021-03-13 23:00", minutes=24 * 60),
        make_trip("2021-03-14 02:30"),
        *[make_trip("2021-03-14 02:40")] * 2,
        *[make_trip("2021-03-14 09:00")] * 2,
        make_trip("2021-03-14 09:00", service_type="green"),
        make_trip("2021-03-14 09:00", minutes=0),
        make_trip("2021-03-15 09:00", minutes=-1),
        make_trip("2021-03-16 09:00", dropoff_datetime=None),
        make_trip(None),
    ]
    expected = [
        ("yellow", date(2021, 3, 13), 1, 1, at("2021-03-13 23:00")),
        ("yellow", date(2021, 3, 14), 5, 3, at("2021-03-14 02:40")),
        ("green", date(2021, 3, 14), 1, 1, at("2021-03-14 09:00")),
    ]
    assert_rows_equal(peak_concurrent_trips(make_trips_df(spark, rows)), expected)


def test_drift_compares_against_previous_delivery_with_non_null_values(spark):
    fares = {
        1: [-1.0, 2.0, 3.0, 4.0],
        2: [None],
        5: [2.0, 2.0, 900.0],
        6: [2.0, 2.0, 900.0] * 2,
        7: [901.0],
    }
    rows = [
        make_trip(file_month=month, fare_amount=fare, trip_distance=None)
        for month in fares
        for fare in fares[month]
    ]
    stats_by_month = {1: (4, None), 5: (3, 1 / 3), 6: (6, 0.0), 7: (1, 1.0)}
    expected = [
        ("yellow", 2021, month, "fare_amount", *stats)
        for month, stats in stats_by_month.items()
    ]
    green_trip = make_trip(service_type="green", file_month=6, fare_amount=None)
    drift_df = profiles.compute_distribution_drift(
        make_trips_df(spark, [*rows, green_trip])
    )
    assert_rows_equal(
        drift_df, [*expected, ("green", 2021, 6, "trip_distance", 1, None)]
    )


def test_fare_outliers_are_strictly_outside_three_iqr_fences(spark):
    fares_by_zone = {
        2: [9.69, 9.7, 10.0, 10.0, 10.0, 10.1, 10.1, 10.4, 10.41],
        3: [5.0, 5.0, 5.0, 5.0, 5.01],
        4: [5.0, 5.0, 5.0, 99.0, 0.0, -5.0, None],
        None: [5.0, 5.0, 5.0, 5.0, 99.0],
    }
    rows = [
        make_trip(None, dolocationid=zone, fare_amount=fare)
        for zone, fares in fares_by_zone.items()
        for fare in fares
    ]
    rows[0]["service_type"] = "green"
    expected = [
        ("green", 2, 9.69, 10.0, 10.1),
        ("yellow", 2, 10.41, 10.0, 10.1),
        ("yellow", 3, 5.01, 5.0, 5.0),
    ]
    assert_rows_equal(
        trips.fare_outliers_by_route(make_trips_df(spark, rows)),
        [(service, None, 1, *rest) for service, *rest in expected],
    )


def test_retry_outcome_uses_only_first_four_attempts(spark):
    statuses_by_call = [
        [200, 500],
        [None, 500, 500, 200],
        [500] * 4,
        [500] * 4 + [200],
        [500, None, 404],
        [200] * 5,
    ]
    attempts = [
        (
            10 * call_id + attempt_index,
            call_id,
            "b" if attempt_index else "a",
            at("2021-01-01"),
            status,
        )
        for call_id, statuses in enumerate(statuses_by_call)
        for attempt_index, status in enumerate(statuses)
    ]
    out_of_order = [
        (90, 9, "a", at("2021-01-02"), 200),
        (91, 9, "A", at("2021-01-01"), 500),
    ]
    schema = "attempt_id bigint, call_id bigint, source_url string, attempted_at timestamp_ntz, http_status int"
    outcomes_df = loads.summarise_retry_outcomes(
        create_local_df(spark, attempts[::-1] + attempts + out_of_order, schema)
    )
    assert_rows_equal(outcomes_df, [("a", 6, 2, 1, 2, 1, 2), ("A", 1, 0, 1, 0, 0, 0)])


def test_each_charge_matches_at_most_one_refund(spark):
    totals = [-10.1, -10.1, -10.1, 10.1, -5.0, 5.0, 5.0, 7.0, 0.0, None]
    rows = [
        make_trip(None, vendorid=None, total_amount=total, payment_type=n, file_month=n)
        for n, total in enumerate(totals)
    ]
    rows += [
        make_trip(total_amount=-7.0),
        make_trip(total_amount=7.0, service_type="green"),
    ]
    expected = [
        ("yellow", None, None, None, 1, 2, 1010, 3, 1, 2),
        ("yellow", None, None, None, 1, 2, 500, 1, 2, 0),
        (
            "yellow",
            1,
            at("2021-01-05 10:00"),
            at("2021-01-05 10:10"),
            1,
            2,
            700,
            1,
            0,
            1,
        ),
    ]
    assert_rows_equal(trips.match_refunds(make_trips_df(spark, rows)), expected)


def test_rolling_revenue_spans_seven_calendar_days_and_resets_month_to_date(spark):
    totals = {
        "2021-01-26": 0.1,
        "2021-01-31 23:59:59": None,
        "2021-02-01": 0.2,
        "2021-02-02": -4.0,
    }
    rows = [make_trip(day, total_amount=total) for day, total in totals.items()]
    rows += [
        make_trip(None),
        make_trip(pulocationid=None),
        make_trip(pulocationid=None, service_type="green"),
    ]
    expected = [
        (1, date(2021, 1, 26), 0.1, 0.1, 0.1),
        (1, date(2021, 1, 31), 0.0, 0.1, 0.1),
        (1, date(2021, 2, 1), 0.2, 0.3, 0.2),
        (1, date(2021, 2, 2), -4.0, -3.8, -3.8),
        (None, date(2021, 1, 5), 20.0, 20.0, 20.0),
    ]
    assert set(rolling_zone_revenue(make_trips_df(spark, rows)).collect()) == set(
        expected
    )


@pytest.mark.parametrize(
    ("profile", "columns"),
    [(profiles.numeric_profile, 17), (profiles.approx_numeric_profile, 10)],
)
def test_profile_of_empty_feed_returns_one_row_per_column(spark, profile, columns):
    rows = profile([TaggedFeed.of(GREEN, make_feed_df(spark, GREEN, []))]).collect()
    assert len({row.column_name for row in rows}) == len(rows) == columns
    assert all(row["count"] == 0 and set(row[3:]) == {None} for row in rows)
