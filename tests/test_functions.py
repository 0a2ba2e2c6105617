from __future__ import annotations

import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tests.builders import at
from tripmill.frames import create_local_df
from tripmill.functions import fields, money, values, wallclock


def evaluate(spark, expression, data_type, inputs):
    return [
        row[0]
        for row in create_local_df(spark, zip(inputs), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_money_sums_are_exact_and_skip_missing_amounts(spark):
    assert evaluate(
        spark, money.money_sum("x"), "double", [0.1, 0.2, None, float("nan")]
    ) == [0.3]
    assert evaluate(spark, money.money_sum("x"), "double", [1e9 + 0.01, -1e9]) == [0.01]
    assert evaluate(spark, money.money_sum("x"), "double", [None]) == [None]


def test_parse_timestamp_preserves_time_in_dst_gap(spark):
    parsed = evaluate(
        spark,
        wallclock.parse_timestamp("x"),
        "string",
        ["2021-03-14 02:30:00", "", None],
    )
    assert parsed == [at("2021-03-14 02:30"), None, None]


def test_malformed_timestamp_raises_only_in_strict_mode(spark):
    assert evaluate(
        spark, wallclock.parse_timestamp("x", strict=False), "string", ["soon"]
    ) == [None]
    with pytest.raises(Exception, match="not a time: soon"):
        evaluate(spark, wallclock.parse_timestamp("x"), "string", ["soon"])


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "America/Asuncion", "Asia/Kathmandu"]
)
def test_calendar_arithmetic_ignores_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamps = [
        at("2021-03-14 02:30"),
        at("2023-10-15 12:59:59"),
        at("1969-12-31 23:59:59"),
    ]

    def apply_to_timestamps(func):
        return evaluate(session, func("x"), "timestamp_ntz", timestamps)

    assert apply_to_timestamps(wallclock.month_start) == [
        datetime(ts.year, ts.month, 1) for ts in timestamps
    ]
    assert apply_to_timestamps(wallclock.hour_start) == [
        ts.replace(minute=0, second=0) for ts in timestamps
    ]
    assert apply_to_timestamps(wallclock.iso_weekday) == [
        ts.isoweekday() for ts in timestamps
    ]
    assert apply_to_timestamps(wallclock.epoch_seconds) == [
        (ts - at("1970-01-01")).total_seconds() for ts in timestamps
    ]


def test_array_sum_avoids_int_overflow_and_propagates_nulls(spark):
    arrays = [[1, 2], [], [1, None], None, [2**31 - 1] * 2]
    assert evaluate(spark, values.array_sum("x"), "array<int>", arrays) == [
        3,
        0,
        None,
        None,
        2**32 - 2,
    ]


def test_nan_is_missing_but_empty_string_is_not(spark):
    numbers = [0.0, None, float("nan")]
    assert evaluate(spark, values.is_missing("x", DoubleType()), "double", numbers) == [
        False,
        True,
        True,
    ]
    assert evaluate(spark, values.null_safe_isin("x", [0]), "double", numbers) == [
        True,
        False,
        False,
    ]
    assert evaluate(
        spark, values.is_missing("x", StringType()), "string", ["", "NaN", None]
    ) == [False, False, True]


def test_timestamp_pattern_matches_only_valid_dates(spark):
    def is_valid_date(*parts):
        try:
            return bool(date(*parts))
        except ValueError:
            return False

    days = [
        *product([0, 2020, 2021], range(14), range(33)),
        *((year, 2, 29) for year in range(0, 2500)),
    ]
    texts = ["{:04}-{:02}-{:02} 23:59:59".format(*day) for day in days]
    assert evaluate(
        spark,
        F.expr(fields.full_match_sql("x", fields.TIMESTAMP_PATTERN)),
        "string",
        texts,
    ) == [is_valid_date(*day) for day in days]


@pytest.mark.parametrize(
    ("kind", "plain_pattern"),
    [
        ("int", r"-?[0-9]{1,9}(\.0)?"),
        ("double", r"-?([0-9]{1,9}|[0-9]{0,9}\.[0-9]{1,2})"),
    ],
)
def test_numeric_patterns_match_reference_regex(spark, kind, plain_pattern):
    tokens = ["", "-", ".", "0", "12", "12345678", " ", "e", "\n"]
    texts = sorted({"".join(parts) for parts in product(tokens, repeat=4)} - {""})
    malformed = evaluate(
        spark, F.expr(fields.is_malformed_sql("x", repr(kind))), "string", texts
    )
    assert malformed == [re.fullmatch(plain_pattern, text) is None for text in texts]
