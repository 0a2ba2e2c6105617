from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from tests.builders import at, csv_text, make_feed_df, csv_header, record, make_trip
from tests.comparison import assert_rows_equal
from tripmill.feeds import GREEN, SHARED_COLUMNS, YELLOW
from tripmill.frames import collect_metadata_rows, create_local_df
from tripmill.operators import cleaning, harmonise, joins, user_code
from tripmill.operators.harmonise import TaggedFeed


def test_harmonise_matches_column_names_case_insensitively(spark):
    green_df = make_feed_df(
        spark, GREEN, [make_trip(passenger_count=3)]
    ).withColumnRenamed("pulocationid", "PULocationID")
    feeds = [
        TaggedFeed.of(GREEN, green_df),
        TaggedFeed.of(YELLOW, make_feed_df(spark, YELLOW, [make_trip(), make_trip()])),
    ]
    trips_df = harmonise.harmonise(feeds)
    assert trips_df.columns == [*SHARED_COLUMNS, "service_type"]
    assert_rows_equal(
        trips_df[["service_type", "passenger_count"]],
        [("green", 3), ("yellow", 1), ("yellow", 1)],
    )


def test_harmonise_raises_on_missing_shared_column(spark):
    with pytest.raises(ValueError, match="green feed lacks extra"):
        harmonise.harmonise(
            [TaggedFeed.of(GREEN, make_feed_df(spark, GREEN, []).drop("extra"))]
        )


def test_union_on_shared_columns_uses_first_feed_column_order(spark):
    first_feed = TaggedFeed(
        create_local_df(spark, [(1, 2, 3, 4)], "b int, a int, only int, X int"), "one"
    )
    second_feed = TaggedFeed(
        create_local_df(spark, [(5, 6, 7)], "old int, b int, x int"),
        "two",
        {"old": "a"},
    )
    assert_rows_equal(
        harmonise.union_on_shared_columns([first_feed, second_feed]),
        [(1, 2, "one"), (6, 5, "two")],
    )


def test_timestamp_and_string_columns_convert_to_timestamp_ntz(spark):
    df = spark.sql(
        "SELECT TIMESTAMP '2021-01-31 23:00:00' AS instant, '2021-03-14 02:30:00' AS text"
    )
    parsed_df = cleaning.parse_timestamps(TaggedFeed(df, "any").aligned(), ["text"])
    assert_rows_equal(parsed_df, [(at("2021-01-31 23:00"), at("2021-03-14 02:30"))])


def test_passenger_count_cleaning_matches_pandas(spark):
    counts = [0.0, 1.0, None, float("nan"), -1.0]
    df = create_local_df(spark, enumerate(counts), "id int, passenger_count double")
    series = pd.Series(counts)
    assert_rows_equal(
        cleaning.drop_zero_passengers(df)[["id"]], zip(series[series != 0].index)
    )
    assert_rows_equal(cleaning.fill_missing_passengers(df), series.fillna(0).items())


def test_conform_to_schema_casts_inferred_types_to_declared_types(spark):
    drifted_df = create_local_df(
        spark,
        [(1.0, "2.0", ""), (float("nan"), "", "1.5")],
        "A double, b string, c string",
    )
    target_schema = StructType.fromDDL("c double, b int, a int, d bigint")
    conformed_df = cleaning.conform_to_schema(drifted_df, target_schema)
    assert conformed_df.schema.simpleString() == target_schema.simpleString()
    assert_rows_equal(conformed_df, [(None, 2, 1, None), (1.5, None, None, None)])


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, capsys, limit, strategy):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = create_local_df(session, [(1,), (2,), (None,)], "k int")
    lookup_df = create_local_df(session, [(1, "a")], "k int, v string")
    joined_df = joins.join_lookup(df, lookup_df, ["k"], max_broadcast_bytes=limit)
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert_rows_equal(joined_df, [(1, "a"), (2, None), (None, None)])


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_local_df(spark, [(None, 1), (1, 2)], "k int, a int")
    right_df = create_local_df(spark, [(None, 3), (2, 4)], "k int, b int")
    assert_rows_equal(
        joins.join_null_safe(left_df, right_df, ["k"], "full"),
        [(None, 1, 3), (1, 2, None), (2, None, 4)],
    )


def test_collect_metadata_rows_raises_above_limit(spark):
    assert len(collect_metadata_rows(spark.range(3), limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3"):
        collect_metadata_rows(spark.range(4), limit=3)


def test_udf_overwrites_existing_column_and_receives_nulls_as_none(spark):
    df = create_local_df(spark, [("a", 2), (None, None)], "text string, n int")
    result_df = user_code.with_udf_column(
        df, "text", lambda *args: repr(args), ["text", "n"], "string"
    )
    assert_rows_equal(result_df, [("('a', 2)", 2), ("(None, None)", None)])


def test_with_predictions_accepts_numpy_array_and_converts_nan_to_null(spark):
    df = create_local_df(spark, [(4.0,), (None,)], "x double")
    scored_df = user_code.with_predictions(
        df, "y", lambda batch: np.sqrt(batch["x"].to_numpy()), ["x"]
    )
    assert_rows_equal(scored_df, [(4.0, 2.0), (None, None)])


def test_with_predictions_raises_on_length_mismatch(spark):
    with pytest.raises(Exception, match="2 predictions for 1 rows"):
        user_code.with_predictions(
            spark.range(1), "y", lambda batch: [1.0, 2.0], ["id"]
        ).collect()


def test_csv_records_are_parsed_using_file_header(spark):
    header = "Total_Amount,other,tpep_dropoff_datetime,tpep_pickup_datetime,total_amount,passenger_count"
    # Synthetic lines: valid, malformed, truncated and blank.
    lines = [
        ".70,x,,2021-03-14 02:30:00,9,1.0",
        "1e3,x,,2021-02-30 00:00:00,9,2",
        "5",
        "  ",
    ]
    parsed_df = csv_text(spark, header, lines).typed(YELLOW)
    assert_rows_equal(
        parsed_df.select(
            "line_id", "total_amount", YELLOW.pickup, "passenger_count", "vendorid"
        ),
        [
            (0, 0.7, at("2021-03-14 02:30"), 1, None),
            (1, None, None, 2, None),
            (2, 5.0, None, None, None),
        ],
    )


def test_rejected_record_reports_first_malformed_field(spark, tmp_path):
    # The malformed records are synthetic.
    lines = [
        record(),
        record(trip_distance="far", total_amount="1.234"),
        record() + ",",
        record(vendorid="+1"),
    ]
    rejected_df, accepted_by_feed = csv_text(spark, csv_header(), lines).sort_out(
        str(tmp_path / "records")
    )
    assert_rows_equal(
        rejected_df[["line_id", "reason", "column_name", "field_text"]],
        [
            (1, "malformed_field", "trip_distance", "far"),
            (2, "field_count", None, None),
            (3, "malformed_field", "vendorid", "+1"),
        ],
    )
    assert_rows_equal(accepted_by_feed["yellow"][["line_id"]], [(0,)])
