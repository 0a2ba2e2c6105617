"""Exact and approximate profiles of numeric columns, and distribution drift between deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType

from tripmill.feeds import DELIVERY_COLUMNS, PERIOD_COLUMNS
from tripmill.frames import summarise_with_persistence, union_all
from tripmill.operators.harmonise import TaggedFeed
from tripmill.operators.joins import join_lookup
from tripmill.operators.quantiles import Quantile, exact_quantiles
from tripmill.operators.running import magnitude_bucket, with_running_totals

PROFILE_KEYS = ("service_type", "column_name")


def _aggregate_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Unpivot the columns into ``value``, a double with NaN replaced by null, and aggregate each separately.

    ``column_name`` is added after the aggregation, because grouping by column index takes half the time.
    """
    values_sql = ", ".join(f"nanvl(double(`{name}`), NULL)" for name in columns)
    id_columns = [key for key in keys if key != "value"]
    return (
        df.selectExpr(
            *id_columns,
            f"posexplode(CAST(array({values_sql}) AS array<double>)) AS (column_no, value)",
        )
        .groupBy("column_no", *keys)
        .agg(*agg_exprs)
        .withColumn(
            "column_name",
            F.get(F.lit(list(columns)).cast("array<string>"), "column_no"),
        )
        .drop("column_no")
    )


def _aggregate_feed_columns(
    feeds: Sequence[TaggedFeed],
    data_type: type[DataType],
    keys: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Apply ``_aggregate_columns`` to each feed's columns of the given type, excluding the period columns.

    An all-null row is appended to each feed so that the columns of an empty feed still appear.
    """

    def aggregate_feed(feed: TaggedFeed) -> DataFrame:
        columns = [
            field.name
            for field in feed.rows.drop(*PERIOD_COLUMNS).schema
            if isinstance(field.dataType, data_type)
        ]
        null_row = feed.rows.sparkSession.range(0, 1, 1, 1).selectExpr(
            *["NULL"] * len(feed.rows.columns)
        )
        aggregated = _aggregate_columns(
            feed.rows.union(null_row), columns, keys, *agg_exprs
        )
        return aggregated.withColumn("service_type", F.lit(feed.service))

    return union_all(map(aggregate_feed, feeds))


def numeric_profile(feeds: Sequence[TaggedFeed]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of every numeric column, matching pandas.

    The feeds are scanned once into persisted value counts, from which every statistic is derived.
    """
    return summarise_with_persistence(
        _aggregate_feed_columns(
            feeds, NumericType, ["value"], F.count("*").alias("copies")
        ),
        _compute_profile,
    )


def _compute_profile(counts: DataFrame) -> DataFrame:
    probabilities = {"min": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max": 1.0}
    quantile_specs = {
        name: Quantile(probability) for name, probability in probabilities.items()
    }
    quantiles = exact_quantiles(counts, PROFILE_KEYS, "value", quantile_specs, "copies")
    # Centre values on the median to avoid catastrophic cancellation when computing the variance.
    return (
        counts.join(quantiles, list(PROFILE_KEYS))
        .groupBy(*PROFILE_KEYS, "value_count", *probabilities)
        .agg(
            F.expr("sum(copies * (value - p50)) AS excess"),
            F.expr("sum(copies * pow(value - p50, 2)) AS squares"),
        )
        .selectExpr(
            *PROFILE_KEYS,
            "value_count AS count",
            "p50 + try_divide(excess, value_count) AS mean",
            "IF(value_count > 1, sqrt((squares - excess * excess / value_count) / (value_count - 1)), NULL) AS std",
            *probabilities,
        )
    )


def describe(df: DataFrame) -> DataFrame:
    """Return the numeric profile of an arbitrary DataFrame."""
    return numeric_profile([TaggedFeed(df, "any")]).drop("service_type")


def approx_numeric_profile(
    feeds: Sequence[TaggedFeed], accuracy: int = 5000
) -> DataFrame:
    """Profile floating-point columns: exact count, min and max, and quantiles within ``1 / accuracy`` rank error."""
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    agg_exprs = [
        F.count("value").alias("count"),
        F.min("value").alias("min"),
        F.percentile_approx("value", list(probabilities.values()), accuracy).alias(
            "at"
        ),
        F.max("value").alias("max"),
    ]
    quantile_exprs = [
        f"at[{index}] AS {name}" for index, name in enumerate(probabilities)
    ]
    summaries = _aggregate_feed_columns(feeds, FractionalType, [], *agg_exprs)
    return summaries.selectExpr(*PROFILE_KEYS, "count", "min", *quantile_exprs, "max")


def compute_distribution_drift(
    trips: DataFrame, columns: Sequence[str] = ("fare_amount", "trip_distance")
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each delivery's values and the previous delivery's.

    Each delivery's value counts are used twice: as its own distribution and as the next delivery's baseline.
    """
    value_counts = _aggregate_columns(
        trips, columns, [*DELIVERY_COLUMNS, "value"], F.count("*").alias("copies")
    )
    return summarise_with_persistence(
        value_counts.filter("value IS NOT NULL"), _compute_ks_distance
    )


def _compute_ks_distance(counts: DataFrame) -> DataFrame:
    keys = [*DELIVERY_COLUMNS, "column_name"]
    period_window = Window.partitionBy(*PROFILE_KEYS).orderBy(*PERIOD_COLUMNS)
    next_periods = (
        counts.select(*keys)
        .distinct()
        .withColumn("next", F.lead(F.struct(*PERIOD_COLUMNS)).over(period_window))
    )
    aligned_counts = (
        join_lookup(counts, next_periods, keys)
        .selectExpr(
            *PROFILE_KEYS,
            "value",
            "stack(2, file_year, file_month, copies, 0L, next.file_year, next.file_month, 0L, copies)"
            " AS (file_year, file_month, own, earlier)",
        )
        .filter("file_year IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(F.sum("own").alias("own"), F.sum("earlier").alias("earlier"))
    )
    measures = {name: F.col(name) for name in ("own", "earlier")}
    return (
        with_running_totals(
            aligned_counts, keys, ["value"], magnitude_bucket("value"), measures
        )
        .groupBy(*keys)
        .agg(
            F.max("own_overall").alias("value_count"),
            F.expr(
                "max(abs(own / own_overall - try_divide(earlier, earlier_overall))) AS drift"
            ),
        )
    )
