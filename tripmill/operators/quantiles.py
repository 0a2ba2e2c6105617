"""Compute exact quantiles for groups of any size, using bucket selection instead of a full sort.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. Here, the first pass counts
values in narrow magnitude buckets (bands) to find the bucket containing each target rank. Oversized target buckets
are repeatedly split into equal-width sub-buckets between their min and max. The final pass keeps only the target
buckets and ranks their distinct values. Every pass aggregates before it shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripmill.frames import materialise
from tripmill.functions import ColumnOrName, as_column
from tripmill.operators.joins import join_lookup
from tripmill.operators.running import magnitude_bucket

BUCKET_WIDTH = 0.04
MAX_BUCKET_VALUES = 100_000
SPLITS_PER_BUCKET = 1024
BUCKET_COLUMNS = ("_band", "row_count", "value_count", "_low", "_high", "_below")


@dataclass(frozen=True)
class Quantile:
    """A quantile at probability ``share``.

    With interpolation, it lies at 0-based position ``share * (n - 1)``, as in pandas. Otherwise it is the value
    at 1-based position ``ceil(share * n)`` (nearest rank).
    """

    share: float
    interpolated: bool = True

    @property
    def position(self) -> str:
        """SQL for the 1-based, possibly fractional, position among ``value_count`` sorted values."""
        if self.interpolated:
            return f"((value_count - 1) * {self.share!r}D + 1)"
        return f"greatest(bigint(ceil(value_count * {self.share:.12f})), 1)"


MEDIAN = Quantile(0.5)
LOWER_MEDIAN = Quantile(0.5, interpolated=False)


def _contains_position_sql(position: str) -> str:
    """Build a SQL predicate for whether the rank range ``(_rank - _copies, _rank]`` contains an integer position."""
    return f"(_rank - _copies < {position} AND {position} <= _rank)"


def _quantile_sql(quantile: Quantile) -> str:
    position = quantile.position
    lower, upper = (
        f"max(IF({_contains_position_sql(f'{round_fn}({position})')}, _value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return (
        f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
        if quantile.interpolated
        else lower
    )


def _aggregate_buckets(df: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.sum("_copies").alias("_copies"),
        F.count("_value").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _build_initial_buckets(banded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate by magnitude bucket, adding the group's counts and the ``_rank`` of each bucket's last value."""
    rank_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_band"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _aggregate_buckets(banded, *keys, "_band").withColumns(
        {
            "_rank": F.sum("_copies").over(rank_window),
            "row_count": F.sum("_copies").over(group_window),
            "value_count": F.sum(F.expr("IF(_band IS NULL, 0, _copies)")).over(
                group_window
            ),
        }
    )


def _refine_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each bucket into equal-width sub-buckets, each with group counts and the ``_rank`` of its last value."""
    parent_cols = [*keys, "_band", "row_count", "value_count", "_below"]
    sub_bucket = F.expr(
        f"floor(try_divide(_value - _low, _high - _low) * {SPLITS_PER_BUCKET})"
    )
    rank_window = Window.partitionBy(*parent_cols).orderBy("_low")
    return _aggregate_buckets(df, *parent_cols, sub_bucket).withColumn(
        "_rank", F.col("_below") + F.sum("_copies").over(rank_window)
    )


def _select_target_buckets(
    bands: DataFrame, keys: Sequence[str], quantiles: Iterable[Quantile]
) -> tuple[DataFrame, bool]:
    """Materialise the buckets containing a target rank and report if any may have too many distinct values to sort."""
    rank_predicates = [
        _contains_position_sql(f"{round_fn}({q.position})")
        for q in quantiles
        for round_fn in ("floor", "ceil")
    ]
    min_range = (
        MAX_BUCKET_VALUES
        if isinstance(bands.schema["_low"].dataType, IntegralType)
        else 0
    )
    is_oversized_sql = (
        f"_rows > {MAX_BUCKET_VALUES} AND _low < _high AND _high - _low > {min_range}"
    )
    observation = Observation()
    target_buckets = materialise(
        bands.filter(" OR ".join(["value_count = 0", *rank_predicates]))
        .observe(observation, F.expr(f"count_if({is_oversized_sql}) AS crowded"))
        .withColumn("_below", F.expr("_rank - _copies"))
        .select(*keys, *BUCKET_COLUMNS)
    )
    return target_buckets, bool(observation.get["crowded"])


def _within(banded: DataFrame, bands: DataFrame, keys: Sequence[str]) -> DataFrame:
    joined_df = join_lookup(banded, bands, [*keys, "_band"], "inner", null_safe=True)
    return joined_df.filter("_value IS NULL OR _value BETWEEN _low AND _high")


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    quantiles: Mapping[str, Quantile],
    frequency: ColumnOrName | None = None,
) -> DataFrame:
    """Return one row per group with ``row_count``, ``value_count`` (non-null values) and the named quantiles.

    If given, ``frequency`` is the number of times each row counts. Groups with only null values get null
    quantiles. All passes but the last run eagerly, so each is planned with the output size of the previous one.
    """
    weight = F.lit(1) if frequency is None else as_column(frequency)
    banded = rows.select(
        *keys, as_column(value).alias("_value"), weight.alias("_copies")
    ).withColumn("_band", magnitude_bucket("_value", BUCKET_WIDTH))
    bands, needs_split = _select_target_buckets(
        _build_initial_buckets(banded, keys), keys, quantiles.values()
    )
    while needs_split:
        bands, needs_split = _select_target_buckets(
            _refine_buckets(_within(banded, bands, keys), keys),
            keys,
            quantiles.values(),
        )
    group_cols = [*keys, "row_count", "value_count"]
    rank_window = Window.partitionBy(*keys, "_below").orderBy("_value")
    return (
        _within(banded, bands, keys)
        .groupBy(*group_cols, "_below", "_value")
        .agg(F.sum("_copies").alias("_copies"))
        .repartition(*keys)
        .withColumn("_rank", F.col("_below") + F.sum("_copies").over(rank_window))
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(_quantile_sql(quantile)).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )
