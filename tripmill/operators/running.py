"""Running totals and row indexes that scale to groups of any size.

A window over a whole group sorts it in one task. To avoid that, each group is split into range buckets: the
bucket totals are aggregated first, and each bucket then accumulates in parallel from its starting offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions import ColumnOrName

ID_BUCKET_BITS = 14


def id_bucket(id_col: ColumnOrName) -> Column:
    """Assign integer ids to buckets of 16,384 consecutive values."""
    return F.shiftright(id_col, ID_BUCKET_BITS)


def magnitude_bucket(value: ColumnOrName, width: float = 0.004) -> Column:
    """Assign values of unknown range to log-scale buckets of relative ``width``, so outliers do not cause skew."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) / width)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket_expr: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each measure, add its inclusive running total as ``name`` and its group total as ``name_overall``.

    ``bucket_expr`` must be non-decreasing in ``order_by`` order. Null keys are grouped like any other value.
    """
    bucketed = df.withColumns({"_slice": bucket_expr, **measures})
    bucket_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        bucketed.groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            "_slice",
            F.lit(True).alias("_opening"),
            *(
                F.sum(name).over(all_buckets).alias(f"{name}_overall")
                for name in measures
            ),
            *(F.sum(name).over(preceding_buckets).alias(name) for name in measures),
        )
    )
    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(F.desc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_columns = [*measures, *(f"{name}_overall" for name in measures)]
    return (
        bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in total_columns})
        .filter(F.isnull("_opening"))
        .drop("_slice", "_opening")
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], id_col: str, name: str = "index"
) -> DataFrame:
    """Add a contiguous 0-based row index within each group, ordered by a unique integer id."""
    numbered = with_running_totals(
        df, keys, [id_col], id_bucket(id_col), {name: F.lit(1)}
    )
    return numbered.withColumn(name, F.col(name) - 1).drop(f"{name}_overall")
