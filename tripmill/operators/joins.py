"""Broadcast lookup joins and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the optimizer's size estimate is at most ``max_bytes``.

    The estimate is the file size for file-backed tables, and a very large default when the size is unknown.
    """
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= max_bytes
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large DataFrame with a lookup table, broadcasting the lookup to avoid a shuffle if it is small enough.

    Otherwise, fall back to a shuffle join. Adaptive query execution then splits skewed keys across tasks, or
    switches to a broadcast join if the lookup is much smaller than estimated.
    """
    right_df = (
        F.broadcast(lookup_df)
        if fits_broadcast(lookup_df, max_broadcast_bytes)
        else lookup_df
    )
    return (
        join_null_safe(df, right_df, keys, how)
        if null_safe
        else df.join(right_df, list(keys), how)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each join key column appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())
