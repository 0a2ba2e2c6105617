"""Predicates and scalar expressions with explicit null handling."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from tripmill.functions import ColumnOrName, as_column


def is_missing(column: ColumnOrName, data_type: DataType) -> Column:
    """Return true for null, or for NaN in a floating-point column. Empty strings do not count as missing."""
    is_null = F.isnull(column)
    return (
        is_null | F.isnan(column)
        if isinstance(data_type, DoubleType | FloatType)
        else is_null
    )


def is_true(condition: Column) -> Column:
    """Treat a null condition as false so that it can be negated safely."""
    return condition.eqNullSafe(True)


def null_safe_isin(column: ColumnOrName, values: Sequence) -> Column:
    """Test membership like ``isin``, but return false instead of null for null input."""
    return is_true(as_column(column).isin(*values))


def array_sum(column: ColumnOrName) -> Column:
    """Sum an array as a bigint. Returns 0 for an empty array, and null if the array or any element is null."""
    return F.aggregate(column, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def ascii_lower(column: ColumnOrName) -> Column:
    """Lowercase A-Z only; ``lower`` would also map Unicode look-alikes such as the Kelvin sign to ASCII."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform integer division that is exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))
