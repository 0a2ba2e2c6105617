"""Row-level cleaning applied before a load.

Dropping zero passenger counts and filling missing ones are separate policies. Filling before dropping
would also discard every trip whose count is unknown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tripmill.functions.values import is_missing, null_safe_isin
from tripmill.functions.wallclock import parse_timestamp


def parse_timestamps(
    df: DataFrame, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Convert the given string or timestamp columns to ``timestamp_ntz``, replacing the originals."""

    def to_ntz(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        return (
            parse_timestamp(name, strict)
            if is_string
            else F.col(name).cast("timestamp_ntz")
        )

    return df.withColumns({name: to_ntz(name) for name in columns}) if columns else df


def has_zero_passengers() -> Column:
    return null_safe_isin("passenger_count", [0])


def drop_zero_passengers(trips: DataFrame) -> DataFrame:
    """Drop trips with a passenger count of 0. Trips with a missing count are kept."""
    return trips.filter(~has_zero_passengers())


def fill_missing_passengers(trips: DataFrame) -> DataFrame:
    """Fill null or NaN passenger counts with 0. Other columns are unchanged."""
    return trips.fillna({"passenger_count": 0})


def _cast_column(source_field: StructField, target_type: DataType) -> Column:
    value = F.col(source_field.name)
    if source_field.dataType == target_type:
        return value
    is_empty = (
        value == ""
        if isinstance(source_field.dataType, StringType)
        else is_missing(value, source_field.dataType)
    )
    if isinstance(target_type, IntegralType) and not isinstance(
        source_field.dataType, IntegralType
    ):
        number = (
            value.cast("decimal(38, 9)")
            if isinstance(source_field.dataType, StringType)
            else value
        )
        cast_error = F.raise_error(
            F.concat(F.lit(f"{source_field.name} is not a whole number: "), value)
        )
        value = F.when(number == F.floor(number), number).otherwise(cast_error)
    return F.when(~is_empty, value.cast(target_type))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, resolving names case-insensitively.

    Missing columns are filled with null. Empty strings and NaN also become null when the type changes, because
    schema inference represents missing numeric values that way. A value that cannot be cast raises an error.
    """
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(target: StructField) -> Column:
        source = source_fields.get(target.name.lower())
        return (
            F.lit(None).cast(target.dataType)
            if source is None
            else _cast_column(source, target.dataType)
        )

    if {(target.name, target.dataType) for target in schema} <= {
        (field.name, field.dataType) for field in df.schema
    }:
        return df.selectExpr(*(f"`{name}`" for name in schema.names))
    return df.select(*(conform_column(target).alias(target.name) for target in schema))
