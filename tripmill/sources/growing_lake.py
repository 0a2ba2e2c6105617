"""A lake with schema evolution, which preserves undeclared columns from published files.

Each month stores an *added* column in the narrowest type that fits its values, and the service's common type is
resolved at read time. A later load can therefore add or widen a column without rewriting earlier months, and the
result is independent of load order.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from tripmill.feeds import PERIOD_COLUMNS, Delivery, Feed
from tripmill.frames import union_all
from tripmill.sources.lake import Lake

# Map column holding the raw text of numbers that Spark formats differently, in case their column widens to string.
ORIGINAL_NAMES_KEY = "%spellings"
RESERVED_NAMES = (*PERIOD_COLUMNS, "file_id", "line_id", "_metadata")


def encode_column_name(header_name: str) -> str:
    """Convert a header to a portable column name.

    Percent-encodes the first character of a reserved name, or any characters outside ``[a-z0-9_]`` in other names.
    """
    escape_pattern = "^." if header_name in RESERVED_NAMES else "[^a-z0-9_]"
    return re.sub(
        escape_pattern,
        lambda match: "".join(f"%{byte:02x}" for byte in match[0].encode()),
        header_name,
    )


def decode_column_name(encoded_name: str) -> str:
    return unquote(encoded_name)


def _common_type(types: Collection[DataType]) -> DataType:
    if len(types) == 1:
        return next(iter(types))
    return DoubleType() if set(types) == {LongType(), DoubleType()} else StringType()


class EvolvingSchemaLake(Lake):
    """Reads a service's declared columns, then the delivery columns, then its added columns in alphabetical order."""

    def _read(self, feed: Feed, deliveries: Sequence[Delivery]) -> DataFrame:
        group_dfs = [self.scan(*group) for group in self.schema_groups(deliveries)]
        if not group_dfs:
            return self.read(feed, [])
        declared_columns = feed.delivered_schema.names
        added_columns = sorted(
            {name for df in group_dfs for name in df.columns}
            - {*declared_columns, ORIGINAL_NAMES_KEY}
        )

        def resolve_type(name: str) -> DataType:
            dfs_with_column = [df for df in group_dfs if name in df.columns]
            string_dfs = [
                df.select(name)
                for df in dfs_with_column
                if df.schema[name].dataType == StringType()
            ]
            types = {df.schema[name].dataType for df in dfs_with_column}
            # A month stores an all-null column as string, which must not widen the type of the other months.
            if (
                string_dfs
                and len(types) > 1
                and union_all(string_dfs).dropna().isEmpty()
            ):
                types.remove(StringType())
            return _common_type(types)

        def widen_column(df: DataFrame, name: str, target_type: DataType) -> Column:
            if name not in df.columns:
                return F.lit(None).cast(target_type)
            value = F.col(name).cast(target_type)
            use_raw_text = (
                target_type == StringType() and ORIGINAL_NAMES_KEY in df.columns
            )
            return (
                F.coalesce(F.col(ORIGINAL_NAMES_KEY)[name], value)
                if use_raw_text
                else value
            )

        types = {name: resolve_type(name) for name in added_columns}
        return union_all(
            df.select(
                *declared_columns,
                *(
                    widen_column(df, name, target_type).alias(name)
                    for name, target_type in types.items()
                ),
            )
            for df in group_dfs
        )
