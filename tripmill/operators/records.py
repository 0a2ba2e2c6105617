"""Validate and parse trip CSV records against each file's own header.

Spark's CSV reader applies one schema to every file by position, but these files reorder, add and drop
columns from month to month. Each header is therefore resolved once, and every line is joined with its
file's header metadata. Every comma is a delimiter; there is no quoting or trimming.

Nearly all lines pass a single whole-line regex (the fast path); only the rest are validated field by field.
That uses array functions, as one expression per column would generate a method too long for the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.feeds import ALL_FEEDS, PERIOD_COLUMNS, Feed
from tripmill.functions.fields import (
    is_malformed_sql,
    has_valid_leading_fields_sql,
    cast_field_sql,
)
from tripmill.functions.values import ascii_lower
from tripmill.operators.joins import join_lookup

REJECTED = "rejected"
IS_RECORD = "ltrim(line_text) <> ''"
MATCHES_HEADER_WIDTH = (
    "octet_length(line_text) - octet_length(replace(line_text, ',')) + 1 = header_width"
)


def _array_sql(values: Iterable[str]) -> str:
    return f"array({', '.join(map(repr, values))})"


def _case_by_service_sql(build_sql: Callable[[Feed], str], default_sql: str) -> str:
    cases = " ".join(
        f"WHEN '{feed.service}' THEN {build_sql(feed)}" for feed in ALL_FEEDS
    )
    return f"CASE service_type {cases} ELSE {default_sql} END"


_MATCHES_DECLARED_TYPES = _case_by_service_sql(
    lambda feed: has_valid_leading_fields_sql("line_text", feed.type_names), "false"
)
_WELL_FORMED_FAST_PATH = f"usual_layout AND {_MATCHES_DECLARED_TYPES}"


def split_header(header: Column) -> Column:
    """Split a header into column names. An empty header yields an empty array."""
    return F.when(header == "", F.array()).otherwise(F.split(header, ","))


def get_declared_column(feed: Feed, name: str) -> Column:
    """Extract and cast one of the feed's columns from a valid record produced by ``CsvText.split``."""
    return F.expr(
        cast_field_sql(
            f"get(fields, get(places, {feed.columns.index(name)}))",
            feed.schema[name].dataType,
        )
    )


def with_header_metadata(files: DataFrame) -> DataFrame:
    """Add metadata columns derived from each file's header.

    - ``header_names`` and ``header_width``: the lowercased column names and their count.
    - ``declared``: the columns in the schema of the file's service.
    - ``readable``: whether the header has both the pickup and dropoff timestamp columns.
    - ``places``: the 0-based field index of each declared column, or -1. Duplicate names use the first occurrence.
    - ``field_types``: the expected type of each field, or null if the field is ignored.
    - ``usual_layout``: whether the leading fields have the declared types in the declared order.
    """
    timestamp_cols_sql = _case_by_service_sql(
        lambda feed: _array_sql([feed.pickup, feed.dropoff]), "array()"
    )
    types_sql = _case_by_service_sql(
        lambda feed: _array_sql(feed.type_names), "array()"
    )
    headers_df = files.withColumns(
        {
            "header_names": split_header(ascii_lower("header_line")),
            "declared": F.expr(
                _case_by_service_sql(lambda feed: _array_sql(feed.columns), "array()")
            ),
        }
    )
    return headers_df.selectExpr(
        "*",
        "size(header_names) AS header_width",
        f"size(array_intersect(header_names, {timestamp_cols_sql})) = 2 AS readable",
        "transform(declared, name -> int(array_position(header_names, name)) - 1) AS places",
        f"transform(header_names, (name, at) -> get({types_sql}, int(array_position(places, at)) - 1)) AS field_types",
        f"slice(field_types, 1, size(declared)) <=> {types_sql} AS usual_layout",
    )


@dataclass(frozen=True)
class CsvText:
    """CSV files represented as two DataFrames, so that a file of any size is distributed across tasks.

    ``files`` has ``file_id``, the service and period, and ``header_line``. ``lines`` has ``file_id``, ``line_text``
    and a ``line_id`` that increases in file order. Blank lines and lines from unlisted files are not records.
    """

    files: DataFrame
    lines: DataFrame

    @cached_property
    def described_files(self) -> DataFrame:
        return with_header_metadata(self.files)

    def only(self, file_ids: Iterable[int]) -> CsvText:
        file_filter = F.expr(
            f"file_id IN ({', '.join(f'{file_id:d}' for file_id in file_ids) or 'NULL'})"
        )
        return CsvText(self.files.filter(file_filter), self.lines.filter(file_filter))

    def records(self) -> DataFrame:
        """Return the ``file_id``, ``line_id`` and ``line_text`` of every record."""
        return join_lookup(
            self.lines.filter(IS_RECORD), self.files, ["file_id"], "left_semi"
        )

    def counted_files(self) -> DataFrame:
        """Return each file with its header metadata and ``record_count``."""
        counts = (
            self.lines.filter(IS_RECORD)
            .groupBy("file_id")
            .agg(F.count("*").alias("record_count"))
        )
        return self.described_files.join(counts, "file_id", "left").fillna(
            0, ["record_count"]
        )

    def split(self) -> DataFrame:
        """Join each record with its file's metadata and split it into ``fields``."""
        joined_df = join_lookup(
            self.lines.filter(IS_RECORD), self.described_files, ["file_id"], "inner"
        )
        return joined_df.withColumn("fields", F.split("line_text", ","))

    def _judged(self) -> DataFrame:
        """Return split records with a rejection ``reason``, if any, and the first malformed field index, ``fault``."""
        malformed_flags_sql = f"zip_with(fields, field_types, (field, kind) -> {is_malformed_sql('field', 'kind')})"
        return self.split().selectExpr(
            "*",
            f"IF({_WELL_FORMED_FAST_PATH}, 0, int(array_position({malformed_flags_sql}, true))) - 1 AS fault",
            f"""
            CASE
                WHEN NOT readable THEN 'unreadable_file'
                WHEN NOT {MATCHES_HEADER_WIDTH} THEN 'field_count'
                WHEN fault >= 0 THEN 'malformed_field'
            END AS reason
            """,
        )

    def sort_out(self, path: str, *also: str) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Return the rejected records and each service's valid, typed records, scanning the lines only once.

        Rejected records include the reason, the first malformed field, and the file columns in ``also``. Records are
        written to the new directory ``path``, partitioned by outcome, so each result reads only its own partition.
        """
        validated_df = self._judged().selectExpr(
            "line_id",
            "file_id",
            "reason",
            "IF(reason = 'malformed_field', get(header_names, fault), NULL) AS column_name",
            "IF(reason = 'malformed_field', get(fields, fault), NULL) AS field_text",
            "line_text",
            *also,
            f"IF(reason IS NULL, service_type, '{REJECTED}') AS outlet",
        )
        validated_df.write.partitionBy("outlet").parquet(path)
        staged_df = validated_df.sparkSession.read.schema(validated_df.schema).parquet(
            path
        )

        def read_partition(name: str) -> DataFrame:
            return staged_df.filter(F.col("outlet") == name).drop("outlet")

        def read_valid_records(feed: Feed) -> DataFrame:
            lines = read_partition(feed.service).select(
                "file_id", "line_id", "line_text"
            )
            return CsvText(self.files, lines).typed(feed, checked=True)

        return read_partition(REJECTED), {
            feed.service: read_valid_records(feed) for feed in ALL_FEEDS
        }

    def checked_files(self, flag_condition: Column | None = None) -> DataFrame:
        """Return each file with ``readable``, ``record_count``, ``bad_records`` and ``first_bad_line_id``.

        In the same pass, ``flagged_records`` counts matches of ``flag_condition``, a predicate on ``split`` columns.
        """
        counts = (
            self._judged()
            .withColumn(
                "flagged", F.lit(False) if flag_condition is None else flag_condition
            )
            .selectExpr(
                "file_id", "flagged", "IF(reason IS NULL, NULL, line_id) AS bad_line_id"
            )
            .groupBy("file_id")
            .agg(
                F.count("*").alias("record_count"),
                F.count("bad_line_id").alias("bad_records"),
                F.min("bad_line_id").alias("first_bad_line_id"),
                F.count_if("flagged").alias("flagged_records"),
            )
        )
        files = self.described_files.select(*self.files.columns, "readable")
        return files.join(counts, "file_id", "left").fillna(
            0, ["record_count", "bad_records", "flagged_records"]
        )

    def typed(
        self, feed: Feed, checked: bool = False, also: Sequence[Column] = ()
    ) -> DataFrame:
        """Parse the feed's records into its declared schema, plus the period columns, ``file_id`` and ``line_id``.

        Empty, missing or malformed fields become null. ``checked`` skips validation and assumes none is malformed.
        ``also`` lists extra columns to compute from the output of ``split``.
        """
        field_sql = "get(fields, place)"
        fast_path_sql = (
            f"transform(places, place -> IF({field_sql} = '', NULL, {field_sql}))"
        )
        is_invalid_sql = f"{field_sql} = '' OR {is_malformed_sql(field_sql, 'get(field_types, place)')}"
        slow_path_sql = (
            f"transform(places, place -> IF({is_invalid_sql}, NULL, {field_sql}))"
        )
        cast_exprs = [
            f"{cast_field_sql(f'get(texts, {index})', column.dataType)} AS {column.name}"
            for index, column in enumerate(feed.schema)
        ]
        return (
            CsvText(
                self.files.filter(F.col("service_type") == feed.service), self.lines
            )
            .split()
            .withColumn(
                "texts",
                F.expr(
                    fast_path_sql
                    if checked
                    else f"IF({_WELL_FORMED_FAST_PATH}, {fast_path_sql}, {slow_path_sql})"
                ),
            )
            .select(
                *map(F.expr, cast_exprs), *also, *PERIOD_COLUMNS, "file_id", "line_id"
            )
        )
