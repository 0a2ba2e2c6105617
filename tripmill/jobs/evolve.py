"""Load the raw zone into a lake with schema evolution, adding any undeclared columns found in the source files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tripmill.feeds import (
    DELIVERY_COLUMNS,
    DELIVERY_DDL,
    PERIOD_COLUMNS,
    Delivery,
    Feed,
    Period,
    get_feed,
)
from tripmill.frames import collect_metadata_rows, create_local_df, run_concurrently
from tripmill.functions.fields import PATTERNS_BY_TYPE, full_match_sql, cast_field_sql
from tripmill.functions.money import money_sum
from tripmill.jobs.convert import get_month_statuses, list_raw_files
from tripmill.operators.records import CsvText
from tripmill.sinks.lake import replace_months
from tripmill.sources.csv_files import unpack
from tripmill.sources.growing_lake import (
    ORIGINAL_NAMES_KEY,
    EvolvingSchemaLake,
    decode_column_name,
    encode_column_name,
)
from tripmill.storage import WorkFolder

CANDIDATE_TYPES = (LongType(), DoubleType(), TimestampNTZType())
REPORT_DDL = f"{DELIVERY_DDL}, status string, header_names array<string>, added_columns array<string>"


def _infer_column_types(csv_text: CsvText) -> dict[tuple[Period, str], DataType]:
    """Infer each non-empty undeclared column's type per month: the first candidate matching all values, or string."""
    match_exprs = [
        f"bool_and({full_match_sql('field', PATTERNS_BY_TYPE[data_type.simpleString()])})"
        for data_type in CANDIDATE_TYPES
    ]
    type_matches_df = (
        csv_text.split()
        .withColumn("name", F.explode(F.array_except("header_names", "declared")))
        .withColumn(
            "field", F.expr("get(fields, int(array_position(header_names, name)) - 1)")
        )
        .filter("field <> ''")
        .groupBy(*PERIOD_COLUMNS, "name")
        .agg(*map(F.expr, match_exprs))
    )
    return {
        ((year, month), name): [*CANDIDATE_TYPES, StringType()][
            [*matches, True].index(True)
        ]
        for year, month, name, *matches in collect_metadata_rows(type_matches_df)
    }


def _cast_with_added_columns(
    csv_text: CsvText, feed: Feed, added_types: Mapping[str, DataType]
) -> DataFrame:
    def extract_field(name: str) -> Column:
        index = F.array_position("header_names", name).cast("int") - 1
        return F.nullif(F.get("fields", index), F.lit("")).alias(
            encode_column_name(name)
        )

    df = csv_text.typed(feed, also=[extract_field(name) for name in added_types]).drop(
        "file_id", "line_id"
    )
    if not added_types:
        return df
    cast_columns = {
        encode_column_name(name): F.expr(
            cast_field_sql(f"`{encode_column_name(name)}`", data_type)
        )
        for name, data_type in added_types.items()
    }
    raw_values_if_lossy = [
        F.when(F.col(name) != value.cast("string"), F.col(name))
        for name, value in cast_columns.items()
    ]
    raw_value_map = F.map_from_arrays(
        F.lit(list(cast_columns)), F.array(*raw_values_if_lossy)
    )
    return df.withColumns(
        {
            **cast_columns,
            ORIGINAL_NAMES_KEY: F.map_filter(
                raw_value_map, lambda _, raw_value: raw_value.isNotNull()
            ),
        }
    )


def load_with_schema_evolution(
    spark: SparkSession,
    service: str,
    months: Iterable[Period],
    raw_root: str,
    lake_root: str,
) -> DataFrame:
    """Overwrite months in an ``EvolvingSchemaLake`` with all records from readable files, including undeclared columns.

    Reports each month's ``status``, its ``header_names`` and the ``added_columns`` among them. A ``missing`` or
    ``failed`` month keeps its existing lake data; an ``empty`` month is overwritten with zero rows.
    """
    feed = get_feed(service)
    lake = EvolvingSchemaLake(spark, lake_root)
    deliveries = [Delivery(service, *month) for month in dict.fromkeys(months)]
    files = list_raw_files(spark, raw_root, deliveries)
    with WorkFolder(spark, "evolve") as work_dir:
        csv_text = unpack(spark, files, work_dir)
        statuses = get_month_statuses(deliveries, csv_text)
        headers: dict[Delivery, list[str]] = {
            delivery: []
            for delivery in deliveries
            if statuses[delivery] in ("loaded", "empty")
        }
        for file_id, header_names in collect_metadata_rows(
            csv_text.described_files.select("file_id", "header_names")
        ):
            headers.get(files[file_id].delivery, []).extend(header_names)
        added_columns = {
            delivery: sorted(set(names) - {"", *feed.columns})
            for delivery, names in headers.items()
        }

        inferred_types = _infer_column_types(
            csv_text.only(
                file.file_id for file in files if added_columns.get(file.delivery)
            )
        )
        deliveries_by_schema: dict[tuple, list[Delivery]] = {}
        for delivery, names in added_columns.items():
            added_schema = tuple(
                (name, inferred_types.get((delivery.period, name), StringType()))
                for name in names
            )
            deliveries_by_schema.setdefault(added_schema, []).append(delivery)

        def write_schema_group(added_schema: tuple) -> None:
            group_text = csv_text.only(
                file.file_id
                for file in files
                if file.delivery in deliveries_by_schema[added_schema]
            )
            replace_months(
                lake,
                deliveries_by_schema[added_schema],
                _cast_with_added_columns(group_text, feed, dict(added_schema)),
            )

        run_concurrently(spark, write_schema_group, deliveries_by_schema)
    report_rows = [
        (
            *delivery,
            statuses[delivery],
            headers.get(delivery),
            added_columns.get(delivery),
        )
        for delivery in deliveries
    ]
    return create_local_df(spark, report_rows, REPORT_DDL)


def column_coverage(
    lake: EvolvingSchemaLake, service: str, load_report_df: DataFrame
) -> DataFrame:
    """Report the type, non-null count and sum (doubles only) of each of the service's columns per loaded month."""
    feed = get_feed(service)
    trips_df = lake.read(feed)
    column_stats = [
        F.struct(
            F.lit(decode_column_name(name)).alias("column_name"),
            F.lit(type_name.removesuffix("_ntz")).alias("column_type"),
            F.lit(name not in feed.columns).alias("added"),
            F.count(name).alias("value_count"),
            (
                money_sum(name) if type_name == "double" else F.lit(None).cast("double")
            ).alias("value_sum"),
        )
        for name, type_name in trips_df.drop(*PERIOD_COLUMNS).dtypes
    ]
    monthly_stats_df = trips_df.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("figures")
    )
    return (
        monthly_stats_df.join(
            load_report_df.filter("status = 'loaded'"), list(PERIOD_COLUMNS)
        )
        .select("*", F.inline("figures"))
        .withColumn("in_header", F.array_contains("header_names", F.col("column_name")))
        .select(
            *DELIVERY_COLUMNS,
            "column_name",
            "column_type",
            "added",
            "in_header",
            "row_count",
            "value_count",
            "value_sum",
        )
    )
