"""Expand backfill requests into steps, stopping each request at the first month that fails to load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.feeds import SERVICES
from tripmill.operators.joins import join_lookup

DEFAULT_SERVICE = "yellow"
DEFAULT_MONTHS = (1, 2)


def _with_defaults(requests: DataFrame) -> DataFrame:
    return requests.filter(F.isnotnull("file_year")).select(
        "request_id",
        F.coalesce("color", F.lit(DEFAULT_SERVICE)).alias("service_type"),
        "file_year",
        F.coalesce("month_list", F.lit(list(DEFAULT_MONTHS))).alias("month_list"),
    )


def get_requested_months(requests: DataFrame) -> DataFrame:
    """Return the distinct requested deliveries, excluding those with an invalid service, year or month."""
    return (
        _with_defaults(requests)
        .select(
            "service_type", "file_year", F.explode("month_list").alias("file_month")
        )
        .filter(F.col("service_type").isin(*SERVICES))
        .filter("file_year BETWEEN 0 AND 9999 AND file_month BETWEEN 1 AND 12")
        .distinct()
    )


def build_backfill_steps(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per request and listed month, given each delivery's load ``status`` and ``row_count``.

    A month without an outcome is ``missing``. The first failure is found with array functions on the request
    row, so the requests are never shuffled.
    """
    outcomes_by_year = outcomes.groupBy("service_type", "file_year").agg(
        F.expr(
            "map_from_entries(collect_list((file_month, (status, row_count)))) AS outcomes"
        )
    )
    loaded_flags = F.expr(
        "transform(month_list, month -> outcomes[month].status <=> 'loaded')"
    )
    return (
        join_lookup(
            _with_defaults(requests), outcomes_by_year, ["service_type", "file_year"]
        )
        .withColumn("stop", F.array_position(loaded_flags, False))
        .select("*", F.posexplode("month_list").alias("steps_before", "file_month"))
        .withColumn("reached", F.expr("stop = 0 OR steps_before < stop"))
        .selectExpr(
            "request_id",
            "steps_before + 1 AS step_no",
            "service_type",
            "file_year",
            "file_month",
            "CASE WHEN reached THEN coalesce(outcomes[file_month].status, 'missing') ELSE 'not_run' END AS status",
            "CASE WHEN reached THEN outcomes[file_month].row_count END AS row_count",
        )
    )
