"""Physical plan tests for column pruning, predicate pushdown, and scan and shuffle counts."""

from __future__ import annotations

import re

import pytest

from tests.builders import make_arrow_table, make_trip, write_month, yellow
from tripmill.feeds import YELLOW
from tripmill.operators.harmonise import TaggedFeed, harmonise
from tripmill.quality import queries as quality
from tripmill.reports import queries as reports
from tripmill.reports.monthly import monthly_revenue
from tripmill.sources.patterns import read_shared_columns
from tripmill.sources.tables import Tables


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(query) -> str:
        query(spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        reports.monthly_revenue,
        reports.hourly_zone_revenue,
        reports.year_over_year_revenue,
        quality.missing_and_zero_audit,
        quality.repeated_trips,
        quality.refund_matching,
    ],
)
def test_one_scan_per_feed_and_one_shuffle_of_partial_aggregates(plan_of, query):
    plan = plan_of(query)
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (2, 1)
    assert "partial_" in plan and "Python" not in plan


def test_monthly_revenue_prunes_each_feed_to_twelve_columns(plan_of):
    assert [
        schema.count(":")
        for schema in re.findall("ReadSchema: (.*)", plan_of(reports.monthly_revenue))
    ] == [12, 12]


def test_schema_drift_needs_one_scan_per_schema_and_one_shuffle(plan_of, tmp_path):
    table = make_arrow_table(YELLOW, [make_trip()])
    for month in (1, 2, 3, 4):
        write_month(
            tmp_path,
            yellow(month),
            table if month % 2 else table.set_column(0, "vendorid", [[1.0]]),
        )

    def build_report(spark, _):
        df = read_shared_columns(spark, YELLOW, f"{tmp_path}/pq/yellow/*/*")
        return monthly_revenue(harmonise([TaggedFeed.of(YELLOW, df)]))

    plan = plan_of(build_report)
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (2, 1)


def test_service_comparison_scans_each_feed_once(plan_of):
    assert (
        count_plan_nodes(plan_of(reports.green_vs_yellow_revenue), "Scan parquet") == 2
    )


def test_period_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of(
        lambda spark, tables_dir: Tables(spark, tables_dir).read(
            YELLOW, [(2021, 1), (2021, 2)]
        )
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(file_year,2021\).*In\(file_month", plan
    )


@pytest.mark.parametrize(
    "query", [quality.fetch_retry_outcomes, reports.top_zones_per_month]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        quality.chunk_load_reconciliation,
        quality.redundant_fetches,
        reports.peak_concurrent_trips,
        reports.route_matrix,
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_or_single_partition(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan_of(query))
