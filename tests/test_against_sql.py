"""Check that each query with a SQL equivalent returns the same columns, types and rows as that SQL in DuckDB."""

from __future__ import annotations

from importlib import import_module
from importlib.resources import files

import pytest

from tests.comparison import assert_matches_sql
from tripmill.crosscheck import statement
from tripmill.jobs.queries import revenue_report_to_parquet

SQL_QUERIES = sorted(
    (package, entry.name.removesuffix(".sql"))
    for package in ("tripmill.reports", "tripmill.quality", "tripmill.jobs")
    for entry in files(package).joinpath("sql").iterdir()
)


@pytest.mark.parametrize(
    ("package", "name"), SQL_QUERIES, ids=[name for _, name in SQL_QUERIES]
)
def test_query_matches_reference_sql(spark, odd_tables, package, name):
    query = getattr(import_module(f"{package}.queries"), name)
    assert_matches_sql(query(spark, odd_tables), odd_tables, statement(package, name))
