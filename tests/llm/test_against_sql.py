"""Check queries that can be expressed in SQL against their reference SQL."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql
from tripmill.crosscheck import statement
from tripmill.llm import queries


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "repeated_passages", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, small_tables, name):
    assert_matches_sql(
        getattr(queries, name)(spark, small_tables),
        small_tables,
        statement("tripmill.llm", name),
    )
