"""Test that each query with a SQL spec matches DuckDB's result for that spec."""

import pytest

from aerostrata.queries import find_queries
from aerostrata.sql_specs import has_sql_spec, sql_spec
from tests.comparison import assert_matches_sql

_QUERIES = find_queries()
_ORDERED_QUERY_PREFIXES = ("chart_", "metric_", "dashboard_top_")


@pytest.mark.parametrize("name", [name for name in _QUERIES if has_sql_spec(name)])
def test_query_matches_sql_spec(spark, rough_dir, name):
    result = _QUERIES[name](spark, rough_dir)
    assert_matches_sql(
        result,
        sql_spec(name),
        rough_dir,
        ordered=name.startswith(_ORDERED_QUERY_PREFIXES),
    )
