"""Tests that each query with an equivalent SQL statement returns the same result as that statement."""

import pytest

from tests.support import assert_matches_statement
from tillstream.plans.registry import discover_queries
from tillstream.plans.statements import get_sql_statement

QUERIES_WITH_SQL = [
    query for query in discover_queries().values() if get_sql_statement(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql_statement(spark, data_dir, query):
    assert_matches_statement(query(spark, data_dir), data_dir, get_sql_statement(query))
