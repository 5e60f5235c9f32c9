"""Tests that each named query with a SQL statement returns the same result as that statement."""

import pytest

from riderisk.catalog import discover_named_queries
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in discover_named_queries().items() if query.statement
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_statement(spark, data_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name].run(spark, data_dir),
        QUERIES_WITH_SQL[name].statement,
        data_dir,
    )
