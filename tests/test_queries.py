"""Test every query against its SQL definition on edge-case and empty tables."""

import pytest

from airtime.queries import all_queries
from airtime.sql_definitions import load_sql_definitions
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
SQL_DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_DEFINITIONS[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in SQL_DEFINITIONS:
        assert_matches_sql(result_df, SQL_DEFINITIONS[name], empty_dir)
    else:
        assert result_df.collect() == []
