"""Check that each deterministic query returns the same result as its SQL definition."""

import pytest

from railwait.catalog import discover_queries, load_query_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", sorted(load_query_sql()))
def test_query_matches_sql_definition(spark, name, any_data):
    assert_matches_sql(
        discover_queries()[name](spark, any_data), load_query_sql()[name], any_data
    )
