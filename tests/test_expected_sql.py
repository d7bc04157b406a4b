"""Tests that each built-in query matches its reference SQL, where available."""

import pytest

from tests.support import assert_matches_sql
from triptych.plans.expected import expected_sql
from triptych.plans.registry import BUILTIN_QUERIES


@pytest.mark.parametrize(
    "name", [name for name, query in BUILTIN_QUERIES.items() if expected_sql(query)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = BUILTIN_QUERIES[name]
    assert_matches_sql(query(spark, data_dir), data_dir, expected_sql(query))
