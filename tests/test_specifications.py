"""Tests that each query with a SQL specification returns the same rows as that SQL in DuckDB."""

import pytest

from tests.support import assert_same_rows, data_dir, rows, run_duckdb_query
from wardlight.cli import all_queries
from wardlight.plans.specifications import load_specification, list_specification_names

QUERIES = all_queries()
SPECIFIED_QUERIES = [name for name in list_specification_names() if name in QUERIES]


@pytest.fixture(scope="module")
def results(spark, side_by_side):
    return side_by_side(lambda name: rows(QUERIES[name](spark, data_dir("sf0.01"))))


@pytest.mark.parametrize("name", SPECIFIED_QUERIES)
def test_query_matches_specification(results, name):
    expected = run_duckdb_query(load_specification(name), data_dir("sf0.01"))
    assert expected
    assert_same_rows(results[name].result(), expected)
