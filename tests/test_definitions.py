"""Test that every query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from platewise.definitions import load_sql_definitions
from platewise.registry import discover_entry_points
from tests.comparison import assert_matches_sql

SQL_DEFINITIONS = load_sql_definitions()
QUERIES = discover_entry_points()

# The catalog_load profile SQL discovers a table's columns by unpivoting its rows, so it requires non-empty input.
EMPTY_INPUT_QUERY_NAMES = sorted(SQL_DEFINITIONS.keys() - {"catalog_load"})


@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_matches_sql_on_sample_tables(spark, tiny_dir, name):
    assert_matches_sql(QUERIES[name](spark, tiny_dir), SQL_DEFINITIONS[name], tiny_dir)


@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), SQL_DEFINITIONS[name], awkward_dir
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERY_NAMES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), SQL_DEFINITIONS[name], empty_dir
    )
