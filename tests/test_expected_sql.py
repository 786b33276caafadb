"""Every job with expected-result SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import compare_with_sql, duckdb_tables
from deflator.plans import expected_sql, expected_sql_names
from deflator.plans.registry import JOBS


@pytest.fixture(scope="module")
def small_db(small_tables):
    return duckdb_tables(small_tables)


@pytest.fixture(scope="module")
def odd_db(odd_tables):
    return duckdb_tables(odd_tables)


@pytest.mark.parametrize("name", expected_sql_names())
def test_matches_expected_sql(spark, small_tables, small_db, name):
    problems = compare_with_sql(JOBS[name](spark, small_tables), small_db, expected_sql(name))
    assert not problems, "\n".join(problems)


def test_every_expected_sql_names_a_job():
    assert set(expected_sql_names()) <= set(JOBS)
