"""Tests that each query with a SQL equivalent returns the same rows as that SQL statement."""

import pytest

from loanbook.plans.catalog import QUERIES
from loanbook.plans.sql import has_statement
from tests.compare import assert_same_rows, collect_dicts, run_sql_query
from tests.documented import DOCUMENTED_SCHEMAS, assert_schema_and_unique_key


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_sql_equivalent(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    rows = collect_dicts(result)
    assert_same_rows(rows, run_sql_query(data_dir, name))
    assert_schema_and_unique_key(result, rows, *DOCUMENTED_SCHEMAS[name])
