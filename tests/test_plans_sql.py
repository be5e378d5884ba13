"""Test that each query exactly matches the result of its DuckDB reference SQL, if it has any."""

import importlib
import importlib.util

import pytest

from roadcast.plans import catalog
from tests.support import assert_rows_equal

QUERIES = catalog.queries()


def get_sql_statement(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_query_matches_reference_sql(spark, data_dir, duck, name):
    actual = QUERIES[name](spark, data_dir)
    expected = duck.sql(get_sql_statement(name))
    assert actual.columns == expected.columns
    assert len(expected) > 0
    assert_rows_equal(actual, expected)
