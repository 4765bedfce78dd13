"""Compare every query that has reference SQL against DuckDB's result on the same tables."""

import pytest

from edgeflow.queries.catalog import all_queries, get_reference_sql
from tests.helpers import DATASETS, assert_same_rows

REFERENCE_SQL = {
    name: get_reference_sql(query)
    for name, query in all_queries().items()
    if get_reference_sql(query)
}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(name, result, tables):
    expected = tables.sql(REFERENCE_SQL[name])
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
