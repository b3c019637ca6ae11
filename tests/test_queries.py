"""Check queries with a SQL equivalent against DuckDB on realistic, edge-case and empty data."""

import inspect

import pytest

from flightlab.queries.catalog import QUERIES
from tests.support import assert_matches_sql

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize(
    ("session", "folder"),
    [("spark", "data_dir"), ("spread_out", "awkward_dir"), ("spark", "empty_dir")],
)
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(request, name, session, folder):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)
