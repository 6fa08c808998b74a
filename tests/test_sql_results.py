"""Test that queries return the same rows and columns as their reference SQL run in DuckDB."""

import duckdb
import pytest

from tests.catalog import SQL
from tests.odd_rows import SCHEMAS
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(result, data_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(SQL[name])
        assert result.column_names == expected.columns
        assert_same_rows(collect_rows(result), expected.fetchall())
