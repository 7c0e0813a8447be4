"""Each query that has a SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from stormgrid.plans import jobs
from stormgrid.sql_catalog import query_sql
from tests.compare import assert_same_rows, duck_rows, duckdb_views, spark_rows
from tests.conftest import data_dir

STATEMENTS = query_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, name, scale):
    root = data_dir(scale)
    expected = duck_rows(duckdb_views(root), STATEMENTS[name])
    got = spark_rows(getattr(jobs, name)(spark, root))
    assert_same_rows(got, expected)
