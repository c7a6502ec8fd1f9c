"""Test corpus queries that have a plain SQL equivalent against that SQL run in DuckDB."""

import duckdb
import pytest

from leaguetally.llm import queries
from leaguetally.plain_sql import plain_sql
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "name",
    [
        "archived_pages",
        "near_duplicate_groups",
        "url_verdicts",
        "benchmark_contamination",
        "nearest_embeddings",
    ],
)
def test_query_matches_reference_sql(spark, given_data, name):
    input_dir = given_data / "sf0.001"
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{input_dir / table}.parquet'"
            )
        expected = connection.sql(plain_sql(name))
        actual = connection.from_arrow(
            getattr(queries, name)(spark, str(input_dir)).toArrow()
        )
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        assert_same_rows(actual.fetchall(), expected.fetchall())
