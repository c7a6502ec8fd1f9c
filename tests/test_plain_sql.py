"""Test that queries expressible in plain SQL return the same rows as their reference SQL."""

from pathlib import Path

import pytest

import leaguetally
from leaguetally.operators import joins
from leaguetally.plain_sql import plain_sql
from leaguetally.queries import QUERIES
from tests.helpers import assert_same_rows

QUERIES_WITH_SQL = {
    path.stem for path in Path(leaguetally.__file__).parent.rglob("*.sql")
} & set(QUERIES)

# Queries that return the same rows as another query, via a storage round trip or an alternative implementation.
EQUIVALENT_QUERIES = {
    "stored_form_records": "read_form_exports",
    "stored_export_responses": "reshape_form_exports",
    "stored_previous_results": "read_previous_results",
    "stored_hosted_responses": "reshape_responses",
    "stored_detail": "newest_detail",
    "season_responses": "reshape_responses",
    "totals_in_order": "newest_totals",
}
ORDERED_QUERIES = {"totals_in_order", "catalog_in_order"}


@pytest.mark.parametrize("name", ["audit_sample", "submission_times", "stream_regrade"])
def test_matches_reference_sql_with_broadcast_disabled(
    spark, data_dir, duck, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(
        QUERIES[name](spark, data_dir), duck.sql(plain_sql(name)).fetchall()
    )
