"""Restated standings match a full recomputation while shuffling few rows."""

import pytest

from leaguetally.jobs.corrections import diff_standings
from leaguetally.operators import joins
from leaguetally.operators.grading import BUCKETED_JOIN_SETTINGS
from leaguetally.operators.standings import STANDINGS_SCHEMA, rank_entries
from leaguetally.session import settings_unless_set
from leaguetally.sources.hosted import read_entries, read_keys
from tests.helpers import assert_same_rows, to_tuples


@pytest.mark.parametrize("settings", [BUCKETED_JOIN_SETTINGS, {}])
def test_sharding_a_league_preserves_ranks(spark, data_dir, monkeypatch, settings):
    entries_df = read_entries(spark, data_dir)
    keys_df = read_keys(spark, data_dir)
    monkeypatch.setattr(joins, "TEAMS_PER_SHARD", 7)
    with settings_unless_set(spark, settings):
        actual = to_tuples(rank_entries(entries_df, keys_df, by_league=True))
    assert_same_rows(actual, rank_entries(entries_df, keys_df))


def test_diff_handles_null_teams_null_scores_and_unmatched_weeks(spark):
    unchanged_rows = [(1, 1, None, None, 3, None), (1, 1, "", "Free", 1, 5.0)]
    old_rows = [
        *unchanged_rows,
        (1, 1, None, "Free", 3, None),
        (1, 2, "Ash", None, 1, None),
    ]
    new_rows = [
        *unchanged_rows,
        (1, 1, None, "Free", 2, 0.0),
        (1, None, "Ash", None, 1, 4.0),
    ]
    assert_same_rows(
        diff_standings(
            *(
                spark.createDataFrame(rows, STANDINGS_SCHEMA)
                for rows in (old_rows, new_rows)
            )
        ),
        [
            (1, 1, None, "Free", None, 0.0, 3, 2),
            (1, 2, "Ash", None, None, None, 1, None),
            (1, None, "Ash", None, None, 4.0, None, 1),
        ],
    )
