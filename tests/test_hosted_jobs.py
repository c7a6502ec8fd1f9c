"""Tests for restart, incremental processing and idempotency of the hosted league jobs."""

from datetime import timedelta

import pytest

from leaguetally.cli import main
from leaguetally.jobs.corrections import merge_key_edits, regrade_after_edits
from leaguetally.jobs.run_log import replay_run_requests, get_history_table
from leaguetally.queries import QUERIES
from tests.helpers import add_rows, assert_same_rows, read_league_files
from tests.made_up import BASE_TIMESTAMP, make_answer_key_row, make_submission


@pytest.fixture
def small(spark, tmp_path):
    """Write a small dataset in which league 1 has answer keys for weeks 1 to 3 and league 2 skips week 2."""
    tables_dir = tmp_path / "tables"
    add_rows(
        tables_dir,
        "submissions",
        [
            make_submission(1, 1, "Ash", q00="Lives"),
            make_submission(2, 1, "Birch", q00="Dies"),
            make_submission(3, 2),
        ],
    )
    add_rows(
        tables_dir,
        "form_headers",
        [{"league_id": 1, "column_index": 5, "header_text": "Keeper (1 Point)"}],
    )
    key_rows = [
        make_answer_key_row(1, "Q00", "Lives"),
        make_answer_key_row(2, "Q00", "Dies", 2.0),
        make_answer_key_row(3, "Q00", "Dies", 3.0),
    ]
    add_rows(
        tables_dir,
        "answer_keys",
        key_rows
        + [make_answer_key_row(week, "Q00", None, league_id=2) for week in (1, 3)],
    )
    return tables_dir


def make_answer_key_edit(
    edit_id: int, day_offset: int, answer: str | None, removed: bool = False
) -> dict:
    return {
        **make_answer_key_row(1, "Q00", answer),
        "edit_id": edit_id,
        "edited_at": BASE_TIMESTAMP + timedelta(days=day_offset),
        "removed": removed,
    }


def make_run_request(run_id: int, week: int | None, day_offset: int) -> dict:
    return {
        "run_id": run_id,
        "league_id": 1,
        "week": week,
        "requested_at": BASE_TIMESTAMP + timedelta(days=day_offset),
    }


def test_requests_overwrite_only_their_own_week_and_only_if_newer(
    spark, small, tmp_path
):
    storage_dir = str(tmp_path / "storage")
    add_rows(
        small,
        "run_requests",
        [
            make_run_request(1, 1, 1),
            make_run_request(2, 3, 2),
            make_run_request(3, None, 3),
            make_run_request(4, 0, 3),
            make_run_request(5, 9, 3),
        ],
    )
    replay_run_requests(spark, str(small), storage_dir)
    replay_run_requests(spark, str(small), storage_dir)
    assert get_history_table(spark, storage_dir).versions() == [0]
    rejected_df = spark.read.parquet(f"{storage_dir}/refused_requests").select(
        "run_id", "reason"
    )
    assert_same_rows(rejected_df, [(3, "no_week"), (4, "week_below_1"), (5, "no_key")])

    add_rows(
        small,
        "run_requests",
        [
            make_run_request(6, 1, 0),
            make_run_request(7, 3, 4),
            make_run_request(8, 2, 5),
        ],
    )
    history_df = replay_run_requests(spark, str(small), storage_dir).filter(
        "team = 'Birch'"
    )
    assert_same_rows(
        history_df.select("week", "rank", "movement", "run_id"),
        [(1, 2, None, 1), (2, 1, 1, 8), (3, 1, 0, 7)],
    )


def test_late_arriving_edit_does_not_restore_deleted_question(spark, small, tmp_path):
    late_batch_dir = tmp_path / "later"
    add_rows(small, "key_edits", [make_answer_key_edit(1, 2, None, removed=True)])
    add_rows(late_batch_dir, "key_edits", [make_answer_key_edit(2, 1, "Dies")])
    add_rows(late_batch_dir, "answer_keys", [])
    merged_df = merge_key_edits(spark, str(small), str(tmp_path / "storage"))
    assert merged_df.count() == 4
    assert_same_rows(
        merge_key_edits(spark, str(late_batch_dir), str(tmp_path / "storage")),
        merged_df,
    )


def test_regrading_is_idempotent(spark, small, tmp_path):
    add_rows(small, "key_edits", [make_answer_key_edit(1, 1, "Dies")] * 2)
    for _ in range(2):
        changes_df = regrade_after_edits(spark, str(small), str(tmp_path / "storage"))
        assert_same_rows(
            changes_df,
            [
                (1, 1, "Ash", "Paying", 1.0, 0.0, 1, 2),
                (1, 1, "Birch", "Paying", 0.0, 1.0, 2, 1),
            ],
        )


def test_cli_lists_and_runs_queries(spark, small, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(
        [
            "query",
            "question_catalog",
            str(small),
            "--storage",
            str(tmp_path / "kept"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        [(1, "Q00", "Keeper (1 Point)", "Keeper", 1)],
    )
    assert list(read_league_files(tmp_path / "kept")) == ["1/questions.csv"]
    with pytest.raises(SystemExit):
        main(["files", str(tmp_path), "0"])
