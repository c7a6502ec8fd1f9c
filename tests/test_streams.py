"""Test that streaming results match batch results regardless of arrival order, batching and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leaguetally.operators import joins
from leaguetally.plain_sql import plain_sql
from leaguetally.queries import QUERIES
from leaguetally.sources.hosted import read_entries
from leaguetally.storage.layouts import EntriesByLeague
from leaguetally.streaming.hourly import stream_hourly_entries
from leaguetally.streaming.leaderboard import stream_live_standings
from leaguetally.streaming.workbooks import stream_score_workbooks, unreadable_workbooks
from tests import by_hand
from tests.helpers import add_rows, assert_same_rows
from tests.made_up import make_answer_key_row, make_submission

STREAM_SOURCE_TABLES = {
    "stream_ingest_responses": "submissions",
    "stream_live_standings": "submissions",
    "stream_team_roster": "submissions",
    "stream_hourly_entries": "submissions",
    "stream_regrade": "key_edits",
}


def run_with_restart(
    spark, query, tables: dict, source_table: str, rows: list[dict], folder
):
    """Stream the rows as three files, deleting the second micro-batch's commit so it is replayed on restart."""
    for name in {"submissions", "leagues", "answer_keys", "form_exports"} - {
        source_table
    }:
        add_rows(folder, name, tables[name])
    batch_size = len(rows) // 3
    add_rows(folder, source_table, rows[:batch_size])
    add_rows(folder, source_table, rows[batch_size : 2 * batch_size])
    query(spark, str(folder), str(folder / "storage"), files_per_batch=1)

    (commits_dir,) = folder.glob("storage/checkpoints/*/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)
    add_rows(folder, source_table, rows[2 * batch_size :])
    return query(spark, str(folder), str(folder / "storage"), files_per_batch=1)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    spark, tables, duck, tmp_path, name
):
    rows = tables[STREAM_SOURCE_TABLES[name]]
    result = run_with_restart(
        spark,
        QUERIES[name],
        tables,
        STREAM_SOURCE_TABLES[name],
        random.Random(3).sample(rows, len(rows)),
        tmp_path,
    )
    assert_same_rows(result, duck.sql(plain_sql(name)).fetchall())


def test_uses_latest_readable_workbook_regardless_of_arrival_order(
    spark, tables, tmp_path
):
    uploads = tables["key_workbooks"]
    entries = {
        row["league_id"]: by_hand.parse_export_entries(row["csv_text"])
        for row in tables["form_exports"]
    }
    expected = [
        (league_id, week, *row, workbook_id)
        for (league_id, week), (workbook_id, key_rows) in by_hand.get_workbook_keys(
            uploads
        ).items()
        for row in by_hand.standings(entries.get(league_id, []), key_rows)
    ]
    # The last upload is an empty answer key. Deliver it first: older uploads must not restore that week's results.
    arrivals = [uploads[-1], *random.Random(3).sample(uploads[:-1], len(uploads) - 1)]
    assert_same_rows(
        run_with_restart(
            spark, stream_score_workbooks, tables, "key_workbooks", arrivals, tmp_path
        ),
        expected,
    )
    quarantined = (
        unreadable_workbooks(spark, str(tmp_path / "storage"))
        .read()
        .select("workbook_id")
    )
    assert_same_rows(
        quarantined,
        [
            (row["workbook_id"],)
            for row in uploads
            if by_hand.sheet(row["xlsx_bytes"]) is None
        ],
    )


def test_incremental_batch_writes_only_changed_team_and_cleans_up_scratch(
    spark, tmp_path
):
    add_rows(tmp_path, "answer_keys", [make_answer_key_row(1, "Q00", "Lives")])
    add_rows(
        tmp_path,
        "submissions",
        [make_submission(n, 1, f"Team {n}", q00="Lives") for n in range(500)],
    )
    stream_live_standings(spark, str(tmp_path), str(tmp_path))
    add_rows(tmp_path, "submissions", [make_submission(500, 1, "Team 7", q00="Lives")])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    standings = stream_live_standings(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(
        standings.groupBy("rank", "entries").count(), [(1, 2, 1), (2, 1, 499)]
    )
    assert (
        spark.read.parquet(str(tmp_path / "live_standings" / "v00000001")).count() == 1
    )
    assert (
        len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) <= 1
    ), "only the key may outlive a batch"


@pytest.mark.parametrize("listed_leagues", [1, 1_000])
def test_batch_skips_entry_files_of_unrelated_leagues(
    spark, data_dir, tmp_path, monkeypatch, listed_leagues
):
    monkeypatch.setattr(joins, "MAX_LISTED_LEAGUES", listed_leagues)
    entries = read_entries(spark, data_dir)
    batch_df = entries.filter("league_id IN (9002, 9003)")
    stored_entries = EntriesByLeague.store_once(entries, "submission_id", str(tmp_path))
    unrelated_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if not {9002, 9003} & set(read_league_ids(path))
    ]
    for path in unrelated_files:
        path.write_text("damaged for the test")
    assert unrelated_files
    assert_same_rows(stored_entries.of(batch_df), batch_df)


def read_league_ids(path: Path) -> list[int]:
    return pq.ParquetFile(path).read(["league_id"])["league_id"].to_pylist()


def test_hourly_counts_with_broadcast_disabled(spark, data_dir, duck, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(
        stream_hourly_entries(spark, data_dir),
        duck.sql(plain_sql("stream_hourly_entries")).fetchall(),
    )
