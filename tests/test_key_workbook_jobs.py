"""Tests for the answer key workbook jobs: live seasons with in-place edits, scored detail and key drafts."""

import csv
import io
from datetime import UTC, datetime, timedelta

import pytest

from leaguetally.jobs import live_season
from leaguetally.jobs.key_drafts import draft_next_key
from leaguetally.jobs.live_season import LiveSeason, live_workbook_season
from leaguetally.jobs.publishing import publish_scored_detail
from leaguetally.plain_sql import plain_sql
from leaguetally.sources.xlsx import read_first_sheet_cells
from leaguetally.storage import csv_pieces
from leaguetally.storage.league_folders import LeagueFolders
from leaguetally.storage.xlsx_writer import serialise_workbook
from tests import by_hand
from tests.helpers import add_rows, assert_same_rows, read_league_files, to_tuples
from tests.made_up import ANSWER_KEY_HEADER, BASE_TIMESTAMP, build_workbook

EXPORT_CSV = 'Name,Team,Pay,Vote,Keeper (3 Points),Ships (1 Point)\nAnn,Ash,Paying,,Lives, \nBo,"Birch,\nLtd",Free,,Dies,\n'


@pytest.fixture(scope="module")
def entries(tables) -> dict:
    return {
        row["league_id"]: by_hand.parse_export_entries(row["csv_text"])
        for row in tables["form_exports"]
    }


def replay_requests(
    entries: list, workbooks: list[dict], requests: list[dict]
) -> list[dict]:
    """Return a league's history after each accepted request, as {week: (standings, run_id, workbook_id)}."""
    histories = [{}]
    for request in sorted(
        requests, key=lambda request: (request["requested_at"], request["run_id"])
    ):
        available = [
            workbook
            for workbook in by_hand.sort_by_save_order(workbooks)
            if workbook["saved_at"] <= request["requested_at"]
        ]
        standings = available and by_hand.standings(
            entries,
            by_hand.parse_sheet_lines(by_hand.sheet(available[-1]["xlsx_bytes"]) or {}),
        )
        if standings and request["week"] in range(1, len(histories[-1]) + 2):
            histories.append(
                {
                    **histories[-1],
                    request["week"]: (
                        standings,
                        request["run_id"],
                        available[-1]["workbook_id"],
                    ),
                }
            )
    return histories[1:]


def test_live_season_history_and_files_match_sequential_replay(
    spark, data_dir, tables, entries, tmp_path
):
    actual, expected = (
        to_tuples(live_workbook_season(spark, data_dir, str(tmp_path))),
        [],
    )
    workbooks = by_hand.group_by(
        tables["key_workbooks"], lambda workbook: workbook["league_id"]
    )
    requests = by_hand.group_by(
        tables["run_requests"], lambda request: request["league_id"]
    )
    for league_id in entries:
        histories = replay_requests(
            entries[league_id], workbooks[league_id], requests[league_id]
        )
        league_dir = tmp_path / "leagues" / str(league_id)
        assert (
            (league_dir / "results.csv").exists()
            == (league_dir / "scored_detail.csv").exists()
            == bool(histories)
        )
        for week, (standings, *lineage) in histories[-1].items() if histories else ():
            previous_ranks = {
                row[:2]: row[2]
                for row in histories[-1].get(week - 1, [()])[0]
                if None not in row[:2]
            }
            movements = [
                previous_ranks[row[:2]] - row[2] if row[:2] in previous_ranks else None
                for row in standings
            ]
            expected += [
                (league_id, week, *row, movement, *lineage)
                for row, movement in zip(standings, movements)
            ]

        reports = [
            by_hand.parse_csv(path.read_bytes().decode())
            for path in league_dir.rglob("results*.csv")
        ]
        reported_ranks = {
            (header[2], *(int(record[2]) for record in records))
            for header, *records in reports
        }
        assert reported_ranks == {
            (
                f"Episode {len(history)} Rank",
                *sorted(row[2] for row in history[len(history)][0]),
            )
            for history in histories
        }
    assert len({row[1] for row in expected}) > 2
    assert_same_rows(actual, expected)


def test_live_season_writes_each_detail_once_and_grades_only_requested_leagues(
    spark, tmp_path, monkeypatch
):
    def make_run_request(
        run_id: int, league_id: int, week: int | None, day_offset: int
    ) -> dict:
        return {
            "run_id": run_id,
            "league_id": league_id,
            "week": week,
            "requested_at": BASE_TIMESTAMP + timedelta(day_offset),
        }

    def make_workbook_row(league_id: int, day_offset: int, correct_answer: str) -> dict:
        metadata = {
            "workbook_id": 10 * league_id + day_offset,
            "league_id": league_id,
            "week": 1,
        }
        xlsx_bytes = build_workbook(
            [ANSWER_KEY_HEADER, ["Q00", 3, True, False, correct_answer]]
        )
        return {
            **metadata,
            "saved_at": BASE_TIMESTAMP + timedelta(day_offset),
            "xlsx_bytes": xlsx_bytes,
        }

    # Synthetic edge cases: a team has no name, league 2's request is duplicated, and league 3's has a null week.
    export_csv = (
        "Name,Team,Pay,Vote,Keeper (3 Points)\nAnn,Ash,Paying,,Lives\nBo,,Free,,Dies\n"
    )
    requests = [
        make_run_request(1, 1, 1, 1),
        make_run_request(2, 1, 2, 2),
        make_run_request(3, 1, 1, 4),
        make_run_request(5, 3, None, 1),
    ]
    add_rows(
        tmp_path,
        "form_exports",
        [{"league_id": n, "csv_text": export_csv} for n in (1, 2, 3)],
    )
    add_rows(
        tmp_path,
        "key_workbooks",
        [
            *(make_workbook_row(n, 0, "Lives") for n in (1, 2, 3)),
            make_workbook_row(1, 3, "Dies"),
        ],
    )
    add_rows(tmp_path, "run_requests", requests + [make_run_request(4, 2, 1, 1)] * 2)

    written_league_ids = []
    grade_calls = []
    original_write = LeagueFolders.write_details
    original_grade = live_season.grade_responses

    def spy_write_details(folders, headers, records):
        written_league_ids.extend(row.league_id for row in headers.collect())
        return original_write(folders, headers, records)

    def spy_grade_responses(responses, sheet):
        grade_calls.append(
            ({row.league_id for row in responses.collect()}, sheet.count())
        )
        return original_grade(responses, sheet)

    monkeypatch.setattr(LeagueFolders, "write_details", spy_write_details)
    monkeypatch.setattr(live_season, "grade_responses", spy_grade_responses)
    assert_same_rows(
        live_workbook_season(spark, str(tmp_path), str(tmp_path / "kept")),
        [
            (1, 1, "Ash", "Paying", 2, 0.0, None, 3, 13),
            (1, 1, None, "Free", 1, 3.0, None, 3, 13),
            (1, 2, "Ash", "Paying", 1, 3.0, 1, 2, 10),
            (1, 2, None, "Free", 2, 0.0, None, 2, 10),
            (2, 1, "Ash", "Paying", 1, 3.0, None, 4, 20),
            (2, 1, None, "Free", 2, 0.0, None, 4, 20),
        ],
    )
    files = read_league_files(tmp_path / "kept")
    assert (
        b"\nQ00,Ash,Paying,Lives,3.0,true,false,Dies,false,0.0\n"
        in files["1/scored_detail.csv"]
    )
    assert (
        b"\nQ00,Ash,Paying,Lives,3.0,true,false,Lives,true,3.0\n"
        in files["2/scored_detail.csv"]
    )
    assert sorted(written_league_ids) == [1, 2]
    assert grade_calls == [({1, 2}, 2), ({1}, 1)]


def test_live_season_end_to_end_with_workbook_edited_in_place(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 16)
    valid_dir = tmp_path / "leagues" / "7"
    corrupt_dir = tmp_path / "leagues" / "8"
    for league_dir in (valid_dir, corrupt_dir):
        league_dir.mkdir(parents=True)
        (league_dir / "responses.csv").write_text(EXPORT_CSV)
        (league_dir / "answer_key.xlsx").write_text("no workbook")

    def update_key_and_run(week: int, correct_answer: str, day: int) -> int:
        key_rows = [
            ["question", *ANSWER_KEY_HEADER],
            ['Who "keeps" it?', "Q00", 3, "TRUE", False, correct_answer],
        ]
        (valid_dir / "answer_key.xlsx").write_bytes(build_workbook(key_rows))
        return (
            LiveSeason(spark, str(tmp_path))
            .run_week(week, datetime(2024, 4, day, 20, tzinfo=UTC))
            .count()
        )

    assert [
        update_key_and_run(1, "Lives", 1),
        update_key_and_run(3, "Dies", 2),
        update_key_and_run(2, "Dies", 3),
        update_key_and_run(1, "Dies", 4),
    ] == [1, 0, 1, 1]
    files = {
        name: content.decode()
        for name, content in read_league_files(tmp_path).items()
        if name.endswith(".csv")
    }
    assert files["7/results.csv"].endswith(
        '\n"Birch,\nLtd",Free,1,0,3.0,1,3.0\nAsh,Paying,2,0,0.0,2,0.0\n'
    )
    assert files["7/archive/results_2024-04-04_run200000.csv"].endswith(
        "\nAsh,Paying,2,-1,0.0,1,3.0\n"
    )
    assert files["7/archive/results_2024-04-03_run200000.csv"].endswith(",Free,2,0.0\n")
    assert sorted(name for name in files if name.startswith("8/")) == [
        "8/questions.csv",
        "8/responses.csv",
    ]
    detail_csv = files["7/scored_detail.csv"]
    assert detail_csv.startswith(
        f"questionNumber,team,payType,answer,question,{','.join(ANSWER_KEY_HEADER[1:])},correct,score\n"
    )
    assert (
        '\nQ00,Ash,Paying,Lives,"Who ""keeps"" it?",3.0,true,false,Dies,false,0.0\n'
        in detail_csv
    )
    assert '\nQ01,Ash,Paying,"",,,,,,,\n' in detail_csv


def test_scored_detail_rows_and_files_match_reference_implementation(
    spark, data_dir, tables, entries, tmp_path
):
    (tmp_path / "leagues" / "-1").mkdir(parents=True)
    (tmp_path / "leagues" / "-1" / "scored_detail.csv").write_text("another league's")
    actual, expected = (
        to_tuples(publish_scored_detail(spark, data_dir, str(tmp_path))),
        [],
    )
    files = read_league_files(tmp_path)
    xlsx_by_id = {
        workbook["workbook_id"]: workbook["xlsx_bytes"]
        for workbook in tables["key_workbooks"]
    }
    answer_keys = sorted(by_hand.get_workbook_keys(tables["key_workbooks"]).items())
    latest_keys = {
        league_id: (week, workbook_id, key_rows)
        for (league_id, week), (workbook_id, key_rows) in answer_keys
        if key_rows
    }
    for league_id, (week, workbook_id, key_rows) in latest_keys.items():
        cells, league_rows = {
            position: text
            for position, (_, text) in sorted(
                by_hand.sheet(xlsx_by_id[workbook_id]).items()
            )
        }, []
        column_names = {
            column: text for (row, column), text in cells.items() if row == 1
        }
        key_columns = {
            name: column
            for column, name in reversed(column_names.items())
            if name in ANSWER_KEY_HEADER
        }
        extra_columns = {
            column: name
            for column, name in column_names.items()
            if column not in key_columns.values()
        }
        for team, pay_type, answers in entries.get(league_id, []):
            for question_number, answer in by_hand.responses(answers):
                for key_row in [
                    key_row
                    for key_row in key_rows
                    if key_row["question_number"] == question_number
                ] or [dict.fromkeys(key_rows[0])]:
                    correct = by_hand.is_correct(answer, key_row)
                    points = key_row["points"]
                    response_fields = (
                        league_id,
                        week,
                        question_number,
                        by_hand.trim(team),
                        by_hand.trim(pay_type),
                        answer,
                    )
                    extra_fields = [*extra_columns.values()], [
                        cells.get((key_row["sheet_row"], column))
                        for column in extra_columns
                    ]
                    score = (
                        None
                        if None in (correct, points)
                        else points if correct else 0.0
                    )
                    league_rows.append(
                        (
                            *response_fields,
                            *map(key_row.get, by_hand.KEY_FIELDS[1:]),
                            *extra_fields,
                            correct,
                            score,
                        )
                    )
        if league_rows:
            header, *records = csv.reader(
                io.StringIO(files.pop(f"{league_id}/scored_detail.csv").decode(), "")
            )
            assert header[4:-2] == [
                name
                for column, name in column_names.items()
                if column != key_columns.get("questionNumber")
            ]
            assert {len(record) for record in records} == {len(header)}
            expected_csv_rows = (
                ["" if value is None else str(value) for value in (*row[2:6], row[-1])]
                for row in league_rows
            )
            assert_same_rows(
                [[*record[:4], record[-1]] for record in records], expected_csv_rows
            )
        expected += league_rows
    assert any(row[10] for row in expected)
    assert_same_rows(actual, expected)
    assert files == {"-1/scored_detail.csv": b"another league's"}


def test_drafts_carry_forward_latest_key_rows_and_round_trip(
    spark, data_dir, tables, duck, tmp_path
):
    latest_key_rows, latest_weeks = {}, {}
    for (league_id, week), (_, key_rows) in sorted(
        by_hand.get_workbook_keys(tables["key_workbooks"]).items()
    ):
        for key_row in key_rows:
            latest_weeks[league_id] = week
            latest_key_rows[league_id, key_row["question_number"]] = (
                *map(key_row.get, by_hand.KEY_FIELDS[1:]),
                week,
            )
    catalog = duck.sql(plain_sql("export_question_catalog")).order("position")
    questions = catalog.project(
        "league_id, question_number, question, points"
    ).fetchall()
    expected = [
        (
            league,
            latest_weeks.get(league, 0) + 1,
            question_number,
            question,
            *latest_key_rows.get((league, question_number), (points, *[None] * 4)),
        )
        for league, question_number, question, points in questions
    ]
    assert_same_rows(draft_next_key(spark, data_dir, str(tmp_path)), expected)
    for league_id, rows in by_hand.group_by(expected, lambda row: row[0]).items():
        (draft_path,) = tmp_path.glob(
            f"leagues/{league_id}/draft_week{rows[0][1]}_*.xlsx"
        )
        key_rows = by_hand.parse_sheet_lines(by_hand.sheet(draft_path.read_bytes()))
        assert [
            tuple(map(key_row.get, by_hand.KEY_FIELDS)) for key_row in key_rows
        ] == [(row[2], *row[4:8]) for row in rows]


def test_draft_edited_by_organiser_is_not_overwritten(spark, tmp_path):
    add_rows(
        tmp_path,
        "form_exports",
        [{"league_id": 7, "downloaded_at": BASE_TIMESTAMP, "csv_text": EXPORT_CSV}],
    )
    add_rows(tmp_path, "key_workbooks", [])
    draft_next_key(spark, str(tmp_path), str(tmp_path))
    (draft_path,) = tmp_path.glob("leagues/7/*")
    draft_path.write_bytes(b"filled in")
    draft_next_key(spark, str(tmp_path), str(tmp_path))
    assert list(read_league_files(tmp_path).values()) == [b"filled in"]


def test_workbook_round_trips_edge_case_strings():
    texts = [" a <&> ", "one\r\ntwo\x00\t", "_x000D_", "_x0041_x000D_", "7", "⚓"]
    assert [
        cell[2:] for cell in read_first_sheet_cells(serialise_workbook([texts]))
    ] == [("text", text) for text in texts]
