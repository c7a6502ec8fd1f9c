"""End-to-end tests for the weekly run, from input files to output files."""

from datetime import date

import pytest

from leaguetally.jobs.file_leagues import (
    FileLeagues,
    first_week_run,
    later_week_run,
    weekly_run,
)
from leaguetally.plain_sql import plain_sql
from leaguetally.plans.audits.keys import validate_answer_keys, validate_key_workbooks
from leaguetally.plans.audits.results import restate_published_results
from leaguetally.plans.audits.runs import check_league_files
from leaguetally.plans.steps.files import stored_archives
from leaguetally.storage.league_folders import FileNames, LeagueFolders
from tests import by_hand
from tests.helpers import (
    SimulatedCrash,
    add_rows,
    assert_same_rows,
    read_league_files,
    stop,
)
from tests.made_up import ANSWER_KEY_HEADER, BASE_TIMESTAMP, build_workbook

TODAY = date(2024, 4, 1)
EXPORT_CSV = """Timestamp,Name,Team,Pay,Vote,Keeper (3 Points),"Ships, or not? (1 point each) [Ring]"
t,Ann,Ash ,Paying,,Lives,Yes
t,Bo,"Birch, Ltd",Free,,Dies,Yes
t,Cy,,Free,,Dies,No
"""


@pytest.fixture(scope="module")
def ranked(tables) -> dict:
    """Compute reference standings for every file-based league and week that has an answer key."""
    entries = {
        row["league_id"]: by_hand.parse_export_entries(row["csv_text"])
        for row in tables["form_exports"]
    }
    answer_keys = by_hand.get_workbook_keys(tables["key_workbooks"])
    return {
        league_week: by_hand.standings(entries.get(league_week[0], []), key_rows)
        for league_week, (_, key_rows) in answer_keys.items()
    }


@pytest.fixture(scope="module")
def published(duck) -> dict:
    records = (
        duck.sql(plain_sql("published_in_standard_order")).to_arrow_table().to_pylist()
    )
    return dict(by_hand.group_by(records, lambda record: record["league_id"]))


def compute_next_week_rows(ranked: dict, published: dict) -> list[tuple]:
    rows = []
    for league_id, records in published.items():
        week = records[0]["week"] + 1
        for team, pay_type, rank, score in ranked.get((league_id, week), []):
            matches = [
                previous
                for previous in records
                if (previous["team"], previous["pay_type"]) == (team, pay_type)
                and None not in (team, pay_type)
            ]
            for previous in matches or [{"rank": None, "score": None}]:
                movement = None if previous["rank"] is None else previous["rank"] - rank
                rows.append(
                    (
                        league_id,
                        week,
                        team,
                        pay_type,
                        rank,
                        movement,
                        score,
                        previous["rank"],
                        previous["score"],
                    )
                )
    return rows


def test_first_week_rows_and_files_match_reference(spark, data_dir, ranked, tmp_path):
    expected = [
        (league_id, *row)
        for (league_id, week), rows in ranked.items()
        if week == 1
        for row in rows
    ]
    assert_same_rows(first_week_run(spark, data_dir, str(tmp_path)), expected)

    written_rows = []
    for path in tmp_path.glob("leagues/*/results.csv"):
        header, *records = by_hand.parse_csv(path.read_bytes().decode())
        assert header == ["Team", "Pay Type", "Episode 1 Rank", "Episode 1 Score"]
        assert records == sorted(records, key=lambda record: int(record[2]))
        assert path.with_name("questions.csv").exists()
        written_rows += [
            (int(path.parent.name), team, pay_type, int(rank), score and float(score))
            for team, pay_type, rank, score in records
        ]
    assert_same_rows(
        written_rows,
        [
            (league_id, team or None, pay_type or None, *metrics)
            for league_id, team, pay_type, *metrics in expected
        ],
    )


def test_later_week_matches_reference_and_archives_previous_results(
    spark, data_dir, tables, ranked, published, tmp_path
):
    expected = compute_next_week_rows(ranked, published)
    assert_same_rows(later_week_run(spark, data_dir, str(tmp_path)), expected)
    archived = {
        int(path.parts[-3]): path.read_bytes().decode()
        for path in tmp_path.glob("leagues/*/archive/*")
    }
    uploaded = {row["league_id"]: row["csv_text"] for row in tables["result_files"]}
    assert archived == {league_id: uploaded[league_id] for league_id, *_ in expected}


def test_weekly_run_starts_leagues_without_results_at_week_one(
    spark, data_dir, ranked, published
):
    first_week_rows = [
        (league_id, 1, team, pay_type, rank, None, score, None, None)
        for (league_id, week), rows in ranked.items()
        if week == 1 and league_id not in published
        for team, pay_type, rank, score in rows
    ]
    assert first_week_rows
    assert_same_rows(
        weekly_run(spark, data_dir),
        first_week_rows + compute_next_week_rows(ranked, published),
    )


def test_consecutive_weekly_runs_advance_without_data_loss(spark, tmp_path):
    uploaded = "Team,Pay Type,Episode 1 Rank,Episode 1 Score\nAsh,Paying,1,9.0\n"
    key_workbook = build_workbook([ANSWER_KEY_HEADER, ["Q00", 3, True, False, "Lives"]])
    add_rows(
        tmp_path,
        "form_exports",
        [{"league_id": league_id, "csv_text": EXPORT_CSV} for league_id in (7, 8)],
    )
    add_rows(tmp_path, "result_files", [{"league_id": 7, "csv_text": uploaded}])
    workbook_row = {
        "league_id": 7,
        "saved_at": BASE_TIMESTAMP,
        "xlsx_bytes": key_workbook,
    }
    add_rows(
        tmp_path,
        "key_workbooks",
        [{**workbook_row, "workbook_id": week, "week": week} for week in (2, 3)],
    )
    (tmp_path / "leagues" / "8").mkdir(parents=True)
    (tmp_path / "leagues" / "8" / "answer_key.xlsx").write_bytes(key_workbook)

    def run() -> set:
        return {
            (row.league_id, row.week)
            for row in weekly_run(spark, str(tmp_path), str(tmp_path)).collect()
        }

    assert run() == {(7, 2), (8, 1)}
    before = read_league_files(tmp_path)
    assert run() == {(7, 3)}
    after = read_league_files(tmp_path)
    assert [after[name] for name in sorted(after) if "archive" in name] == [
        uploaded.encode(),
        before["7/results.csv"],
    ]
    assert after["8/scored_detail.csv"] == before["8/scored_detail.csv"]


def test_archive_listing_includes_empty_and_hidden_files(spark, tmp_path):
    uploads = list(
        enumerate([("r.csv", "a\n"), ("r.csv", ""), ("_r.csv", "b\n"), (".csv", "c\n")])
    )
    for n, (name, text) in uploads:
        add_rows(
            tmp_path,
            "result_files",
            [{"league_id": n, "file_name": name, "csv_text": text}],
        )
        add_rows(
            tmp_path,
            "run_requests",
            [{"run_id": n, "league_id": n, "week": 2, "requested_at": BASE_TIMESTAMP}],
        )
    actual_df = stored_archives(spark, str(tmp_path)).select("league_id", "csv_text")
    assert_same_rows(actual_df, [(n, text) for n, (_, text) in uploads])


def test_readiness_check_matches_reference(spark, data_dir, tables, published):
    exports = {
        row["league_id"]: by_hand.parse_csv(row["csv_text"])
        for row in tables["form_exports"]
    }
    workbook_versions = by_hand.group_by(
        by_hand.sort_by_save_order(tables["key_workbooks"]),
        lambda version: (version["league_id"], version["week"]),
    )
    expected = []
    for league_id in {
        row["league_id"]
        for name in ("form_exports", "key_workbooks", "result_files")
        for row in tables[name]
    }:
        week = published[league_id][0]["week"] + 1 if league_id in published else 1
        header, *records = exports.get(league_id) or [[]]
        sheets = [
            by_hand.sheet(version["xlsx_bytes"])
            for version in workbook_versions[league_id, week]
        ]
        sheet_headers = [
            {text for (row, _), (_, text) in sheet.items() if row == 1}
            for sheet in sheets
            if sheet is not None
        ]
        problems = {
            "missing": not sheets,
            "unreadable": not sheet_headers,
            "bad_columns": sheet_headers
            and not sheet_headers[-1] >= set(ANSWER_KEY_HEADER),
            "stale": sheets and sheets[-1] is None,
        }
        key_status = next(
            (problem for problem, applies in problems.items() if applies), "ok"
        )
        export_status = (
            "missing" if league_id not in exports else "ok" if records else "empty"
        )
        malformed_count = sum(len(record) != len(header) for record in records)
        expected.append(
            (
                league_id,
                week,
                len(records),
                malformed_count,
                export_status,
                key_status,
                export_status == key_status == "ok",
            )
        )
    assert {row[5] for row in expected} == {
        "ok",
        "missing",
        "unreadable",
        "bad_columns",
        "stale",
    }
    assert_same_rows(check_league_files(spark, data_dir), expected)


def test_restated_results_match_reference(spark, data_dir, duck, ranked):
    recomputed = {
        (*league_week, *row[:2]): row[2:]
        for league_week, rows in ranked.items()
        for row in rows
        if None not in row[:2]
    }
    history = duck.sql(plain_sql("read_previous_results"))
    records = history.project(
        "league_id, week, team, pay_type, record_no, rank, score"
    ).fetchall()
    expected = [
        (*record, *recomputed[record[:4]])
        for record in records
        if recomputed.get(record[:4], record[5:]) != record[5:]
    ]
    assert expected
    assert_same_rows(restate_published_results(spark, data_dir), expected)


def test_workbook_validation_matches_hosted_key_validation(
    spark, data_dir, tables, duck, tmp_path
):
    key_rows = [
        {"league_id": league_id, "week": week, **key_row}
        for (league_id, week), (_, answer_key) in by_hand.get_workbook_keys(
            tables["key_workbooks"]
        ).items()
        for key_row in answer_key
    ]
    headers = duck.sql(plain_sql("header_rows")).project(
        "league_id, position + 5 AS column_index, header_text"
    )
    add_rows(tmp_path, "answer_keys", key_rows)
    add_rows(tmp_path, "form_headers", headers.to_arrow_table().to_pylist())
    assert_same_rows(
        validate_key_workbooks(spark, data_dir),
        validate_answer_keys(spark, str(tmp_path)),
    )


def test_run_week_rejects_week_below_one(spark, tmp_path):
    with pytest.raises(ValueError, match="from 1"):
        FileLeagues(spark, str(tmp_path)).run_week(0)
    assert not list(tmp_path.iterdir())


def test_run_week_raises_when_storage_has_no_leagues(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FileLeagues(spark, str(tmp_path / "mistyped")).run_week(1)
    assert not list(tmp_path.iterdir())


def test_run_week_handles_reruns_crash_recovery_and_skipped_weeks(
    spark, tmp_path, monkeypatch
):
    league_dir = tmp_path / "leagues" / "7"
    league_dir.mkdir(parents=True)
    (league_dir / "our form.csv").write_text(EXPORT_CSV)
    for week, correct_answer in {1: "Lives", 2: "Dies", 4: "Lives"}.items():
        key_rows = [
            ANSWER_KEY_HEADER,
            ["Q00", 3, True, False, correct_answer],
            ["Q01", 0.5, True, False, "Yes"],
        ]
        (league_dir / f"key{week}.xlsx").write_bytes(build_workbook(key_rows))
    job = FileLeagues(
        spark, str(tmp_path), FileNames("our form.csv", "key", results="table.v2.csv")
    )
    results_path = league_dir / "table.v2.csv"

    job.run_week(1, TODAY)
    first_week_csv = 'Team,Pay Type,Episode 1 Rank,Episode 1 Score\nAsh,Paying,1,3.5\n"Birch, Ltd",Free,2,0.5\n,Free,3,0.0\n'
    assert results_path.read_text() == first_week_csv
    snapshot = sorted((tmp_path / "long_responses").rglob("*")), read_league_files(
        tmp_path
    )
    job.run_week(1, TODAY)
    assert (
        sorted((tmp_path / "long_responses").rglob("*")),
        read_league_files(tmp_path),
    ) == snapshot
    assert (league_dir / "questions.csv").read_text().splitlines() == [
        "questionNumber,questionFull,question,points",
        "Q00,Keeper (3 Points),Keeper,3",
        'Q01,"Ships, or not? (1 point each) [Ring]","Ships, or not?  [Ring]",1',
    ]

    (league_dir / "our form.csv").write_text(
        EXPORT_CSV + "t,Di,Too late,Free,,Dies,Yes\n"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(LeagueFolders, "write_results", stop)
        job.run_week(2, TODAY)
    assert results_path.read_text() == first_week_csv

    job.run_week(2, TODAY)
    assert (
        league_dir / "archive" / "table_2024-04-01_week1.csv"
    ).read_text() == first_week_csv
    assert results_path.read_text().splitlines() == [
        "Team,Pay Type,Episode 2 Rank,Movement from Previous Episode,Episode 2 Score,Episode 1 Rank,Episode 1 Score",
        '"Birch, Ltd",Free,1,1,3.5,2,0.5',
        ",Free,2,,3.0,,",
        "Ash,Paying,3,-2,0.5,1,3.5",
    ]

    before = read_league_files(tmp_path)
    job.run_week(2, TODAY)
    assert job.run_week(1, TODAY).isEmpty()
    assert read_league_files(tmp_path) == before
    assert len((league_dir / "scored_detail.csv").read_text().splitlines()) == 7

    job.run_week(4, TODAY)
    assert results_path.read_text().splitlines()[1:] == [
        "Ash,Paying,1,,3.5,3,0.5,1,3.5",
        '"Birch, Ltd",Free,2,,0.5,1,3.5,2,0.5',
        ",Free,3,,0.0,,,,",
    ]
    assert len(list((league_dir / "archive").iterdir())) == 2
