"""Test reports and audits on a small season against manually calculated results.

League 1 scores, with ranks:   week 1    week 2    week 3
    Ash    (Lives, Lives)       3 (1)     1 (3)     0 (4)
    Birch  (Dies, Lives)        1 (3)     4 (1)     3 (3)
    Cedar  (Dies, Dies)         0 (4)     3 (2)     7 (1)
    null   (Lives, Dies)        2 (2)     0 (4)     4 (2)

League 2 has an answer key for week 1 only, in which Ash scores 2. League 3's answer key has null points.
"""

import hashlib
from datetime import date, datetime, timedelta

import pytest

from leaguetally.queries import QUERIES
from tests.helpers import add_rows, assert_same_rows
from tests.made_up import BASE_TIMESTAMP, make_answer_key_row, make_submission

EXPORT_CSV = "Name,Team,Pay,Vote\nA, Ash,Free,\nB,big-birch,Paying,\nC,,Free,\n"
RESULTS_CSV = """Team,Pay Type,Episode 2 Rank,Movement from Previous Episode,Episode 2 Score,Episode 1 Rank,Episode 1 Score
Ash,Free,1,1,9.0,2,1.0
Big Birch,Free,3,-2,5.0,1,2.0
Cedar,Free,3,1,4.0,3,0.0
Ash,Free,4,,,,
"""
MARCH = datetime(2024, 3, 1)
REQUESTS = [(1, 1, 1), (2, 2, 7), (3, 2, 8), (4, 5, 9), (5, 3, 40), (6, 0, 41)]
CANDIDATES = ["1:1", "1:2", "2:1", "2:2", "3:1", "3:2", "4:1", "4:2"]

EXPECTED = {
    "biggest_movers": [
        (1, 2, "up", 1, "Birch", "Paying", 1, 2),
        (1, 2, "up", 1, "Cedar", "Free", 2, 2),
        (1, 2, "down", 1, "Ash", "Paying", 3, -2),
        (1, 3, "up", 1, "Cedar", "Free", 1, 1),
        (1, 3, "down", 1, "Birch", "Paying", 3, -2),
        (1, 3, "down", 2, "Ash", "Paying", 4, -1),
    ],
    "team_season_summary": [
        (1, "Ash", "Paying", 3, 1, 4, 4, 0.0, 1, 0, 2),
        (1, "Birch", "Paying", 3, 1, 3, 3, 3.0, 1, 1, 1),
        (1, "Cedar", "Free", 3, 1, 4, 1, 7.0, 1, 2, 0),
        (1, None, "Free", 3, 2, 4, 2, 4.0, 0, 0, 0),
        (2, "Ash", "Paying", 1, 1, 1, 1, 2.0, 1, 0, 0),
        (3, "Elm", None, 1, 1, 1, 1, None, 0, 0, 0),
    ],
    "overall_ranking WHERE week = 1": [
        (1, 1, "Ash", "Paying", 3.0, 1, 0.0),
        (1, 1, None, "Free", 2.0, 2, 1 / 6),
        (2, 1, "Ash", "Paying", 2.0, 2, 1 / 6),
        (1, 1, "Birch", "Paying", 1.0, 4, 3 / 6),
        (1, 1, "Cedar", "Free", 0.0, 5, 4 / 6),
        (3, 1, "Elm", None, None, 6, 5 / 6),
    ],
    "score_rollup WHERE week = 1": [
        ("all", 1, None, None, 6, 5, 0.0, 1.6, 2.0, 3.0),
        ("pay_type", 1, None, "Paying", 3, 3, 1.0, 2.0, 2.0, 3.0),
        ("pay_type", 1, None, "Free", 2, 2, 0.0, 1.0, 1.0, 2.0),
        ("pay_type", 1, None, None, 1, 0, None, None, None, None),
        ("league", 1, 1, None, 4, 4, 0.0, 1.5, 1.5, 3.0),
        ("league", 1, 2, None, 1, 1, 2.0, 2.0, 2.0, 2.0),
        ("league", 1, 3, None, 1, 0, None, None, None, None),
        ("league_pay_type", 1, 1, "Paying", 2, 2, 1.0, 2.0, 2.0, 3.0),
        ("league_pay_type", 1, 1, "Free", 2, 2, 0.0, 1.0, 1.0, 2.0),
        ("league_pay_type", 1, 2, "Paying", 1, 1, 2.0, 2.0, 2.0, 2.0),
        ("league_pay_type", 1, 3, None, 1, 0, None, None, None, None),
    ],
    "grid_section_scores": [
        (1, "Fate", "Cedar", "Free", 1, 4.0, 1),
        (1, "Fate", None, "Free", 1, 4.0, 1),
        (1, "Fate", "Ash", "Paying", 0, 0.0, 3),
        (1, "Fate", "Birch", "Paying", 0, 0.0, 3),
    ],
    "score_change_by_question": [
        (1, 3, "Ash", "Paying", "Q01", 1.0, 0.0, -1.0),
        (1, 3, "Birch", "Paying", "Q01", 1.0, 0.0, -1.0),
        (1, 3, "Cedar", "Free", "Q01", 0.0, 4.0, 4.0),
        (1, 3, None, "Free", "Q01", 0.0, 4.0, 4.0),
    ],
    "latest_entry_standings": [
        (1, 3, "Cedar", "Free", 3, 1, 7.0),
        (1, 3, "Birch", "Paying", 2, 2, 3.0),
        (1, 3, "Ash", "Paying", 1, 3, 0.0),
        (2, 1, "Ash", "Paying", 6, 1, 0.0),
        (3, 1, "Elm", None, 8, 1, None),
    ],
    "key_changes": [
        (
            1,
            2,
            1,
            "Q00",
            "changed",
            2.0,
            3.0,
            True,
            True,
            False,
            False,
            "Lives",
            "Dies",
        ),
        (1, 2, 1, "Q40", "added", None, 1.0, None, False, None, False, None, "Nobody"),
        (
            1,
            3,
            2,
            "Q40",
            "removed",
            1.0,
            None,
            False,
            None,
            False,
            None,
            "Nobody",
            None,
        ),
        (
            1,
            3,
            2,
            "Q01",
            "changed",
            1.0,
            4.0,
            True,
            True,
            False,
            False,
            "Lives",
            "Dies",
        ),
    ],
    "roster_changes": [
        (4, "big-birch", "Paying", "new", True),
        (4, "Big Birch", "Free", "departed", True),
        (4, "Cedar", "Free", "departed", False),
    ],
    "audit_run_requests": [
        (1, 1, 1, 0, "next", None, False),
        (2, 1, 2, 1, "next", date(2024, 2, 29), False),
        (3, 1, 2, 2, "repeat", date(2024, 3, 1), False),
        (4, 1, 5, 2, "gap", date(2024, 3, 1), True),
        (5, 1, 3, 5, "backfill", date(2024, 3, 2), False),
        (6, 1, 0, 5, "invalid", None, False),
    ],
    "audit_published_results": [
        (4, 2, "Big Birch", "rank", 3, 2),
        (4, 3, "Cedar", "movement", 1, 0),
        (4, 4, "Ash", "repeated_team", None, None),
    ],
    "audit_sample WHERE league_id = 1 AND question_number = 'Q26'": [
        (1, "Q26", None, rank, int(key[0]), int(key[2]), "ab"[int(key[2]) - 1])
        for rank, key in enumerate(
            sorted(CANDIDATES, key=lambda text: hashlib.sha256(text.encode()).digest())[
                :5
            ],
            1,
        )
    ],
}


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("season")
    valid_answers = {
        f"q{n:02d}": "Lives" if n <= 22 else {26: "a. b", 48: "7"}.get(n, "Yes")
        for n in range(49)
    }
    entries = [
        make_submission(1, 1, "Ash"),
        make_submission(2, 1, " Birch", q00="Dies"),
        make_submission(
            3,
            1,
            "Cedar",
            pay_type="Free",
            q00="Dies",
            q01="Dies",
            q02="dies",
            q30="Maybe",
            q48="-1",
        ),
        make_submission(4, 1, None, pay_type="Free", q01="Dies"),
        make_submission(5, 2, "Ash"),
        make_submission(
            6, 2, "Ash", q00="Dies", received_at=BASE_TIMESTAMP + timedelta(1)
        ),
        make_submission(7, 2, "Ash", received_at=BASE_TIMESTAMP + timedelta(2)),
        *[make_submission(8, 3, "Elm", pay_type=None, q05=" ")] * 2,
    ]
    key_specs = [
        (1, "Q00", "Lives", 2.0),
        (1, "Q01", "Lives"),
        (2, "Q00", "Dies", 3.0),
        (2, "Q01", "Lives"),
    ]
    key_rows = [
        make_answer_key_row(*spec)
        for spec in [*key_specs, (3, "Q00", "Dies", 3.0), (3, "Q01", "Dies", 4.0)]
    ]
    key_rows += [
        make_answer_key_row(2, "Q40", "Nobody", included=False),
        make_answer_key_row(1, "Q00", "Lives", league_id=2),
    ]
    key_rows += [make_answer_key_row(1, "Q00", "Lives", None, league_id=3)]
    headers = enumerate(["Keeper (2 Points)", "Fate (1 point each) [Cook]"], 5)
    tables = {
        "leagues": [{"league_id": 2, "closes_at": BASE_TIMESTAMP + timedelta(1)}],
        "submissions": [{**valid_answers, **entry} for entry in entries],
        "answer_keys": [
            {**key_row, "sheet_row": sheet_row}
            for sheet_row, key_row in enumerate(key_rows, 2)
        ],
        "form_headers": [
            {"league_id": 1, "column_index": index, "header_text": text}
            for index, text in headers
        ],
        "form_exports": [{"league_id": 4, "csv_text": EXPORT_CSV}],
        "result_files": [{"league_id": 4, "csv_text": RESULTS_CSV}],
        "run_requests": [
            {
                "run_id": run_id,
                "league_id": 1,
                "week": week,
                "requested_at": MARCH + timedelta(hours=hours),
            }
            for run_id, week, hours in REQUESTS
        ],
    }
    for name, rows in tables.items():
        add_rows(folder, name, rows)
    return str(folder)


@pytest.mark.parametrize("case", EXPECTED)
def test_query_returns_expected_rows(spark, season, case):
    name, _, condition = case.partition(" WHERE ")
    assert_same_rows(
        QUERIES[name](spark, season).filter(condition or "true"), EXPECTED[case]
    )


def test_validation_splits_submissions_into_clean_and_review_tables(
    spark, season, tmp_path
):
    expected_errors = [
        (3, 1, "bad_choice", 2),
        (3, 1, "bad_number", 1),
        (4, 1, "blank_team", 1),
    ]
    expected_errors += [
        (8, 3, "redelivered", 2),
        (8, 3, "bad_pay_type", 1),
        (8, 3, "blank_answer", 1),
    ]
    assert_same_rows(
        QUERIES["validate_submissions"](spark, season, str(tmp_path)), expected_errors
    )
    source_df = spark.read.parquet(f"{season}/submissions.parquet")
    clean_df = spark.read.parquet(f"{tmp_path}/clean_submissions")
    assert_same_rows(clean_df, source_df.filter("submission_id IN (1, 2, 5, 6, 7)"))
    review_df = spark.read.parquet(f"{tmp_path}/submissions_for_review")
    assert_same_rows(
        review_df.select("submission_id", "redelivered"), [(3, 0), (4, 0), (8, 2)]
    )
