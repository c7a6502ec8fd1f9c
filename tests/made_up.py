"""Synthetic test data. All names and text, including the malformed values, are fictional."""

import csv
import io
import random
import string
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

BASE_TIMESTAMP = datetime(2024, 3, 9, 20)
ANSWER_KEY_HEADER = [
    "questionNumber",
    "points",
    "include",
    "multipleAnswers",
    "correctAnswer",
]

TEAMS = [
    None,
    "",
    "  ",
    "Gulls",
    " Gulls ",
    "gulls!",
    "Ｇｕｌｌｓ",
    "Gúlls",
    "NULL",
    'The "Best", Ever',
    "Two\nLines",
    "a\rb",
    "⚓",
]
PAY_TYPES = ["Paying", "Paying", "Paying", "Free", " Free", "paying", "", None]
NAMES = [
    "Ann Reed",
    "Ann Reed",
    "Bo",
    "Bo",
    "Cyra",
    "St. Ives",
    "Ann Red",
    "ann reed",
    "Ünn",
    "?",
    "R",
]
FREE_TEXT_ANSWERS = [
    "Ann beats Bo",
    "Bo beats Cyra",
    "ann beats bo!",
    "Ann beats B",
    "Ann bets B",
    "Ann beats Bö",
    "Bo",
    "-",
    "",
]
TIMESTAMP_STRINGS = [
    "2024/03/10 2:30:00 AM UTC",
    "2024/03/09 12:00:01 AM PST",
    "2024/03/10 12:59:59 PM EDT",
    "2024/03/09 04:05:09 PM MST",
    "2024/02/30 4:05:09 PM MST",
    "2024/03/09 4:05:60 PM MST",
    "2024/03/09 0:05:09 AM UTC",
    "2024/03/09 4:05:09 PM CET",
    "2024/03/09 4:05:09 PM MST\n",
    None,
]
QUESTION_HEADERS = [
    "Keeper (3 Points)",
    "Keeper (3 Points)",
    "\t Ships? (1 point each) [Ring] \n",
    "Ships? (2 Points Each) [Bolt] [bonus]",
    "[Alone] (1 Point)",
    "Half (2.5 Points)",
    "Penalty (-2 Points)",
    "Who (if anyone) wins? (5 Points)",
    "Huge (99999999999 Points)",
    "",
    None,
]


def make_submission(
    submission_id: int, league_id: int = 1, team: str | None = "Gulls", **cells
) -> dict:
    row = {
        "submission_id": submission_id,
        "league_id": league_id,
        "received_at": BASE_TIMESTAMP,
        "team": team,
    }
    return {**row, "pay_type": "Paying", **cells}


def make_answer_key_row(
    week: int,
    number: str | None,
    answer: str | None,
    points: float | None = 1.0,
    **fields,
) -> dict:
    row = {
        "league_id": 1,
        "week": week,
        "sheet_row": 2,
        "question_number": number,
        "points": points,
    }
    return {
        **row,
        "included": True,
        "multiple_answers": False,
        "correct_answer": answer,
        **fields,
    }


def csv_text(records: list[list], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def _build_cell_xml(cell_ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{cell_ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, str):
        return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    return f'<c r="{cell_ref}"><v>{value}</v></c>'


def _build_row_xml(row_number: int, values: list) -> str:
    cells = "".join(
        _build_cell_xml(f"{letter}{row_number}", value)
        for letter, value in zip(string.ascii_uppercase, values)
    )
    return f'<row r="{row_number}">{cells}</row>'


def build_workbook(rows: list[list]) -> bytes:
    """Build an XLSX file with the given rows in its first worksheet."""
    return build_workbook_from_xml(
        "".join(
            _build_row_xml(row_number, values)
            for row_number, values in enumerate(rows, 1)
        )
    )


def build_workbook_from_xml(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build an XLSX file with the given ``row`` elements in its first worksheet, which is stored after the second."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships><Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData>{_build_row_xml(1, ['notes'])}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def _generate_answer(rng: random.Random, position: int) -> str | None:
    if rng.random() < 0.02:
        return rng.choice([None, "", " ", "lives", "Yes\u00a0", " No "])
    if position <= 22:
        return rng.choice(["Lives", "Lives", "Dies"])
    if position == 25:
        return rng.choice(FREE_TEXT_ANSWERS)
    if position == 26:
        return ". ".join(
            rng.choices(FREE_TEXT_ANSWERS, k=rng.choice([1, 2, 2, 2, 3, 4]))
        ) + rng.choice(["", "."])
    if position == 48:
        return rng.choice(["7", " 12 ", "9", "007", "-3", "lots", "1234567890", "5\n"])
    return rng.choice(
        ["Yes", "No"]
        if 30 <= position <= 39 or position in (44, 45) or position > 48
        else NAMES
    )


def _generate_answer_key_fields(rng: random.Random, position: int) -> dict:
    is_multi_answer = position in (25, 26, 28, 40)
    accepted = [
        _generate_answer(rng, 25 if position == 26 else position)
        for _ in range(2 if is_multi_answer else 1)
    ]
    return {
        "question_number": rng.choices(
            [f"Q{position:02d}", f"q{position:02d}", "Q007", "Q49", None],
            [60, 1, 1, 1, 1],
        )[0],
        "points": rng.choice([1.0, 1.0, 2.0, 3.0, 0.1, 0.25, -1.0, 0.0, None]),
        "included": rng.choices([True, False, None], [12, 7, 1])[0],
        "multiple_answers": rng.choices(
            [is_multi_answer, not is_multi_answer, None], [18, 1, 1]
        )[0],
        "correct_answer": (
            None if None in accepted or rng.random() < 0.05 else ", ".join(accepted)
        ),
    }


def _generate_answer_key(rng: random.Random) -> list[dict]:
    rows = [
        _generate_answer_key_fields(rng, position)
        for position in [*rng.sample(range(48), 44), *rng.sample(range(49), 3), 48]
    ]
    return rows + rng.sample(rows, 2)


def _generate_submissions(
    rng: random.Random, league_sizes: dict[int, int]
) -> list[dict]:
    rows = []
    for league_id, size in league_sizes.items():
        for _ in range(size):
            answers = {
                f"q{position:02d}": _generate_answer(rng, position)
                for position in range(49)
            }
            if rows and rng.random() < 0.15:
                changed_columns = rng.sample(list(answers), rng.randrange(4))
                answers = {
                    name: answers[name] if name in changed_columns else rows[-1][name]
                    for name in answers
                }
            row = make_submission(
                9_000_000 + len(rows),
                league_id,
                (
                    rng.choice(TEAMS)
                    if rng.random() < 0.2
                    else f"Crew {rng.randrange(3 * size)}"
                ),
                received_at=BASE_TIMESTAMP
                + timedelta(
                    minutes=30 * rng.randrange(90),
                    microseconds=rng.choice([0, 500_000]),
                ),
                form_time=rng.choice(TIMESTAMP_STRINGS),
                player_name=rng.choice([" Ann ", "Bo", None]),
                pay_type=rng.choice(PAY_TYPES),
                split_type=rng.choice(
                    ["Winner Takes All", "Top Three Share", "winner takes all", None]
                ),
                **answers,
            )
            rows += [row] * rng.choices([1, 2, 3], [30, 2, 1])[0]
    return [
        *rows,
        make_submission(9_900_000, 9002, None, pay_type=None),
        make_submission(9_900_001, 9007),
    ]


def _generate_hosted_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Generate one league large enough to trigger salting, plus small ones missing weeks, keys, headers or entries."""
    weeks_by_league = {
        9001: [1, 2, 3, 5, 6],
        9002: [2, 3, 4],
        9003: [0, 1, 6, 7, 8],
        9004: [1],
        9006: [1, 2],
        9007: [1, 2, 3],
    }
    answer_keys = {
        (league_id, week): _generate_answer_key(rng)
        for league_id, weeks in weeks_by_league.items()
        for week in weeks
    }
    answer_keys[9002, 3] = [
        {**key_row, "included": None} for key_row in answer_keys[9002, 3]
    ]
    answer_keys[9003, 6] = [
        {
            **_generate_answer_key_fields(rng, 26),
            "question_number": "Q26",
            "points": 2.0,
            "included": True,
            "multiple_answers": True,
        }
    ]
    edits = [{"league_id": 9003, "week": 6, "removed": True, "question_number": "Q26"}]
    for _ in range(80):
        position = rng.choice([0, 1, 25, 26])
        key_row = (
            {} if rng.random() < 0.3 else _generate_answer_key_fields(rng, position)
        )
        league_week = {
            "league_id": rng.choice([9001, 9002, 9005]),
            "week": rng.choice([2, 4, 5]),
        }
        edits.append(
            {
                **key_row,
                **league_week,
                "removed": not key_row,
                "question_number": f"Q{position:02d}",
            }
        )
    edits = [
        {
            **edit,
            "edit_id": 9_000_000 + n,
            "edited_at": BASE_TIMESTAMP + timedelta(days=rng.randrange(3)),
        }
        for n, edit in enumerate(edits)
    ]
    return {
        "leagues": [
            {"league_id": 9001, "closes_at": datetime(2024, 3, 10, 2, 30)},
            {"league_id": 9002, "closes_at": None},
            {"league_id": 9003, "closes_at": BASE_TIMESTAMP + timedelta(days=1)},
        ],
        "submissions": _generate_submissions(
            rng, {9001: 1000, 9002: 40, 9003: 25, 9004: 1, 9005: 6}
        ),
        "form_headers": [
            {
                "league_id": league_id,
                "column_index": index,
                "header_text": rng.choice(QUESTION_HEADERS),
            }
            for league_id, num_columns in {
                9001: 54,
                9002: 108,
                9004: 20,
                9007: 3,
            }.items()
            for index in range(num_columns)
        ],
        "answer_keys": [
            {"league_id": league_id, "week": week, "sheet_row": sheet_row, **key_row}
            for (league_id, week), key_rows in answer_keys.items()
            for sheet_row, key_row in enumerate(key_rows, 2)
        ],
        "key_edits": edits + rng.sample(edits, 10),
    }


def _generate_export_csv(
    rng: random.Random, num_questions: int, timed: bool = True, **dialect
) -> str:
    header = ["Timestamp"] * timed + [
        "Name",
        "Team",
        "Pay",
        "Vote",
        *rng.choices(QUESTION_HEADERS, k=num_questions),
    ]
    records = []
    for team in [*TEAMS, "Gulls", "Terns", "Newcomers"]:
        record = [TIMESTAMP_STRINGS[0]] * timed + [
            "Ann",
            team,
            rng.choice(PAY_TYPES[:4]),
            None,
        ]
        record += [_generate_answer(rng, position) for position in range(num_questions)]
        records.append(
            rng.choices([record, record[:-3], [*record, "extra"]], [8, 1, 1])[0]
        )
    return csv_text([header, *records, [], records[3]], **dialect)


def _generate_results_csv(rng: random.Random, labels: list[str]) -> str:
    teams = [
        (team, pay_type)
        for team in [*TEAMS, "Ter ns", "Departed"]
        for pay_type in ("Paying", "Free")
    ]
    cells = ["1", "2", "2", "3.0", " 4 ", "-1", "2.5", "T3", "n/a", "", "99999999999"]
    return csv_text(
        [
            ["Crew", "Pot", *labels],
            *([*team, *rng.choices(cells, k=len(labels))] for team in teams),
            ["Short"],
        ]
    )


def _generate_file_tables(rng: random.Random) -> dict[str, list[dict]]:
    exports = {
        9101: "\ufeff" + _generate_export_csv(rng, 49, quoting=csv.QUOTE_ALL),
        9102: _generate_export_csv(rng, 103, timed=False, lineterminator="\n")
        + 'Bo,"Cut off, and never\nclosed',
        9103: _generate_export_csv(rng, 12),
        9104: "",
        9105: "Timestamp,Name,Team,Pay,Vote,Only a header (1 Point)\r\n",
        9106: "Name,Team\nAnn,No questions\n",
    }
    movement_label = "Movement from Previous Episode"
    results = {
        9101: _generate_results_csv(
            rng,
            [
                "Episode 2 Score",
                movement_label,
                "Episode 2 Rank",
                "Notes",
                "Episode 1 Rank",
                "Episode 2 Rank",
            ],
        ),
        9102: _generate_results_csv(rng, ["Episode 1 Rank", "Episode 1 Score"]),
        9103: "Team,Pay Type,Episode 4 Rank\n",
        9104: "",
        9107: _generate_results_csv(rng, ["Episode 3 Score", "Episode 01 Rank"]),
    }

    def build_key_workbook(header: list[str] = ANSWER_KEY_HEADER) -> bytes:
        return build_workbook(
            [header, *(list(key_row.values()) for key_row in _generate_answer_key(rng))]
        )

    versions = [
        (league_id, week, build_key_workbook())
        for league_id in (9101, 9102, 9103, 9106)
        for week in (1, 2, 2, 3)
    ]
    versions += [
        (9104, 1, b"not a workbook"),
        (9105, 1, build_key_workbook(["questionNumber", "Points"])),
        (9108, 1, b""),
    ]
    rows = [
        (*version, BASE_TIMESTAMP + timedelta(hours=rng.randrange(2)))
        for version in versions
    ]
    rows += [
        (9102, 2, build_key_workbook()[:200], BASE_TIMESTAMP + timedelta(days=1)),
        (9103, 2, build_workbook([ANSWER_KEY_HEADER]), datetime(2024, 3, 10, 2, 30)),
    ]
    return {
        "form_exports": [
            {"league_id": league_id, "downloaded_at": BASE_TIMESTAMP, "csv_text": text}
            for league_id, text in exports.items()
        ],
        "result_files": [
            {
                "league_id": league_id,
                "file_name": rng.choice(["a+b 100%.v2.csv", "scores"]),
                "written_at": BASE_TIMESTAMP,
                "csv_text": text,
            }
            for league_id, text in results.items()
        ],
        "key_workbooks": [
            {
                "workbook_id": 9_000_000 + n,
                "league_id": league_id,
                "week": week,
                "xlsx_bytes": content,
                "saved_at": saved_at,
            }
            for n, (league_id, week, content, saved_at) in enumerate(rows)
        ],
    }


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate rows for every table, covering nulls, duplicates, conflicts and corrupt files."""
    rng = random.Random(7)
    requests = [
        {
            "run_id": run_id,
            "league_id": rng.choice(
                [9001, 9001, 9001, 9002, 9003, 9006, 9101, 9102, 9104]
            ),
            "week": rng.choice([None, -1, 0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 2**31 - 1]),
            "requested_at": BASE_TIMESTAMP + timedelta(hours=rng.randrange(60)),
        }
        for run_id in rng.sample(range(9_000_000, 9_001_000), 90)
    ]
    parts = [
        {"p_partkey": -1, "p_name": "", "p_size": -7},
        {"p_partkey": -2, "p_brand": " ⚓ "},
    ]
    return {
        **_generate_hosted_tables(rng),
        **_generate_file_tables(rng),
        "run_requests": requests,
        "part": parts,
    }
