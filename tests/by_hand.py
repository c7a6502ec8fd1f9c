"""Naive pure-Python reference implementations of the rules, used to verify the Spark results."""

import io
import re
import string
import zipfile
from collections import defaultdict
from xml.dom import minidom

from tests.made_up import ANSWER_KEY_HEADER

CHOICE_QUESTION_POSITIONS = [
    position for position in range(48) if position not in (25, 26)
]
KEY_FIELDS = [
    "question_number",
    "points",
    "included",
    "multiple_answers",
    "correct_answer",
]


def trim(text):
    return text and text.strip(" ")


def normalise(text: str) -> str:
    return "".join(
        character for character in text.lower() if character not in string.punctuation
    )


def plain(text):
    return text and trim(normalise(text))


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def deduplicate(submissions: list[dict]) -> list[dict]:
    return list({row["submission_id"]: row for row in submissions}.values())


def cells(submission: dict) -> list:
    return [trim(submission.get(f"q{position:02d}")) for position in range(49)]


def votes(submission: dict) -> list[tuple[str, str]]:
    answers = cells(submission)
    return [
        (f"Q{position:02d}", answers[position])
        for position in CHOICE_QUESTION_POSITIONS
        if answers[position]
    ]


def responses(answers: list) -> list[tuple]:
    """Return (question number, answer) for every graded question part."""
    rows = []
    for position, cell in enumerate(answers):
        parts = (
            [cell]
            if position != 26
            else [*([] if cell is None else cell.split(".")), None, None][:2]
        )
        rows += [(f"Q{position:02d}", trim(part)) for part in parts]
    return rows


def is_correct(answer, line: dict):
    if line["included"] is None or line["multiple_answers"] is None:
        return None
    if not line["included"]:
        return False
    if not line["multiple_answers"]:
        return answer == line["correct_answer"]
    if answer is None or line["correct_answer"] is None:
        return None
    return normalise(answer) in normalise(line["correct_answer"])


def grade_against_key(answers: list, answer_key: list[dict]) -> list[tuple]:
    """Return (question number, answer, key line, correctness, score) for each answer and matching key line."""
    lines = group_by(answer_key, lambda line: line["question_number"])
    graded = (
        (question_number, answer, line, is_correct(answer, line))
        for question_number, answer in responses(answers)
        for line in lines[question_number]
    )
    return [
        (
            *row,
            (
                None
                if row[3] is None or row[2]["points"] is None
                else row[2]["points"] * row[3]
            ),
        )
        for row in graded
    ]


def standings(entries: list[tuple], answer_key: list[dict]) -> list[tuple]:
    """Compute (team, pay type, rank, score) rows from (team, pay type, answers) entries."""
    scores = defaultdict(list)
    for team, pay_type, answers in entries:
        if answers and answer_key:
            scores[trim(team), trim(pay_type)] += [
                row[-1]
                for row in grade_against_key(answers, answer_key)
                if row[-1] is not None
            ]
    totals = {
        team: round(sum(team_scores), 6) if team_scores else None
        for team, team_scores in scores.items()
    }
    non_null_totals = [total for total in totals.values() if total is not None]
    return [
        (
            *team,
            1 + sum(total is None or other > total for other in non_null_totals),
            total,
        )
        for team, total in totals.items()
    ]


def get_latest_keys(lines: list[dict]) -> dict[int, list[dict]]:
    lines_by_week = group_by(lines, lambda line: (line["league_id"], line["week"]))
    return {
        league_id: lines_by_week[league_id, week]
        for league_id, week in sorted(lines_by_week)
    }


def levenshtein(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def parse_csv(text: str) -> list[list]:
    text = text.removeprefix("\ufeff")
    records, fields, state, position = [], [""], "line start", 0
    while position < len(text):
        character = text[position]
        pair = text[position : position + 2]
        position += 2 if pair == ('""' if state == "quoted" else "\r\n") else 1
        if state == "quoted":
            if character == '"' and pair != '""':
                state = "plain"
            else:
                fields[-1] += character
        elif character == "\n" or pair == "\r\n":
            records += [fields] * (state != "line start")
            fields, state = [""], "line start"
        elif character == ",":
            fields, state = [*fields, ""], "field start"
        elif character == '"' and state != "plain":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return [
        [field or None for field in record]
        for record in records + [fields] * (state != "line start")
    ]


def parse_export_entries(text: str) -> list[tuple]:
    header, *records = parse_csv(text) or [[None]]
    aligned_records = (
        (record + [None] * len(header))[header[0] == "Timestamp" : len(header)]
        for record in records
    )
    return [(*(record + [None] * 3)[1:3], record[4:]) for record in aligned_records]


def sheet(content: bytes) -> dict | None:
    """Map (row, column) to (cell type, text) for a workbook's first sheet. Return None for an invalid zip file."""
    try:
        package = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(package.read(part)).getElementsByTagName(tag)
            if part in package.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    part = "xl/" + targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].removeprefix("/xl/")
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    values = {}
    for cell in find_elements(part, "c"):
        address = cell.getAttribute("r")
        cell_type = cell.getAttribute("t")
        text = get_text(cell, "v") + get_text(cell, "t")
        text = (
            shared_strings[int(text)]
            if cell_type == "s"
            else ["FALSE", "TRUE"][int(text)] if cell_type == "b" else text
        )
        if text and cell_type != "e":
            values[int(address[1:]), ord(address[0]) - 64] = {
                "": "number",
                "b": "boolean",
            }.get(cell_type, "text"), text
    return values


def parse_sheet_lines(values: dict) -> list[dict]:
    columns = {
        text: column
        for (row, column), (_, text) in sorted(values.items(), reverse=True)
        if row == 1
    }
    lines = []
    for row in sorted({row for row, _ in values} - {1}):
        question_number, points, included, multiple_answers, answer = (
            values.get((row, columns.get(name)), ("", "")) for name in ANSWER_KEY_HEADER
        )
        is_number = points[0] == "number" or re.fullmatch(
            r"[0-9]+(\.[0-9]+)?", points[1]
        )
        flags = (
            {"true": True, "false": False}.get(text.lower())
            for _, text in (included, multiple_answers)
        )
        parsed_values = [
            question_number[1] or None,
            float(points[1]) if is_number else None,
            *flags,
            answer[1] or None,
        ]
        lines.append({"sheet_row": row, **dict(zip(KEY_FIELDS, parsed_values))})
    return lines


def sort_by_save_order(workbooks: list[dict]) -> list[dict]:
    return sorted(
        workbooks, key=lambda workbook: (workbook["saved_at"], workbook["workbook_id"])
    )


def get_workbook_keys(workbooks: list[dict]) -> dict[tuple, tuple[int, list[dict]]]:
    """Map each (league, week) to the id and key lines of its latest readable workbook."""
    parsed_workbooks = (
        (workbook, sheet(workbook["xlsx_bytes"]))
        for workbook in sort_by_save_order(workbooks)
    )
    return {
        (workbook["league_id"], workbook["week"]): (
            workbook["workbook_id"],
            parse_sheet_lines(values),
        )
        for workbook, values in parsed_workbooks
        if values is not None
    }
