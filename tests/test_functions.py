"""Unit tests for column expressions against manually computed expected values."""

import string
from datetime import date

from pyspark.sql.functions import struct

from leaguetally.functions import headers, labels, matching, text
from tests.helpers import evaluate


def assert_function_results(spark, function, schema: str, cases: list[tuple]) -> None:
    """Check ``function`` against each case, given as its arguments followed by the expected result."""
    assert evaluate(spark, function, [case[:-1] for case in cases], schema) == [
        case[-1] for case in cases
    ]


def test_parses_label_and_points_from_header(spark):
    cases = [
        ("Harbor Keeper (3 Points)", ("Harbor Keeper", 3)),
        ("Name TWO upsets.  (2 Points Each)", ("Name TWO upsets.", 2)),
        ("Does it ship? (1 point each) [Ring]", ("Does it ship?  [Ring]", 1)),
        ("How many toasts?", ("How many toasts?", None)),
        ("Who (if anyone) wins? (5 Points)", ("Who", None)),
        ("Ships? [Ring]", ("Ships? [Ring] [Ring]", None)),
        ("Pair (2 Points) [A] [B]", ("Pair  [A]", 2)),
        ("Bare (3)", ("Bare", None)),
        ("Open (+4", ("Open", 4)),
        ("Twice (4(5 Points)", ("Twice", 4)),
        ("Half (-2.5 Points)", ("Half", -2)),
        ("Spaced ( 3 Points)", ("Spaced", None)),
        ("Huge (99999999999 Points)", ("Huge", None)),
        ("Two\nlines\t(6 Points)", ("Two\nlines", 6)),
        (None, (None, None)),
    ]
    assert_function_results(
        spark,
        lambda header: struct(headers.label(header), headers.points(header)),
        "header string",
        cases,
    )


def test_question_number_and_position_round_trip(spark):
    pairs = [(0, "Q00"), (9, "Q09"), (99, "Q99"), (100, "Q100")]
    invalid_cases = [
        (number, None)
        for number in ("q07", "Q7", "Q007", "Q07 ", "Q07\n", "07", "Q99999999999", None)
    ]
    assert_function_results(spark, headers.question_number, "position int", pairs)
    assert_function_results(
        spark,
        headers.question_position,
        "number string",
        [pair[::-1] for pair in pairs] + invalid_cases,
    )


def test_normalise_removes_only_ascii_punctuation(spark):
    cases = [
        (string.punctuation, ""),
        (" It’s  ÉMILE's!\u00a0", " it’s  émiles\u00a0"),
        ("¿Qué?", "¿qué"),
        (None, None),
    ]
    assert_function_results(spark, text.normalise, "answer string", cases)


def test_trim_strips_control_characters_but_keeps_non_breaking_spaces(spark):
    assert_function_results(
        spark,
        text.trim_controls,
        "header string",
        [("\x00\t a b\r\n", "a b"), (" a\u00a0", "a\u00a0"), (" ", "")],
    )


def test_guessed_count_accepts_only_one_to_nine_ascii_digits(spark):
    invalid_cases = [
        (guess, None) for guess in ("1234567890", "-3", "1,000", "5\n", "٣", "", None)
    ]
    assert_function_results(
        spark,
        text.guessed_count,
        "guess string",
        [(" 007 ", 7), ("999999999", 999_999_999), *invalid_cases],
    )


def test_formats_scores_as_plain_decimals(spark):
    cases = [
        (41.0, "41.0"),
        (7.25, "7.25"),
        (0.0, "0.0"),
        (-0.5, "-0.5"),
        (1e-6, "0.000001"),
        (1e8, "100000000.0"),
    ]
    assert_function_results(
        spark,
        text.plain_decimal,
        "score double",
        [*cases, (10.05, "10.05"), (None, None)],
    )


def test_score_formatting_is_consistent_across_direct_cast_boundaries(spark):
    boundary_scores = [
        (whole * 64 + numerator) / 64
        for whole in (-(10**7), -1, 0, 10**7 - 1, 10**7)
        for numerator in range(1, 64)
    ]
    cases = [(score, f"{score:.6f}".rstrip("0")) for score in boundary_scores]
    cases += [
        (-0.0, "0.0"),
        (1e7, "10000000.0"),
        (1 / 128, "0.007813"),
        (float("inf"), "Infinity"),
    ]
    assert_function_results(spark, text.plain_decimal, "score double", cases)


def test_answer_matching_rules(spark):
    def grade_answer(included, is_multi_answer, answer, correct_answer):
        return matching.is_correct(
            matching.normalise_for_matching(answer, is_multi_answer),
            matching.normalise_for_matching(correct_answer, is_multi_answer),
            included,
            is_multi_answer,
        )

    cases = [
        (False, False, "Yes", "Yes", False),
        (False, True, None, None, False),
        (False, None, "Yes", "Yes", None),
        (None, False, "Yes", "Yes", None),
        (True, False, "Yes", "Yes", True),
        (True, False, "yes", "Yes", False),
        (True, False, "Yes", "Yes ", False),
        (True, False, None, "Yes", False),
        (True, False, None, None, True),
        (True, True, "RED beats blue!", "Red beats Blue, Green beats Gold", True),
        (True, True, "Red  beats Blue", "Red beats Blue", False),
        (True, True, "Red beats Blue twice", "Red beats Blue", False),
        (True, True, "NATION_1", "Nation_12", True),
        (True, True, "it’s", "it's", False),
        (True, True, "", "Red", True),
        (True, True, None, "Red", None),
        (True, True, "Red", None, None),
    ]
    assert_function_results(
        spark,
        grade_answer,
        "included boolean, multiple boolean, answer string, key string",
        cases,
    )


def test_points_are_all_or_nothing(spark):
    cases = [
        (True, 2.5, 2.5),
        (False, 2.5, 0.0),
        (False, float("inf"), 0.0),
        (None, 2.5, None),
        (False, None, None),
    ]
    assert_function_results(
        spark, matching.points_earned, "correct boolean, points double", cases
    )


def test_rounds_totals_to_six_decimal_places(spark):
    cases = [
        (0.1 + 0.2, 0.3),
        (41.015625, 41.015625),
        (0.0078125, 0.007813),
        (None, None),
    ]
    assert_function_results(spark, matching.rounded, "total double", cases)


def test_parses_week_only_from_exact_labels(spark):
    invalid_cases = [
        (label, None)
        for label in (
            "episode 1 Rank",
            "Episode 01 Rank",
            "Episode 1 Rank ",
            "Team",
            None,
        )
    ]
    assert_function_results(
        spark,
        labels.week_of_label,
        "label string",
        [("Episode 12 Rank", 12), ("Episode 3 Score", 3), *invalid_cases],
    )
