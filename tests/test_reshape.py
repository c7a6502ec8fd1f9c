"""Test unpivoting, positional column renaming and answer splitting."""

import pytest

from leaguetally.form import SplitRule
from leaguetally.operators.reshape import (
    drop_timestamp,
    long_responses,
    melt,
    rename_by_position,
    split_answers,
)
from tests.helpers import assert_same_rows


def test_melt_preserves_nulls_duplicates_and_common_type(spark):
    wide_df = spark.createDataFrame(
        [(1, 5, None), (1, 5, None)], "id int, `a.b` int, `c``d` int"
    )
    long_df = melt(wide_df, ["id"], ["a.b", "c`d"], "amount", "name")
    assert long_df.dtypes == [("id", "int"), ("amount", "int"), ("name", "string")]
    assert_same_rows(long_df, [(1, 5, "a.b"), (1, None, "c`d")] * 2)


def test_melt_requires_at_least_one_value_column(spark):
    with pytest.raises(ValueError, match="at least one"):
        melt(spark.range(1), ["id"], [])


def test_renames_form_columns_by_position_with_or_without_timestamp(spark):
    form = spark.createDataFrame(
        [tuple("abcdefg")],
        ["Timestamp", "Who?", "Crew.", "Pay", "Vote", "Same", "Same"],
    )
    expected = ["player_name", "team", "pay_type", "split_type", "Q00", "Q01"]
    assert rename_by_position(drop_timestamp(form)).columns == expected
    assert rename_by_position(drop_timestamp(drop_timestamp(form))).columns == expected


def test_two_part_answers_always_split_into_two_rows(spark):
    cases = {
        "A.  B.": ("A", "B"),
        "A": ("A", None),
        "A.": ("A", ""),
        "St. A. B": ("St", "A"),
        None: (None, None),
    }
    rows = [(cell, cell, question) for cell in cases for question in ("Q25", "Q26")]
    expected = [(cell, cell, "Q25", 1) for cell in cases]
    expected += [
        (cell, answer, "Q26", part)
        for cell, pair in cases.items()
        for part, answer in enumerate(pair, 1)
    ]
    assert_same_rows(
        split_answers(
            spark.createDataFrame(rows, ["cell", "answer", "question_number"])
        ),
        expected,
    )


def test_split_rule_is_configurable(spark):
    entries = spark.createDataFrame(
        [(1, ["a|b", "x | y|z|w"]), (2, [])], "id int, answers array<string>"
    )
    expected = [
        (1, "a|b", "Q00", 1),
        (1, "x", "Q01", 1),
        (1, "y", "Q01", 2),
        (1, "z", "Q01", 3),
    ]
    assert_same_rows(long_responses(entries, SplitRule(("Q01",), "|", 3)), expected)
    assert long_responses(entries, SplitRule(questions=())).count() == 2
    with pytest.raises(ValueError, match="at least one part"):
        SplitRule(parts=0)
