"""Test the packing and compression of responses stored for downstream steps."""

import gzip
from leaguetally.operators.packing import (
    MISSING,
    SEPARATOR,
    pack_answers,
    unpack_answers,
)
from leaguetally.queries import QUERIES
from tests.helpers import assert_same_rows


def test_pack_and_unpack_answers_round_trip(spark):
    # The control characters and invalid UTF-8 are synthetic test data.
    answer_lists = [
        None,
        [],
        [""],
        [None],
        ["", None, "é", ""],
        [MISSING],
        [f"a{SEPARATOR}b", None],
    ]
    entries = spark.createDataFrame(
        list(enumerate(answer_lists)), "id int, answers array<string>"
    )
    assert_same_rows(unpack_answers(pack_answers(entries)), enumerate(answer_lists))
    assert_same_rows(
        pack_answers(entries).dropna(subset="packed").select("id"), [(2,), (3,), (4,)]
    )
    invalid_utf8_df = spark.sql("SELECT array(string(X'C3'), string(X'A9')) AS answers")
    assert_same_rows(
        unpack_answers(pack_answers(invalid_utf8_df)).selectExpr("hex(answers[0])"),
        [("C3",)],
    )


def test_stored_responses_compression_ratio_exceeds_five(spark, data_dir, tmp_path):
    QUERIES["stored_hosted_responses"](spark, data_dir, str(tmp_path))
    compressed_parts = [
        path.read_bytes() for path in (tmp_path / "long_responses.csv").glob("part-*")
    ]
    assert (
        0
        < 5 * sum(map(len, compressed_parts))
        < sum(len(gzip.decompress(part)) for part in compressed_parts)
    )
