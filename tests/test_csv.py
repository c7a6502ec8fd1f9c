"""CSV parsing matches a character-by-character reference parser, and responses are saved losslessly."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, transform

from leaguetally.functions.csv_text import (
    has_records,
    header_fields,
    join_fields,
    split_fields,
    split_records,
)
from leaguetally.sources.csv_files import parse_csv_records
from leaguetally.storage import csv_pieces
from leaguetally.storage.league_folders import LeagueFolders
from tests import by_hand
from tests.helpers import assert_same_rows, evaluate
from tests.made_up import csv_text


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def parse_csv(spark, texts: list[str]) -> list:
    return evaluate(
        spark,
        lambda text: transform(split_records(text), split_fields),
        list(zip(texts)),
        "text string",
    )


def test_parsing_matches_reference_for_all_short_strings(spark):
    texts = generate_all_strings('a,"\r\n', 6) + generate_all_strings(
        '\ufeff"\\\n⚓', 4
    )
    assert parse_csv(spark, texts) == [by_hand.parse_csv(text) for text in texts]


def test_header_is_the_first_record(spark):
    texts = generate_all_strings('a,"\n\ufeff', 4)
    expected = [(by_hand.parse_csv(text) or [[None]])[0] for text in texts]
    assert evaluate(spark, header_fields, list(zip(texts)), "text string") == expected
    assert evaluate(spark, has_records, list(zip(texts)), "text string") == [
        len(by_hand.parse_csv(text)) > 1 for text in texts
    ]


def test_very_long_fields_and_records_do_not_overflow_the_stack(spark):
    records = [['a"\n' * 100_000, "b"], ["c"] * 100_000]
    assert parse_csv(spark, [csv_text(records)]) == [records]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.lists(st.none() | st.text(min_size=1), min_size=2), min_size=20))
def test_join_and_split_fields_round_trip(spark, records):
    rows = list(zip(records))
    assert (
        evaluate(
            spark,
            lambda values: split_fields(join_fields(values)),
            rows,
            "values array<string>",
        )
        == records
    )


@pytest.mark.parametrize("piece_bytes", [3, 40])
def test_chunked_read_matches_whole_file_read(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(csv_pieces, "READ_AHEAD_BYTES", 4)
    rng, expected = random.Random(0), []
    for league_id in range(40):
        text = rng.choice(["", "\ufeff"]) + "".join(
            rng.choices('aé,,""\r\n\n\ufeff', k=5 * league_id)
        )
        (tmp_path / "leagues" / str(league_id)).mkdir(parents=True)
        (tmp_path / "leagues" / str(league_id) / "responses.csv").write_bytes(
            text.encode()
        )
        header, *records = by_hand.parse_csv(text) or [None]
        expected += [
            (league_id, header, record_no, record)
            for record_no, record in enumerate(records, 1)
        ]
    chunks_df = (
        LeagueFolders(spark, str(tmp_path))
        .listing()
        .form_exports()
        .withColumn("task", spark_partition_id())
    )
    assert chunks_df.filter("league_id = 39").select("task").distinct().count() > 1
    assert_same_rows(parse_csv_records(chunks_df, col("header")), expected)
