"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import pytest

from leaguetally.llm.decontamination import measure_contamination, drop_contaminated
from leaguetally.operators import joins
from tests.helpers import assert_same_rows
from tests.llm.made_up import documents, generate_text, with_conflicting_columns

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(doc_id, text: str | None, items: list[tuple]) -> tuple:
    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        n = min(len(item_tokens), 10)
        ngrams = {
            item_tokens[i : i + n]
            for i in range(len(item_tokens) - n + 1)
            if item_tokens
        }
        for start in (
            i for i in range(len(doc_tokens)) if doc_tokens[i : i + n] in ngrams
        ):
            matched_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    return doc_id, len(doc_tokens), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_contamination_matches_brute_force(spark, plans, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    question_words = generate_text(rng, 30).split()
    other_question = generate_text(rng, 12, "bb")
    xy_texts = [
        " ".join(rng.choices("xy", k=length)) for length in (25, 25, 9, 300, 300, 300)
    ]
    items = [
        (1, " ".join(question_words)),
        (10, other_question),
        (2, other_question),
        (2, other_question),
        (3, "Solo"),
        (4, "À deux"),
        (5, "a b c"),
    ]
    items += [
        (6, None),
        (7, "?!"),
        (None, "no id"),
        (8, "la " * 12),
        *enumerate(xy_texts[:3], 20),
    ]
    texts = [
        " ".join(question_words[3:13]).upper(),
        " ".join(question_words[3:12]),
        "_\n".join([*question_words[:11], "gap", *question_words[12:]]),
        " ".join(reversed(question_words)),
        f"{generate_text(rng, 40_000)} {other_question}",
        "solo, solos: à deux À-deux 😀 a b a b c",
        "la " * 9,
        "la " * 15,
        *xy_texts[3:],
        "",
        None,
    ]
    rows = [*enumerate(texts), (None, "with no id")]
    result_df = measure_contamination(
        documents(spark, rows + rows[:2]),
        with_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA)),
    )
    assert_same_rows(
        result_df,
        [brute_force_contamination(doc_id, text, items) for doc_id, text in rows],
    )
    assert not re.search("Python|Pandas|Arrow", "".join(plans))


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    items_df = spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    assert_same_rows(drop_contaminated(docs_df, items_df.limit(0)), docs_df)
    assert measure_contamination(documents(spark, []), items_df).isEmpty()
