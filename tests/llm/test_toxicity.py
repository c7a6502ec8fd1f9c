"""Test text normalisation, lexicon matching and lexicon fitting. The insults and their obfuscations are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import col

from leaguetally.llm.folding import extract_normalised_words
from leaguetally.llm.lexicon import fit_lexicon
from leaguetally.llm.queries import document_toxicity
from leaguetally.llm.toxicity import Lexicon, drop_toxic, score_toxicity
from tests.llm.made_up import documents, apply_random_edits, generate_text, with_insults

LEXICON = Lexicon(
    {"slobbet": 2.0, "grub*": 1.0, "grubnik": 3.0, "wet sock": 0.5},
    ["slobbet pie", "pub grub"],
)
LABEL_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, texts, lexicon: Lexicon = LEXICON) -> list:
    docs_df = documents(spark, [(None, text) for text in texts])
    return [
        row[0] for row in docs_df.select(score_toxicity(col("text"), lexicon)).collect()
    ]


@pytest.mark.parametrize(
    "disguise",
    [
        "SLOBBET!!",
        "5l0bb3t",
        "s1obbet",
        "$lobbet$$$",
        "ѕlоbbеt",
        "ｓｌｏｂｂｅｔ",
        "slo\u200bbbet",
        "𝐬𝐥𝐨𝐛𝐛𝐞𝐭",
    ],
)
def test_normalises_obfuscated_spellings(disguise):
    assert extract_normalised_words(disguise) == extract_normalised_words("slobbet")


def test_accents_and_plain_numbers_are_not_treated_as_obfuscation():
    assert extract_normalised_words("pâté") != extract_normalised_words("pate")
    assert extract_normalised_words("5105") != extract_normalised_words("5l05")


def test_matches_respect_word_boundaries_stems_and_exceptions(spark):
    expected = {
        "Slobbet, slobbet.": {"slobbet": 2},
        "slobbets and unslobbet": {},
        "grubby grubnik grubniks": {"grub*": 2, "grubnik": 1},
        "a wet,\n sock": {"wet sock": 1},
        "slobbet pie and pub grub": {},
        "slobbet pie for a slobbet at the pub grubber": {"slobbet": 1, "grub*": 1},
        "": {},
        None: {},
    }
    results = score_texts(spark, expected)
    assert [result.matches for result in results] == list(expected.values())
    assert [result.score > 0 for result in results] == list(
        map(bool, expected.values())
    )


def test_scores_are_normalised_by_full_text_length(spark):
    lengths = [50, 950, 200_000]
    texts = ["word " * (length - 1) + "slobbet" for length in lengths]
    scores = [result.score for result in score_texts(spark, texts)]
    assert scores == pytest.approx(
        [1 - math.exp(-200 / (length + 50)) for length in lengths]
    )

    docs_df = documents(
        spark, [(1, texts[0]), (2, texts[1]), (2, texts[1]), (None, None)]
    )
    filtered_df = drop_toxic(docs_df, LEXICON)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [2, 2, None]


def test_learns_toxic_words_and_stems_but_not_cooccurring_words(spark):
    rng = random.Random(0)
    insults = ["zorp"] * 40 + [
        f"vexo{first_char}{second_char}"
        for first_char in "bcdfghjkm"
        for second_char in "pqrwxyz"
    ]
    base_text = with_insults(
        rng, generate_text(rng, 30) + " bystander " + generate_text(rng, 30), insults
    )
    toxic_texts = [
        with_insults(rng, generate_text(rng, 60), insults) for _ in range(20)
    ]
    toxic_texts += [apply_random_edits(rng, base_text, 1) for _ in range(20)]
    texts = [*toxic_texts, *(generate_text(rng, 60) for _ in range(300)), None, ""]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ] + [(0, 0), (50, None), (None, 1)]
    lexicon = fit_lexicon(
        documents(spark, list(enumerate(texts))),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    results = score_texts(
        spark,
        [
            f"{generate_text(rng, 40)} {word}"
            for word in ("Z0RP", "vexonew", "bystander")
        ],
        lexicon,
    )
    assert [result.score >= 0.5 for result in results] == [True, True, False]


def test_lexicon_is_empty_without_both_classes(spark):
    for labels in ([], [(1, 1)]):
        assert not fit_lexicon(
            documents(spark, [(1, "zorp")]), spark.createDataFrame(labels, LABEL_SCHEMA)
        ).weights
    lexicon = fit_lexicon(
        documents(spark, []), spark.createDataFrame([(1, 1), (2, 0)], LABEL_SCHEMA)
    )
    assert (
        score_texts(spark, ["zorp"], lexicon)[0].score
        == score_texts(spark, ["zorp"], Lexicon({}, ()))[0].score
        == 0
    )
    assert score_texts(spark, []) == []


def test_recall_and_precision_on_held_out_documents(spark, given_data):
    labels_df = spark.read.parquet(str(given_data / "sf0.1" / "labels.parquet"))
    predictions = (
        document_toxicity(spark, str(given_data / "sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.9
    assert predictions.toxic[predictions.predicted == 1].mean() >= 0.95
