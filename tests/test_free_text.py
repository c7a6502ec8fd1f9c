"""Free-text classification uses rules when there is no prior ruling and is accurate on held-out rulings."""

import itertools
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from leaguetally.models.free_text import judge_appeals, judge_free_text
from tests.helpers import add_rows
from tests.made_up import make_answer_key_row, make_submission


def make_appeal(appeal_id: int, answer: str, granted: bool | None) -> dict:
    ruling = {"granted": granted, "granted_as": "Ann betrays Bo" if granted else None}
    return {
        "appeal_id": appeal_id,
        "league_id": 2,
        "answer": answer,
        "correct_answer": "Ann betrays Bo",
        **ruling,
    }


def get_verdicts_by_answer(spark, data_dir, answers) -> dict:
    common_answers = ["Brannock betrays Dell", "Ysolde betrays Dellam"] * 400
    add_rows(
        data_dir,
        "submissions",
        [
            make_submission(n, q25=text)
            for n, text in enumerate([*answers, *common_answers, None, " "])
        ],
    )
    accepted = "Brannock betrays Dell, Ysolde betrays Dellam,"
    add_rows(
        data_dir,
        "answer_keys",
        [make_answer_key_row(1, "Q25", accepted, 4.0, multiple_answers=True)],
    )
    predictions = judge_free_text(spark, str(data_dir)).collect()
    assert all(row.points_withheld == 4 * row.same_meaning for row in predictions)
    return {row.answer: row.verdict for row in predictions}


def test_verdicts_consider_all_tokens_and_fall_back_to_prior_rulings(spark, tmp_path):
    # The answers and rulings are synthetic, and the misspellings are intentional.
    rulings = [
        ("No doubt Ann betrays Bo", True),
        ("Ann double-crosses Bo", True),
        *[("Ann saves Bo", False)] * 6,
    ]
    rulings += [
        ("Well, as my cousin says, I think that Ann betrays Bo, probably at dawn", True)
    ]
    add_rows(
        tmp_path,
        "appeals",
        [make_appeal(n, *ruling) for n, ruling in enumerate(rulings)],
    )
    answers_by_verdict = {
        "misspelt": [
            "Brannock betrays Dlel",
            "Branock betrays Dell",
            "Brannockb etrays Dell",
            "Ysolde betrays Dellan",
        ],
        "reworded": [
            "Brannock will betray Dell",
            "Brannock's going to betray Dell",
            "Dell is betrayed by Brannock",
            "No doubt Brannock betrays Dell",
            "Brannock double-crosses Dell",
        ],
        "rambling": [
            "I think that Brannock betrays Dell,\nprobably at dawn",
            "Well, " + "as my cousin says, " * 300 + "Brannock betrays Dell",
        ],
        "unsure": [
            "Anyone but Brannock betrays Dell",
            "Brannock refuses to betray Dell",
            "Brannock watches as Tessaly betrays Dell",
            "Brannock betrays Ysolde and Ysolde betrays Dell",
            "Brannock betrays Dell, or else the other way about",
            "Dell double-crosses Brannock",
            "Brannock Dell",
        ],
        "taken_back": [
            "Brannock never betrays Dell",
            "No chance Brannock betrays Dell",
            "It is unlikely Brannock betrays Dell",
            "Brannock wouldn't betray Dell",
            "I doubt Brannock betrays Dell",
        ],
        "different": [
            "Brannock's sister betrays Dell",
            "Brannock betrays Dell's cousin",
            "Brannock saves Dell",
            "Brannock betrays Dellam",
            "Brannock betrays Delam",
            "Dell betrays Brannock",
            "Brannock is betrayed by Dell",
            "🤷",
        ],
    }
    expected = {
        answer: verdict
        for verdict, answers in answers_by_verdict.items()
        for answer in answers
    }
    assert get_verdicts_by_answer(spark, tmp_path, expected) == expected


def test_learns_entity_aliases_from_repeatedly_granted_appeals(spark, tmp_path):
    # The answers and rulings are synthetic. "Marsh" can refer to either entity, and "Quell" was accepted only once.
    granted_answers = [
        f"{subject} {verb} Bo"
        for subject in ("Thorne", "Marsh")
        for verb in ("betrays", "betrayed", "will betray")
    ]
    granted_answers += [
        "Ann betrays Marsh",
        "Ann will betray Marsh",
        "Ann betrayed Marsh",
    ]
    granted_answers += ["Thorne betrays Bo!", "Quell betrays Bo"]
    expected = {
        "Thorne betrays Bo": "reworded",
        "Bo is betrayed by Ann Thorne": "reworded",
        "Thorne never betrays Bo": "taken_back",
        "Bo betrays Thorne": "different",
        "Thorne's cook betrays Bo": "different",
        "Marsh betrays Bo": "unsure",
        "Quell betrays Bo": "unsure",
    }
    rulings = [
        *((answer, True) for answer in granted_answers),
        *((answer, None) for answer in expected),
    ]
    add_rows(
        tmp_path,
        "appeals",
        [make_appeal(n, *ruling) for n, ruling in enumerate(rulings)],
    )
    assert {
        row.answer: row.verdict for row in judge_appeals(spark, str(tmp_path)).collect()
    } == expected


def test_corrects_typos_without_prior_rulings(spark, tmp_path):
    # The statements and their typos are synthetic.
    rng = random.Random(11)
    names = ["Brannock", "Dell", "Dellam", "Ysoldë", "O'Marrow", "Tessaly"]
    statements = [
        f"{subject} betrays {target}"
        for subject, target in itertools.permutations(names, 2)
    ]
    accepted = rng.sample(statements, 8)

    def add_typo(text: str) -> str:
        pos = rng.randrange(len(text) - 1)
        typo = rng.choice(
            [
                text[pos + 1],
                "x" + text[pos + 1],
                text[pos] + text[pos : pos + 2],
                text[pos + 1] + text[pos],
            ]
        )
        return text[:pos] + typo + text[pos + 2 :]

    original_by_typo = {
        add_typo(statement): statement for statement in rng.choices(statements, k=600)
    }
    add_rows(
        tmp_path,
        "submissions",
        [
            make_submission(n, q25=text)
            for n, text in enumerate([*original_by_typo, *statements * 100])
        ],
    )
    add_rows(
        tmp_path,
        "answer_keys",
        [make_answer_key_row(1, "Q25", ", ".join(accepted), multiple_answers=True)],
    )
    predictions = judge_free_text(spark, str(tmp_path)).collect()
    predicted_matches = {
        (row.answer, row.accepted_answer) for row in predictions if row.same_meaning
    }
    expected_matches = {
        (row.answer, original_by_typo[row.answer])
        for row in predictions
        if original_by_typo.get(row.answer) in accepted
    }
    assert len(predicted_matches & expected_matches) >= 0.95 * len(predicted_matches)
    assert len(predicted_matches & expected_matches) >= 0.9 * len(expected_matches)


def test_predicts_held_out_rulings_including_negations_possessives_and_third_parties(
    spark, given_data, tmp_path
):
    labelled_df = (
        spark.read.parquet(str(given_data / "sf0.1" / "appeals.parquet"))
        .dropna(subset="granted")
        .distinct()
    )
    masked_labels = {
        name: when(F.hash("appeal_id") % 4 != 0, col(name))
        for name in ("granted", "granted_as")
    }
    labelled_df.withColumns(masked_labels).write.parquet(
        str(tmp_path / "appeals.parquet")
    )
    predictions = (
        judge_appeals(spark, str(tmp_path))
        .join(labelled_df.select("appeal_id", "granted"), "appeal_id")
        .toPandas()
    )
    assert predictions.same_meaning[predictions.granted].mean() >= 0.93
    for pattern in [
        "",
        r"\b(?:no|not|never|doubt)\b|n't",
        r"'s\b",
        r"watches|anyone but|, not ",
    ]:
        subset = predictions[
            predictions.answer.str.contains(pattern, case=False, na=False)
        ]
        assert len(subset) > 100 and subset.granted[subset.same_meaning].mean() >= 0.95
