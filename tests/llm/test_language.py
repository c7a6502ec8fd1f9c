"""Test the recurrent network and language identification on held-out text."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from leaguetally.llm.language import (
    fit_language_model,
    keep_known_languages,
    predict_language,
    predict_language_spans,
)
from leaguetally.llm.queries import document_languages
from leaguetally.llm.recurrent import (
    Network,
    compute_gradients,
    predict_positions,
    init_network,
)
from tests.llm.made_up import documents, generate_text


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 60 + ["bb"] * 6)
    ]
    edge_cases = [
        rows[0],
        (None, "kari", "aa"),
        (70, None, "cc"),
        (71, "", "cc"),
        (72, "kari", None),
    ]
    return documents(spark, rows + edge_cases)


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, steps=40)


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(3 * weights.astype(float) for weights in init_network(3, 4, rng))
    )
    windows = rng.integers(0, 5, (4, 7))
    lengths = np.array([7, 3, 1, 7])
    labels = np.array([0, 1, 2, 1])

    def compute_loss(perturbed_network: Network) -> float:
        true_label_probs = predict_positions(perturbed_network, windows, lengths)[
            :, labels, range(4)
        ]
        return -np.log(true_label_probs[true_label_probs > 0]).mean()

    for name, gradient in (
        compute_gradients(network, windows, lengths, labels)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = init_network(2, 4, np.random.default_rng(0))
    windows = np.array([[1, 2, 3, 0], [1, 2, 3, 9], [9, 2, 3, 0], [1, 2, 9, 0]])
    baseline, padding_changed, left_changed, right_changed = predict_positions(
        network, windows, np.full(4, 3)
    )[1, 0]
    assert baseline == padding_changed and baseline not in (left_changed, right_changed)


def test_accuracy_on_held_out_documents(spark, given_data):
    labelled_df = spark.read.parquet(str(given_data / "sf0.01" / "documents.parquet"))
    predictions = (
        document_languages(spark, str(given_data / "sf0.01"))
        .join(labelled_df, "doc_id")
        .toPandas()
    )
    assert (
        len(predictions) == labelled_df.count()
        and predictions.score.between(0, 1).all()
    )
    assert 0.15 < predictions.held_out.mean() < 0.25
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark, model):
    rng = random.Random(1)
    long_text = f"{generate_text(rng, 20_000)} {generate_text(rng, 60_000, 'bb')}"
    expected = {
        None: "und",
        "": "und",
        "1 + 3 ⚓\n": "und",
        "karito muna": "aa",
        "élouv çbre": "bb",
        long_text: "bb",
    }
    docs_df = documents(spark, [(None, text, "aa") for text in expected] * 2)
    predictions = [
        row[0] for row in docs_df.select(predict_language(col("text"), model)).collect()
    ]
    assert [prediction.lang_pred for prediction in predictions] == [
        *expected.values()
    ] * 2
    assert predictions[0].score == 0
    assert (
        predictions[-1].score == pytest.approx(0.8, abs=0.05)
        and predictions[-1].certainty > 0.95
    )

    filtered_df = keep_known_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 6
    assert keep_known_languages(documents(spark, []), model).isEmpty()


def test_spans_mark_language_boundaries(spark, model):
    rng = random.Random(2)
    aa_text = generate_text(rng, 50)
    bb_text = " " + generate_text(rng, 50, "bb")
    docs_df = documents(spark, [(1, aa_text + bb_text), (2, None)])
    (mixed_spans,), (null_text_spans,) = docs_df.select(
        predict_language_spans(col("text"), model)
    ).collect()
    assert (mixed_spans[0].start, mixed_spans[0].lang) == (0, "aa")
    assert (mixed_spans[-1].end, mixed_spans[-1].lang) == (
        len((aa_text + bb_text).encode()),
        "bb",
    )
    assert [mixed_spans[0].end, mixed_spans[-1].start] == pytest.approx(
        [len(aa_text)] * 2, abs=64
    )
    assert null_text_spans == []


def test_model_is_independent_of_partitioning(examples, model):
    refitted_model = fit_language_model(examples.repartition(5), steps=40)
    assert refitted_model.languages == model.languages == ["aa", "bb"]
    assert all(map(np.array_equal, refitted_model.network, model.network))


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, []))
    assert tuple(
        documents(spark, [(1, "kari")])
        .select(predict_language(col("text"), model))
        .first()[0]
    ) == ("und", 0, 0)
    assert (
        keep_known_languages(
            documents(spark, [(1, "kari"), (2, "12"), (3, None)]), model
        ).count()
        == 1
    )
