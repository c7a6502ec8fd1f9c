"""Language identification: a recurrent network classifies every byte, and probabilities are pooled per text.

The full text is split into consecutive windows, which the network processes bidirectionally. The model
is only a few kilobytes and is serialised in the task closure, so prediction needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    ceil,
    col,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    substring,
    when,
    xxhash64,
)

from leaguetally.llm.batches import slice_by_bytes, configure_arrow_batch_size
from leaguetally.llm.corpus import uniform_draw
from leaguetally.llm.recurrent import Network, predict_positions, train
from leaguetally.operators.joins import lookup_join
from leaguetally.storage.scratch import materialise

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES = 64
WINDOWS_PER_BATCH = 1024


class LanguageModel(NamedTuple):
    """The language labels and the network that predicts them. ``network`` is None if there was no training data."""

    languages: Sequence[str]
    network: Network | None


def fit_language_model(
    docs: DataFrame,
    max_windows: int = 16_000,
    hidden_size: int = 8,
    steps: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Train on the documents that have a non-null ``lang`` and at least one letter in their ``text``.

    The training sample has at most ``max_windows`` windows, taken at random offsets and balanced across
    languages. ``doc_id`` is used only to seed the sampling. Increase ``hidden_size`` and ``steps`` when
    the languages are numerous or similar.
    """
    sample = _sample_windows(docs, max_windows, seed).toArrow().to_pydict()
    if not sample["lang"]:
        return LanguageModel([], None)
    languages, labels = np.unique(np.array(sample["lang"], object), return_inverse=True)
    windows, lengths, _ = _cut(sample["window"])
    return LanguageModel(
        list(languages), train(windows, lengths, labels, hidden_size, steps, seed)
    )


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the most likely language ``lang_pred``, its ``score`` and the network's ``certainty``.

    The score is the language's mean probability over all bytes; ties are broken by name. The certainty is
    the mean probability of each byte's predicted label, so it stays high for a mix of known languages.
    Null text, text with no letters, or an untrained model yields ``und`` with zero score and certainty.
    """

    @arrow_udf("lang_pred string, score double, certainty double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _pool_predictions(model, chunk.to_pylist())
                for chunk in slice_by_bytes(texts)
            ]
        )

    configure_arrow_batch_size()
    return identify(_to_model_input(text))


def predict_language_spans(text: Column, model: LanguageModel) -> Column:
    """Return single-language byte spans as (``start``, ``end``, ``lang``) structs; empty for ``und`` texts."""

    @arrow_udf("array<struct<start: bigint, end: bigint, lang: string>>")
    def segment(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"start": pa.int64(), "end": pa.int64(), "lang": pa.string()}
        )
        spans_by_text = [
            spans
            for chunk in slice_by_bytes(texts)
            for spans in _predict_spans(model, chunk.to_pylist())
        ]
        return pa.array(spans_by_text, pa.list_(span_type))

    configure_arrow_batch_size()
    return segment(_to_model_input(text))


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_certainty: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` is in one or more of the model's languages, preserving all columns.

    Rows are evaluated independently. An untrained model cannot distinguish languages, so it drops only
    texts with no letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    prediction = predict_language(col("text"), model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED)
        & (prediction["certainty"] >= min_certainty)
    )


def _to_model_input(text: Column) -> Column:
    return when(text.rlike(LETTER_PATTERN), text).otherwise("").cast("binary")


def _sample_windows(docs: DataFrame, max_windows: int, seed: int) -> DataFrame:
    labelled = docs.select("doc_id", "lang", "text").filter(col("lang").isNotNull())
    counts = materialise(labelled.groupBy("lang").count())
    sampling_rates = counts.select(
        "lang", (max_windows / max(counts.count(), 1) / col("count")).alias("rate")
    )
    sampled_docs = (
        lookup_join(labelled, sampling_rates, ["lang"], ["doc_id"])
        .withColumn("draws", floor(col("rate") + uniform_draw(seed, "doc_id")))
        .filter(col("draws") > 0)
        .withColumn("text", _to_model_input(col("text")))
    )
    n_windows = least("draws", ceil(length("text") / WINDOW_BYTES)).cast("int")
    window_hash = xxhash64(lit(seed), "doc_id", "pos")
    start = (
        pmod(window_hash, greatest(length("text") - WINDOW_BYTES + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    windows = sampled_docs.select(
        "*", posexplode(array_repeat(lit(0), n_windows))
    ).select(
        window_hash.alias("draw"),
        "lang",
        substring("text", start, WINDOW_BYTES).alias("window"),
    )
    return windows.orderBy(*windows.columns).limit(max_windows)


def _cut(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded windows; return the windows, their unpadded lengths and their text indices."""
    sizes = np.array([len(text) for text in texts])
    window_counts = -(-sizes // WINDOW_BYTES)
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES) for text, count in zip(texts, window_counts)
    )
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        np.arange(len(text_indices))
        - (np.cumsum(window_counts) - window_counts)[text_indices]
    ) * WINDOW_BYTES
    lengths = np.minimum(sizes[text_indices] - starts, WINDOW_BYTES)
    return (
        np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES),
        lengths,
        text_indices,
    )


def _predict_windows(
    model: LanguageModel, texts: Sequence[bytes]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and probabilities, shaped (position, language, window), for each batch of windows."""
    windows, lengths, text_indices = _cut(texts)
    for start in range(0, len(windows) if model.languages else 0, WINDOWS_PER_BATCH):
        batch = slice(start, start + WINDOWS_PER_BATCH)
        yield text_indices[batch], predict_positions(
            model.network, windows[batch], lengths[batch]
        )


def _pool_predictions(model: LanguageModel, texts: Sequence[bytes]) -> pa.Array:
    # The first column (undetermined) stays zero, so argmax selects it only for texts with no labelled bytes.
    languages = pa.array([UNDETERMINED, *model.languages])
    totals = np.zeros((len(texts), len(languages)))
    certainty = np.zeros(len(texts))
    for text_indices, probabilities in _predict_windows(model, texts):
        np.add.at(totals[:, 1:], text_indices, probabilities.sum(0).T)
        np.add.at(certainty, text_indices, probabilities.max(1).sum(0))
    sizes = [max(len(text), 1) for text in texts]
    means = [np.minimum(total / sizes, 1) for total in (totals.max(1), certainty)]
    return pa.StructArray.from_arrays(
        [languages.take(totals.argmax(1)), *means], ["lang_pred", "score", "certainty"]
    )


def _predict_spans(model: LanguageModel, texts: Sequence[bytes]) -> list[list[dict]]:
    spans_by_text: list[list[dict]] = [[] for _ in texts]
    for text_indices, probabilities in _predict_windows(model, texts):
        for text_index, labels in zip(text_indices, probabilities.argmax(1).T):
            spans = spans_by_text[text_index]
            offset = spans[-1]["end"] if spans else 0
            labels = labels[: len(texts[text_index]) - offset]
            starts = np.flatnonzero(np.diff(labels, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(labels)]):
                lang = model.languages[labels[start]]
                if not spans or spans[-1]["lang"] != lang:
                    spans.append({"start": offset + start, "lang": lang})
                spans[-1]["end"] = offset + end
    return spans_by_text
