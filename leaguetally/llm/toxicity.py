"""Score toxicity by matching a weighted lexicon against normalised text with one Aho-Corasick automaton.

The total match weight per hundred words gives a rate ``r``, and the score is ``1 - exp(-r)``.
A lexicon can be written by hand or fitted with `lexicon.fit_lexicon`. It is serialised in the task
closure, so scoring needs no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from leaguetally.llm.batches import configure_arrow_batch_size
from leaguetally.llm.folding import extract_normalised_words

THRESHOLD = 0.5
# Smoothing term added to every word count, so that one low-weight match does not flag a short text as toxic.
LENGTH_PRIOR = 50
# Harmless English phrases that contain a common insult.
ALLOWED_PHRASES = (
    "circus clown*",
    "clown fish",
    "idiot proof",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collect*",
)


class Lexicon(NamedTuple):
    """Weighted terms, and an allowlist of phrases within which terms are ignored.

    Both match whole words, or word prefixes with a trailing ``*``. For nested terms, only the longest
    counts. A single match of weight 2 flags a text of up to about 240 words as toxic.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES


def score_toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Return a struct of the full text's ``score`` (0 to 1), ``n_words`` and ``matches`` (counts by term).

    Text with no matches, including null or empty text, scores 0.
    """

    @arrow_udf("score double, n_words bigint, matches map<string, bigint>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {
                "score": pa.float64(),
                "n_words": pa.int64(),
                "matches": pa.map_(pa.string(), pa.int64()),
            }
        )
        automaton = _build_automaton(lexicon)
        for texts in batches:
            yield pa.array(
                [
                    _score_text(text.as_py(), automaton, lexicon.weights)
                    for text in texts
                ],
                result_type,
            )

    configure_arrow_batch_size()
    return score_batches(make_valid_utf8(text))


def drop_toxic(
    docs_df: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold. Rows are scored independently and keep all columns."""
    return docs_df.filter(score_toxicity(col("text"), lexicon)["score"] < threshold)


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an automaton mapping keys to (length, term), with no term for exceptions. Spaces mark word boundaries."""
    automaton = ahocorasick.Automaton()
    entries = [
        *((term, term) for term in lexicon.weights),
        *((phrase, None) for phrase in lexicon.exceptions),
    ]
    for phrase, term in entries:
        if words := extract_normalised_words(phrase):
            key = " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
            automaton.add_word(key, (len(key), term))
    automaton.make_automaton()
    return automaton


def _score_text(
    text: str | None, automaton: ahocorasick.Automaton, weights: Mapping[str, float]
) -> tuple:
    words = extract_normalised_words(text)
    matches = (
        Counter(_find_matches(f" {' '.join(words)} ", automaton))
        if len(automaton)
        else {}
    )
    rate = (
        100
        * sum(weights[term] * count for term, count in matches.items())
        / (len(words) + LENGTH_PRIOR)
    )
    return 1 - math.exp(-max(rate, 0)), len(words), sorted(matches.items())


def _find_matches(
    normalised_text: str, automaton: ahocorasick.Automaton
) -> Iterator[str]:
    """Yield matched terms, skipping those nested within the words of an exception or a longer term."""
    covered_end = -1
    for _, end, term in sorted(
        (
            (end - length, end, term)
            for end, (length, term) in automaton.iter(normalised_text)
        ),
        key=lambda match: (match[0], -match[1]),
    ):
        if end > covered_end:
            covered_end = normalised_text.index(" ", end)
            if term is not None:
                yield term
