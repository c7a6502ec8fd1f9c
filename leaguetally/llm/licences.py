"""Detect licences in text by the Dice coefficient over word bigrams, using only DataFrame operations.

A licence may be a whole file, a paragraph or one sentence of a long page, so all three kinds of passage
are compared. A passage with ``n`` distinct bigrams shares at most ``min(n, m)`` with a template of ``m``,
and no more than it has in the template vocabulary. These bounds prune most templates before intersecting.
The scan is a single per-row expression, with no join or shuffle.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from leaguetally.llm.licence_templates import TEMPLATES

THRESHOLD = 0.8
PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r]*+\n"
SENTENCE_BREAK_PATTERN = r"[\n.!?](?:(?<=\n)|\s)"
WORD_PATTERN = r"\p{L}+|\d+"
# Notices vary in wording, so optional words are dropped and synonyms are mapped to a canonical form.
STOP_WORDS = ("a", "an", "the", "v", "version")
SYNONYMS = {
    "agpl": ("agplv",),
    "gpl": ("gplv",),
    "lgpl": ("lgplv",),
    "licensed": ("available", "distributed", "licenced", "published", "released"),
    "license": ("licence",),
    "work": (
        "article",
        "code",
        "content",
        "document",
        "file",
        "library",
        "page",
        "program",
        "project",
        "software",
    ),
}


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``licences`` column listing each ``licence`` found in ``text`` with its best ``dice``, highest first.

    ``templates`` holds (identifier, text) pairs. A passage matches its closest template if the score meets
    the threshold, with ties broken by identifier. Case, punctuation, line wrapping and articles are ignored.
    Null texts and texts of fewer than two words have no matches. Rows are scanned independently, and any
    existing ``licences`` column is replaced.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    template_bigrams = _build_template_bigrams(docs.sparkSession, templates)
    catalogue = from_json(
        lit(json.dumps(template_bigrams)),
        "array<struct<licence: string, bigrams: array<long>>>",
    )
    vocabulary = sorted(
        {bigram for template in template_bigrams for bigram in template["bigrams"]}
    )

    def is_candidate(bigrams: Column) -> Column:
        max_overlap = size(F.filter(bigrams, lambda bigram: bigram.isin(vocabulary)))
        return (size(bigrams) > 0) & (
            max_overlap * (2 - threshold) >= size(bigrams) * threshold - 1e-9
        )

    candidates = F.filter(
        _bigram_sets(_split_passages(lower(coalesce("text", lit(""))))), is_candidate
    )
    matches = array_compact(
        transform(
            candidates,
            lambda bigrams: _find_closest_template(bigrams, catalogue, threshold),
        )
    )
    return docs.withColumn("licences", _best_per_licence(matches))


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's bigrams with the same expression used for passages."""
    pairs = explode(
        from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    ).alias("pair")
    licence = col("pair")[0]
    bigrams = _bigram_sets(array(lower(col("pair")[1])))[0]
    df = (
        spark.range(1, numPartitions=1)
        .select(pairs)
        .select(licence.alias("licence"), bigrams.alias("bigrams"))
    )
    return [row.asDict() for row in df.collect()]


def _split_passages(text: Column) -> Column:
    return array_distinct(
        concat(
            array(text),
            split(text, PARAGRAPH_BREAK_PATTERN),
            split(text, SENTENCE_BREAK_PATTERN),
        )
    )


def _bigram_sets(passages: Column) -> Column:
    def canonicalise(word: Column) -> Column:
        return coalesce(
            *(
                when(word.isin(*variants), canonical)
                for canonical, variants in SYNONYMS.items()
            ),
            word
        )

    def tokenise(passage: Column) -> Column:
        words = F.filter(
            regexp_extract_all(passage, lit(WORD_PATTERN), 0),
            lambda word: ~word.isin(*STOP_WORDS),
        )
        synonyms = [word for variants in SYNONYMS.values() for word in variants]
        return transform(
            words,
            lambda word: when(word.isin(synonyms), canonicalise(word)).otherwise(word),
        )

    def extract_bigrams(words: Column) -> Column:
        n_bigrams = greatest(size(words) - 1, lit(0))
        return array_distinct(
            zip_with(
                F.slice(words, 1, n_bigrams), F.slice(words, 2, n_bigrams), _hash_pair
            )
        )

    return transform(transform(passages, tokenise), extract_bigrams)


def _hash_pair(first: Column, second: Column) -> Column:
    return xxhash64(first, second)


def _find_closest_template(
    bigrams: Column, catalogue: Column, threshold: float
) -> Column:
    """Return the closest template as a struct that sorts best match first, or null if none meets the threshold."""

    def compute_dice(template: Column, overlap: Column) -> Column:
        return 2 * overlap / (size(bigrams) + size(template["bigrams"]))

    def passes_size_filter(template: Column) -> Column:
        return (
            compute_dice(template, least(size(bigrams), size(template["bigrams"])))
            >= threshold
        )

    def score_template(template: Column) -> Column:
        overlap = size(array_intersect(bigrams, template["bigrams"]))
        return struct(
            (-compute_dice(template, overlap)).alias("negated"),
            template["licence"].alias("licence"),
        )

    scored = transform(F.filter(catalogue, passes_size_filter), score_template)
    return array_min(F.filter(scored, lambda match: -match["negated"] >= threshold))


def _best_per_licence(matches: Column) -> Column:
    def add_if_new(acc: Column, match: Column) -> Column:
        entry = struct(
            match["licence"].alias("licence"), (-match["negated"]).alias("dice")
        )
        is_duplicate = array_contains(acc["licence"], match["licence"])
        return when(is_duplicate, acc).otherwise(array_append(acc, entry))

    empty_array = array().cast("array<struct<licence: string, dice: double>>")
    return aggregate(sort_array(matches), empty_array, add_if_new)
