"""Learn a toxicity lexicon from labelled documents: the words and stems specific to toxic texts."""

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    broadcast,
    col,
    concat,
    exp,
    explode,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    substring,
    when,
)

from leaguetally.llm.batches import configure_arrow_batch_size
from leaguetally.llm.corpus import uniform_draw
from leaguetally.llm.folding import extract_normalised_words
from leaguetally.llm.toxicity import ALLOWED_PHRASES, Lexicon
from leaguetally.storage.scratch import materialise

STEM_LENGTHS = range(4, 11)
# Prior odds that a term is abusive, and the assumed relative rate at which clean texts use such a term.
PRIOR_ODDS = 1e-4
CLEAN_USE_SHARE = 0.1
FULL_WEIGHT = 3.0

CLASS_COUNT_COLUMNS = ("toxic", "clean")
NEIGHBOUR_COLUMNS = ("before", "after")


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_terms: int = 20_000,
    exceptions: Sequence[str] = ALLOWED_PHRASES,
    seed: int = 0,
) -> Lexicon:
    """Learn the ``max_terms`` most predictive terms from documents whose ``toxic`` value in ``labels`` is 0 or 1.

    The training sample is capped at ``max_documents`` labelled rows, at most a quarter of them toxic. A term
    is selected if it is more likely abusive than neutral, and is weighted by its precision. Words too rare
    to classify are aggregated by stem. Null labels are ignored, and conflicting labels resolve to toxic.
    The lexicon is empty unless both classes have examples.
    """
    sampled_labels = materialise(_sample_labels(labels, max_documents, seed))
    toxic_share = sampled_labels.agg(avg(col("toxic").cast("int"))).first()[0]
    if toxic_share in (None, 0, 1):
        return Lexicon({}, exceptions)

    configure_arrow_batch_size()
    sample = docs.select("doc_id", make_valid_utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    schema = ", ".join(
        [
            "term string",
            *(f"{name} bigint" for name in CLASS_COUNT_COLUMNS + NEIGHBOUR_COLUMNS),
        ]
    )
    word_stats = materialise(
        _merge_term_stats(
            sample.select("text", "toxic").mapInArrow(_count_words, schema)
        )
    )

    log_odds = _log_odds(toxic_share)
    stems = [
        when(length("term") >= n, concat(substring("term", 1, n), lit("*")))
        for n in STEM_LENGTHS
    ]
    stem_stats = _merge_term_stats(
        word_stats.filter(log_odds <= 0)
        .withColumn("term", explode(array(*stems)))
        .dropna()
    )
    top_terms = (
        word_stats.union(stem_stats)
        .filter(log_odds > 0)
        .orderBy(log_odds.desc(), "term")
        .limit(max_terms)
    )
    precision = col("toxic") / (col("toxic") + col("clean") + 1)
    weights = top_terms.select(
        "term", F.round(FULL_WEIGHT * precision**4 / (1 + exp(-log_odds)), 3)
    )
    return Lexicon(dict(weights.collect()), exceptions)


def _sample_labels(labels: DataFrame, max_documents: int, seed: int) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    counts = dict(valid_labels.groupBy("toxic").count().collect())
    class_scale = when(col("toxic"), counts.get(True, 1) / 0.25).otherwise(
        counts.get(False, 1) / 0.75
    )
    sampling_key = uniform_draw(seed, "doc_id") * class_scale
    sampled = (
        valid_labels.filter(sampling_key < max_documents)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return sampled.orderBy(sampling_key, "doc_id").limit(max_documents)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies, and bitmaps of its neighbours in toxic texts."""
    schema = pa.schema(
        {
            "term": pa.string(),
            **dict.fromkeys(CLASS_COUNT_COLUMNS + NEIGHBOUR_COLUMNS, pa.int64()),
        }
    )
    for batch in batches:
        toxic_counts, clean_counts, left_bitmaps, right_bitmaps = (
            Counter(),
            Counter(),
            defaultdict(int),
            defaultdict(int),
        )
        for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = extract_normalised_words(text.as_py())
            (toxic_counts if is_toxic else clean_counts).update(set(words))
            if is_toxic:
                bits = [1, *(1 << zlib.crc32(word.encode()) % 63 for word in words), 1]
                for word, left_bit, right_bit in zip(words, bits, bits[2:]):
                    left_bitmaps[word] |= left_bit
                    right_bitmaps[word] |= right_bit
        terms = list(toxic_counts.keys() | clean_counts.keys())
        columns = [
            [stats.get(term, 0) for term in terms]
            for stats in (toxic_counts, clean_counts, left_bitmaps, right_bitmaps)
        ]
        yield pa.record_batch([terms, *columns], schema)


def _merge_term_stats(term_stats: DataFrame) -> DataFrame:
    count_aggs = (F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS)
    return term_stats.groupBy("term").agg(
        *count_aggs, *(bit_or(name).alias(name) for name in NEIGHBOUR_COLUMNS)
    )


def _log_odds(toxic_share: float) -> Column:
    """Return the log-odds that a term is abusive rather than neutral.

    Duplicates of a toxic text repeat its harmless words in the same context, so a term's evidence is
    scaled down to count at most one occurrence per distinct neighbour.
    """
    log_likelihood_ratio = col("toxic") * math.log(
        (1 - CLEAN_USE_SHARE * (1 - toxic_share)) / toxic_share
    )
    log_likelihood_ratio += col("clean") * math.log(CLEAN_USE_SHARE)
    distinct_context_share = least(
        "toxic", *map(bit_count, NEIGHBOUR_COLUMNS)
    ) / greatest("toxic", lit(1))
    return math.log(PRIOR_ODDS) + log_likelihood_ratio * distinct_context_share
