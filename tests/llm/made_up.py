"""Test document generators. All text here is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu", "na", "shi"],
    "bb": ["él", "ouv", "ç", "bre", "lé", "pon"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "score",
    "size",
    "count",
    "key",
    "window",
    "draw",
    "cell",
    "row",
    "copies",
    "toxic",
    "rate",
    "norm",
    "path",
]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def with_insults(
    rng: random.Random, text: str, insults: list[str], count: int = 3
) -> str:
    words = text.split()
    for insult in rng.choices(insults, k=count):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(
            [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
        ).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
