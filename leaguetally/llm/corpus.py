"""Shared helpers for corpus operators: reading, the holdout split, seeded sampling and joins."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

from leaguetally.operators.joins import (
    fits_broadcast,
    join_null_safe,
    repartition_if_small,
)
from leaguetally.sources.tables import read_table

FOLDS = 5


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions to use every core."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def held_out() -> Column:
    """Return whether a document is in the 20% held out from training. Documents with a null id always are."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0, lit(True)
    )


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def join_with_size_check(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a flat lookup table to wide rows, broadcasting it if it is small enough, to avoid shuffling ``df``.

    The join is null-safe and assumes the keys are not skewed. ``lookup`` is read twice.
    """
    return join_null_safe(
        df,
        broadcast(lookup) if fits_broadcast(lookup) else lookup.hint("merge"),
        on,
        how,
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the maximum row per key. If there are no duplicates, only the keys are shuffled."""
    if (
        df.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > 1)
        .isEmpty()
    ):
        return df
    return df.groupBy(key).agg(F.max(struct("*")).alias("_row")).select("_row.*")
