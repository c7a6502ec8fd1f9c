"""Pack entries into a compact format to reduce shuffle size.

In an array, every answer takes at least sixteen bytes, mostly offsets and padding that compress poorly.
The same answers are much smaller as a single delimited string.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    inline_outer,
    is_valid_utf8,
    size,
    split,
    transform,
    when,
)

from leaguetally.operators.joins import spread_by_size

SEPARATOR, MISSING = "\x1f", "\x1e"
PER_ANSWER_COLUMNS = ("answer", "question_number", "answer_part")


def pack_answers(entries: DataFrame) -> DataFrame:
    """Encode ``answers`` as one ``packed`` string. Arrays that would not round-trip exactly stay unpacked."""
    text = col("_text")
    is_packable = (
        (size("answers") > 0)
        & is_valid_utf8(text)
        & ~text.contains(SEPARATOR)
        & ~text.contains(MISSING)
    )
    return (
        entries.withColumn("_text", concat_ws(" ", "answers"))
        .withColumn(
            "packed", when(is_packable, array_join("answers", SEPARATOR, MISSING))
        )
        .withColumn("answers", when(col("packed").isNull(), col("answers")))
        .drop("_text")
    )


def unpack_answers(packed: DataFrame) -> DataFrame:
    """Restore the ``answers`` array. This is the inverse of `pack_answers`."""
    answers = transform(
        split("packed", SEPARATOR), lambda answer: when(answer != MISSING, answer)
    )
    return packed.withColumn("answers", coalesce("answers", answers)).drop("packed")


def deal_entries(entries: DataFrame, *by: str, min_tasks: int = 1) -> DataFrame:
    """Repartition entries into partitions of bounded size, packing them for the shuffle."""
    return unpack_answers(
        spread_by_size(pack_answers(entries), *by, min_tasks=min_tasks)
    )


def deal_responses(responses: DataFrame, tasks: int, *by: str) -> DataFrame:
    """Repartition long responses, packing consecutive rows of an entry into one row for the shuffle.

    A group-by would require sorting all rows. Input order affects only the shuffle size, not the result.
    """
    array_cols = [name for name in responses.columns if name in PER_ANSWER_COLUMNS]
    id_cols = [name for name in responses.columns if name not in array_cols]
    schema = responses.select(
        *id_cols, *(array(name).alias(name) for name in array_cols)
    ).schema.toNullable()
    entries = responses.mapInArrow(
        partial(_collapse_consecutive_rows, array_cols), schema
    ).withColumnRenamed("answer", "answers")
    shuffled = unpack_answers(
        pack_answers(entries).repartition(tasks, *by)
    ).withColumnRenamed("answers", "answer")
    return shuffled.select(*id_cols, inline_outer(arrays_zip(*array_cols))).select(
        *responses.columns
    )


def _collapse_consecutive_rows(
    folded: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Collect the ``folded`` columns into arrays, one row per run of rows that match on all other columns."""
    for batch in batches:
        ids = batch.drop_columns(folded)
        offsets = np.unique(
            np.concatenate(
                [[0], *(pc.run_end_encode(column).run_ends for column in ids.columns)]
            )
        )
        runs = ids.take(offsets[:-1])
        for name in folded:
            runs = runs.append_column(
                name,
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), batch[name]),
            )
        yield runs
