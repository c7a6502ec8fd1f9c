"""Helpers for processing Arrow batches inside Spark tasks."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 2 * 1024 * 1024
CELLS_PER_CHUNK = 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size() -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already sets a limit.

    Text batches are copied several times off-heap, which costs hundreds of megabytes per task at the default
    size. The setting is not restored, because the caller evaluates the result lazily.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a batch at row boundaries into slices of about ``target_bytes`` to bound memory use per slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def sum_over_batches(
    df: DataFrame, batch_func: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``batch_func`` to each batch and sum the resulting arrays of length ``size`` element-wise.

    Partial sums are shuffled in chunks, so the reduction is distributed and only the total is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_func, batches), np.zeros(size))
        yield _pack_chunks(
            {
                offset: total[offset : offset + CELLS_PER_CHUNK]
                for offset in range(0, size, CELLS_PER_CHUNK)
            }
        )

    schema = "first bigint, cells binary"
    chunks = (
        df.mapInArrow(sum_partition, schema)
        .repartition("first")
        .mapInArrow(_sum_chunks, schema)
        .toArrow()
    )
    total = np.zeros(size)
    for offset, chunk in _unpack_chunks(chunks):
        total[offset : offset + len(chunk)] = chunk
    return total


def _pack_chunks(chunks_by_offset: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero_chunks = {
        offset: chunk.tobytes()
        for offset, chunk in chunks_by_offset.items()
        if chunk.any()
    }
    schema = pa.schema({"first": pa.int64(), "cells": pa.binary()})
    return pa.record_batch(
        [list(nonzero_chunks), list(nonzero_chunks.values())], schema
    )


def _unpack_chunks(
    chunks: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    return zip(
        chunks["first"].to_pylist(),
        (np.frombuffer(chunk.as_buffer()) for chunk in chunks["cells"]),
    )


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for batch in batches:
        for offset, chunk in _unpack_chunks(batch):
            totals[offset] += chunk
    yield _pack_chunks(totals)
