"""Helpers for unindexed flat files, written one per partition and read in parallel by byte range."""

import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, explode, least, lit, sequence

from leaguetally.operators.joins import repartition_across_cores
from leaguetally.storage.folder import Folder
from leaguetally.storage.listing import list_files, get_root_folder
from leaguetally.storage.paths import make_folder, list_names, qualify_path
from leaguetally.storage.scratch import materialise

Encoder = Callable[[Iterator[pa.RecordBatch]], Iterator[bytes]]


def write_flat_files(
    df: DataFrame, folder: str, suffix: str, encode: Encoder
) -> DataFrame:
    """Write each partition's encoded batches as one file in a new or empty folder.

    Returns each file's ``path`` and its row ``ids`` (the first column) in write order. Each file is
    written atomically, and a retried task overwrites its own output.
    """
    spark = df.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    root = qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"part-{TaskContext.get().partitionId():06d}{suffix}"
        ids = []

        def track_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids.extend(batch.column(0).to_pylist())
            return batch

        if (first_batch := next(batches, None)) is not None:
            Folder(root).replace(
                path, encode(map(track_ids, itertools.chain([first_batch], batches)))
            )
            yield pa.record_batch(
                [[path], [ids]],
                pa.schema({"path": pa.string(), "ids": pa.list_(pa.int64())}),
            )

    return materialise(df.mapInArrow(write_partition, "path string, ids array<bigint>"))


def list_flat_files(spark: SparkSession, folder: str, *suffixes: str) -> DataFrame:
    """List the ``path`` and ``size`` of the non-empty files in ``folder`` that end with one of the suffixes."""
    files = list_files(get_root_folder(spark, folder), folder)
    has_suffix = exists(
        lit(list(suffixes)), lambda suffix: col("path").endswith(suffix)
    )
    return materialise(files.filter(has_suffix & (col("size") > 0)).drop("modified"))


def split_into_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split files into byte ranges from ``start`` to ``end`` and repartition them across all cores."""
    starts = sequence(
        lit(0).cast("bigint"), col("size") - 1, lit(block_bytes).cast("bigint")
    )
    blocks = files.withColumn("start", explode(starts))
    return repartition_across_cores(
        blocks.withColumn("end", least(col("start") + block_bytes, "size")),
        "path",
        "start",
    )
