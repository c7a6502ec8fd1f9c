"""Write many files under names taken from the data, such as ``leagues/7/results.csv``.

Spark's own writers choose their file names and commit a whole folder at once. Organisers need a
fixed name whose old content stays until the new one is complete, so each task writes beside the
target and then moves the file into place. A task that is run twice leaves the same file.
"""

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from leaguetally.operators.joins import with_likely_match
from leaguetally.session import settings_unless_set
from leaguetally.storage.folder import Folder
from leaguetally.storage.paths import make_folder, qualify_path

CHUNK_CODEC = "zstd"
# A row may contain megabytes of file content, and a task holds two copies of each batch in memory.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def write_files(
    chunks: DataFrame,
    root: str,
    order_by: Sequence[str] = (),
    archives: DataFrame | None = None,
) -> int:
    """Write ``content`` to ``path`` under ``root`` and return the number of files written.

    A file may span several rows, which are sorted by ``order_by`` and concatenated. Two optional
    columns control how an existing file is handled: ``keep`` skips the write, and ``archive`` is a
    path to copy the old file to if it changes. Archive paths may also be supplied through ``archives``.
    Content with a ``full_size`` is compressed, as produced by `pack_lines`, and is decompressed on write.
    """
    partitioned = chunks.repartition("path")
    if archives is not None:
        partitioned = partitioned.join(archives.hint("merge"), "path", "left")
    return _write_ordered(partitioned.sortWithinPartitions("path", *order_by), root)


def write_whole_files(files: DataFrame, root: str) -> int:
    """Like `write_files`, for mostly single-row files. Only rows whose ``path`` may be duplicated are shuffled."""
    duplicate_paths = files.groupBy("path").count().filter(col("count") > 1)
    flagged = with_likely_match(files, duplicate_paths, ["path"], "may_repeat")
    shuffled = (
        flagged.filter("may_repeat").repartition("path").sortWithinPartitions("path")
    )
    return _write_ordered(flagged.filter(~col("may_repeat")).union(shuffled), root)


def _write_ordered(sorted_chunks: DataFrame, root: str) -> int:
    make_folder(sorted_chunks.sparkSession, root)
    uri = qualify_path(sorted_chunks.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_count = _write_chunks(
            uri, itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        )
        yield pa.record_batch([[file_count]], names=["files"])

    optional_cols = [
        name
        for name in ("keep", "archive", "full_size")
        if name in sorted_chunks.columns
    ]
    contents = sorted_chunks.select(
        "path", col("content").cast("binary"), *optional_cols
    )
    with settings_unless_set(sorted_chunks.sparkSession, SMALL_BATCH_SETTINGS):
        return sum(
            row.files
            for row in contents.mapInArrow(write_partition, "files bigint").collect()
        )


def write_lines(
    lines: DataFrame,
    root: str,
    order_by: Sequence[Column | str],
    archives: DataFrame | None = None,
) -> int:
    """Write each ``path``'s ``line`` values in the given order and return the number of files.

    Lines are range-partitioned, sorted and packed into chunks, so a large file is processed in parallel
    and its writer task only appends prepared bytes. ``archives`` maps each path to its ``archive``.

    Lines flagged ``in_place`` are sorted without a shuffle. For each file they must be in a single
    partition, and they are written after its other lines.
    """

    def sort_and_pack(partitioned: DataFrame, part: int) -> DataFrame:
        return pack_lines(
            partitioned.sortWithinPartitions("path", *order_by)
        ).withColumn("part", lit(part))

    if "in_place" in lines.columns:
        is_in_place = col("in_place").eqNullSafe(True)
        shuffled = lines.filter(~is_in_place).repartitionByRange("path", *order_by)
        chunks = sort_and_pack(shuffled, 0).union(
            sort_and_pack(lines.filter(is_in_place), 1)
        )
    else:
        chunks = sort_and_pack(lines.repartitionByRange("path", *order_by), 0)
    return write_files(chunks, root, ["part", "chunk"], archives)


def pack_lines(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive ``line`` values per ``path`` into ``content``, with a ``chunk`` number for ordering.

    Content is compressed because a file's writer task must sort all its chunks. ``full_size`` is the uncompressed size.
    """
    schema = "path string, chunk bigint, content binary, full_size bigint"
    return lines.select("path", "line").mapInArrow(_pack_lines, schema)


def _pack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        path_runs = pc.run_end_encode(batch["path"])
        terminated_lines = pc.binary_join_element_wise(batch["line"], "", "\n")
        content = pc.binary_join(
            pa.ListArray.from_arrays(
                [0, *path_runs.run_ends.to_pylist()], terminated_lines
            ),
            "",
        )
        columns = {
            "path": path_runs.values,
            "chunk": pa.repeat(chunk_id, len(content)),
            "content": pa.array(
                [
                    pa.compress(text.as_buffer(), CHUNK_CODEC, asbytes=True)
                    for text in content
                ]
            ),
            "full_size": pc.binary_length(content).cast(pa.int64()),
        }
        yield pa.record_batch(columns)


def _decompress_chunk(chunk: dict) -> bytes:
    size = chunk.get("full_size")
    return (
        chunk["content"]
        if size is None
        else pa.decompress(chunk["content"], size, CHUNK_CODEC, asbytes=True)
    )


def _write_chunks(root: str, chunks: Iterator[dict]) -> int:
    folder, file_count = Folder(root), 0
    files = itertools.groupby(
        chunks,
        key=lambda chunk: (chunk["path"], chunk.get("keep"), chunk.get("archive")),
    )
    for (path, keep_existing, archive), file_chunks in files:
        if not (keep_existing and folder.has(path)):
            folder.replace(path, map(_decompress_chunk, file_chunks), archive)
            file_count += 1
    return file_count
