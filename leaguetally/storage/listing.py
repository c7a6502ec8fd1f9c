"""List and read files on the executors, using paths from a DataFrame.

Spark's built-in readers index every file before the job starts, skip empty files and names that begin with
an underscore or a dot, and cannot read a byte range of a binary file.
"""

import posixpath
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leaguetally.storage.folder import Folder
from leaguetally.storage.paths import exists, qualify_path

BYTES_PER_BATCH = 16 * 1024 * 1024


def get_root_folder(spark: SparkSession, root: str) -> DataFrame:
    """Return a single-row DataFrame whose ``folder`` refers to ``root``, which must exist.

    It has no size statistics, so Spark never auto-broadcasts the file contents based on a one-row estimate.
    """
    if not exists(spark, root):
        raise FileNotFoundError(root)
    return spark.createDataFrame(
        spark.sparkContext.parallelize([("",)], 1), "folder string"
    )


def list_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return the name of every ``folder`` directly under ``root``."""
    return get_root_folder(spark, root).mapInArrow(
        partial(_list_folders, qualify_path(spark, root)), "folder string"
    )


def list_files(folders: DataFrame, root: str) -> DataFrame:
    """List the files in each ``folder`` with their ``path`` relative to ``root``, ``size`` and UTC ``modified`` time."""
    list_func = partial(_list_files, qualify_path(folders.sparkSession, root))
    return folders.select("folder").mapInArrow(
        list_func, "path string, size bigint, modified timestamp_ntz"
    )


def with_content(ranges: DataFrame, root: str) -> DataFrame:
    """Read bytes ``start`` to ``end`` of each ``path`` into ``content``, or the whole file if those columns are absent."""
    schema = ranges.withColumn("content", lit(None).cast("binary")).schema
    return ranges.mapInArrow(
        partial(_read_byte_ranges, qualify_path(ranges.sparkSession, root)), schema
    )


def _list_folders(root: str, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [
        entry.base_name for entry in Folder(root).entries_in("") if not entry.is_file
    ]
    yield pa.record_batch({"folder": pa.array(names, pa.string())})


def _list_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    schema = pa.schema(
        {"path": pa.string(), "size": pa.int64(), "modified": pa.timestamp("us")}
    )
    for batch in batches:
        files = [
            {
                "path": posixpath.join(name, entry.base_name),
                "size": entry.size,
                "modified": entry.mtime_ns // 1000,
            }
            for name in batch["folder"].to_pylist()
            for entry in folder.entries_in(name)
            if entry.is_file
        ]
        yield pa.RecordBatch.from_pylist(files, schema)


def _read_byte_ranges(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, row in enumerate(batch.to_pylist(), 1):
            with folder.open(row["path"]) as file:
                start = row.get("start", 0)
                contents.append(
                    file.read_at(row.get("end", file.size()) - start, start)
                )
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= BYTES_PER_BATCH or rows_read == len(batch):
                yield batch[rows_read - len(contents) : rows_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
