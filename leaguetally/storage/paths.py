"""Path utilities backed by the same Hadoop file systems that Spark uses."""

from typing import Any

from pyspark.sql import SparkSession

from leaguetally.storage.folder import Folder

DONE_MARKER = "_DONE"
SPARK_FILE_PREFIXES = ("part-", "_temporary", "_SUCCESS")


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.create(hadoop_path, True).close()


def write_number(spark: SparkSession, folder: str, name: str, number: int) -> None:
    """Atomically overwrite a file with a single integer."""
    Folder(qualify_path(spark, folder)).replace(name, [str(number).encode()])


def read_number(spark: SparkSession, folder: str, name: str) -> int | None:
    """Return the integer written by `write_number`, or None if the file does not exist."""
    directory = Folder(qualify_path(spark, folder))
    if not directory.has(name):
        return None
    with directory.open(name) as file:
        return int(file.read())


def mark_done(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to a folder. Clusters may disable Spark's own ``_SUCCESS`` marker."""
    touch(spark, f"{folder}/{DONE_MARKER}")


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise FileExistsError if a folder contains anything but a complete or partially written Spark table."""
    if not is_done(spark, folder) and not all(
        name.startswith(SPARK_FILE_PREFIXES) for name in list_names(spark, folder)
    ):
        raise FileExistsError(
            f"{folder} is not a table of this library and will not be overwritten"
        )


def is_done(spark: SparkSession, folder: str) -> bool:
    """Return whether `mark_done` has been called since the folder was last overwritten."""
    return exists(spark, f"{folder}/{DONE_MARKER}")
