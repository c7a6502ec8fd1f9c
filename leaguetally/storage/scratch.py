"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_checkpoints: ContextVar[list[DataFrame]] = ContextVar("made_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _get_temporary_folder(
            sc.master
        )
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def _get_temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="leaguetally-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, for runs with no storage path configured."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it is not recomputed and survives executor loss."""
    get_shared_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    _scoped_checkpoints.get([]).append(checkpointed)
    return checkpointed


@contextmanager
def passing_scratch() -> Iterator[None]:
    """On exit, delete the checkpoints that `materialise` created in the block. Streams use this for each micro-batch."""
    checkpoints: list[DataFrame] = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for df in checkpoints:
            sc = df.sparkSession.sparkContext
            rdd_id = df._jdf.queryExecution().logical().rdd().id()
            sc._jvm.org.apache.spark.rdd.ReliableRDDCheckpointData.cleanCheckpoint(
                sc._jsc.sc(), rdd_id
            )
