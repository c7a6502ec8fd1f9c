"""Helpers for building and running this package's streaming queries.

Each module provides a ``*_writer`` that is fully configured except for its trigger. Pass it to `start` to
run indefinitely, or to `run_available_now` to process the available data and stop. Both resume from the
checkpoint in the storage folder.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leaguetally.session import settings_unless_set
from leaguetally.storage.scratch import materialise, passing_scratch
from leaguetally.storage.slices import SliceTable

# Without a watermark, state grows throughout the season, so keep it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, applying any `STATE_SETTINGS` not already set on the session."""
    with settings_unless_set(spark, STATE_SETTINGS):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()


def batch_writer(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that calls ``handler`` and deletes its scratch files after each micro-batch."""
    return stream.writeStream.foreachBatch(passing_scratch()(handler)).option(
        "checkpointLocation", checkpoint
    )


def drop_redeliveries(submissions: DataFrame) -> DataFrame:
    """Deduplicate submissions by ``submission_id``.

    The form service may deliver or redeliver a row arbitrarily late, so there is no watermark.
    State holds one id per submission. Streaming deduplication has no map-side combine, so each Arrow batch
    is deduplicated before the shuffle to keep a heavily redelivered row from causing skew.
    """
    return submissions.mapInArrow(
        _deduplicate_batches, submissions.schema
    ).dropDuplicates(["submission_id"])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            np.unique(batch["submission_id"].to_numpy(), return_index=True)[1]
        )


def upsert_writer(
    aggregate: DataFrame, table: SliceTable, checkpoint: str
) -> DataStreamWriter:
    """Build a writer that upserts updated groups into a table, exactly once per micro-batch."""

    def upsert(updates: DataFrame, batch_id: int) -> None:
        # Materialise the batch even when the write is skipped so that Spark can commit its state.
        table.replace(materialise(updates), version=batch_id)

    return batch_writer(aggregate, upsert, checkpoint).outputMode("update")
