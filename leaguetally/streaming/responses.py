"""Reshape streaming entries into long-format responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from leaguetally.operators.reshape import long_responses, to_entries
from leaguetally.sources.tables import stream_table
from leaguetally.storage.scratch import new_scratch_path
from leaguetally.streaming.running import run_available_now, drop_redeliveries

TABLE = "ingested_responses"


def _new_responses(submissions: DataFrame) -> DataFrame:
    return long_responses(drop_redeliveries(to_entries(submissions, "received_at")))


def responses_writer(submissions: DataFrame, storage: str) -> DataStreamWriter:
    """Build a writer that appends each new submission's responses in long format.

    The file sink's metadata log guarantees exactly-once output.
    """
    options = {
        "path": f"{storage}/{TABLE}",
        "checkpointLocation": f"{storage}/checkpoints/{TABLE}",
    }
    return _new_responses(submissions).writeStream.format("parquet").options(**options)


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest all available submissions and return the stored long-format responses."""
    storage = storage or new_scratch_path(spark)
    submissions = stream_table(spark, data_dir, "submissions", files_per_batch)
    run_available_now(spark, responses_writer(submissions, storage))
    return spark.read.schema(_new_responses(submissions).schema).parquet(
        f"{storage}/{TABLE}"
    )
