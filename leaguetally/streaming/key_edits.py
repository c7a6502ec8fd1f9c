"""Recompute standings from answer key corrections, which may arrive late and out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from leaguetally.form import LEAGUE_WEEK
from leaguetally.jobs.corrections import Corrections
from leaguetally.sources.hosted import read_entries, read_keys
from leaguetally.sources.tables import stream_table
from leaguetally.storage.layouts import EntriesByLeague
from leaguetally.storage.scratch import materialise, new_scratch_path
from leaguetally.streaming.running import batch_writer, run_available_now


def regrade_writer(
    edits: DataFrame, entries: DataFrame, corrections: Corrections
) -> DataStreamWriter:
    """Build a writer that merges each micro-batch into the stored answer keys and regrades the affected weeks.

    Entries are first stored by league so that each batch reads only those it needs. Merging and
    grading are idempotent, so replayed batches need no special handling.
    """
    entries_by_league = EntriesByLeague.store_once(
        entries, "submission_id", f"{corrections.storage}/hosted_entries"
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        affected_weeks = materialise(batch.select(*LEAGUE_WEEK).distinct())
        corrections.merge(batch)
        corrections.regrade(entries_by_league.of(affected_weeks), affected_weeks)

    return batch_writer(
        edits, process_batch, f"{corrections.storage}/checkpoints/key_edits"
    )


def stream_regrade(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply all available edits and return the standings for the affected weeks."""
    corrections = Corrections(spark, storage or new_scratch_path(spark))
    corrections.start_from(read_keys(spark, data_dir))
    edits = stream_table(spark, data_dir, "key_edits", files_per_batch)
    run_available_now(
        spark, regrade_writer(edits, read_entries(spark, data_dir), corrections)
    )
    return corrections.standings.read()
