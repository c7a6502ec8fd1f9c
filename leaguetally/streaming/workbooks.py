"""Score a league's week whenever a newer version of its answer key workbook arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from leaguetally.form import LEAGUE_WEEK
from leaguetally.operators.standings import STANDINGS_SCHEMA, rank_entries
from leaguetally.sources.form_exports import parse_export_entries
from leaguetally.sources.tables import read_table, stream_table
from leaguetally.sources.workbooks import (
    WORKBOOK_ID_COLUMNS,
    get_latest_saves,
    open_workbooks,
)
from leaguetally.storage.layouts import EntriesByLeague
from leaguetally.storage.scratch import materialise, new_scratch_path
from leaguetally.storage.slices import SliceTable
from leaguetally.streaming.running import batch_writer, run_available_now

SAVE_SCHEMA = "league_id bigint, week int, workbook_id bigint, saved_at timestamp_ntz"


def workbook_standings_table(spark: SparkSession, storage: str) -> SliceTable:
    """Return the standings table, which includes the id of the workbook used to grade each row."""
    return SliceTable(
        spark,
        f"{storage}/workbook_standings",
        f"{STANDINGS_SCHEMA}, workbook_id bigint",
        LEAGUE_WEEK,
    )


def unreadable_workbooks(spark: SparkSession, storage: str) -> SliceTable:
    """Return the quarantine table of unreadable workbooks and their errors."""
    return SliceTable(
        spark,
        f"{storage}/workbooks_set_aside",
        f"{SAVE_SCHEMA}, error string",
        WORKBOOK_ID_COLUMNS,
    )


def workbook_writer(
    workbooks: DataFrame, exports: DataFrame, storage: str
) -> DataStreamWriter:
    """Build a writer that replaces a week's standings when a micro-batch contains its latest readable workbook.

    The active version is tracked in a separate table because an empty answer key produces no standings
    but must still supersede older versions that arrive later. Exports are parsed once into entries
    stored by league, so each batch reads only those it needs.
    """
    spark = workbooks.sparkSession
    active_saves = SliceTable(
        spark, f"{storage}/workbooks_in_force", SAVE_SCHEMA, LEAGUE_WEEK
    )
    entries = EntriesByLeague.store_once(
        parse_export_entries(exports), "record_no", f"{storage}/exported_entries"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed_workbooks = open_workbooks(batch)
        unreadable_workbooks(spark, storage).replace(
            parsed_workbooks.unreadable(), version=batch_id
        )

        incoming = parsed_workbooks.current_saves()
        existing = active_saves.read().join(incoming, LEAGUE_WEEK, "left_semi")
        latest = materialise(
            get_latest_saves(existing.unionByName(incoming)).join(
                incoming, WORKBOOK_ID_COLUMNS, "left_semi"
            )
        )
        answer_key = materialise(parsed_workbooks.key_lines(latest))
        standings = rank_entries(entries.of(latest), answer_key).join(
            latest, LEAGUE_WEEK, "left"
        )
        workbook_standings_table(spark, storage).replace(
            standings, clear=latest, version=batch_id
        )
        active_saves.replace(latest, version=batch_id)

    return batch_writer(
        workbooks, process_batch, f"{storage}/checkpoints/key_workbooks"
    )


def stream_score_workbooks(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score all available workbooks and return the stored standings."""
    storage = storage or new_scratch_path(spark)
    workbooks = stream_table(spark, data_dir, "key_workbooks", files_per_batch)
    run_available_now(
        spark,
        workbook_writer(
            workbooks, read_table(spark, data_dir, "form_exports"), storage
        ),
    )
    return workbook_standings_table(spark, storage).read()
