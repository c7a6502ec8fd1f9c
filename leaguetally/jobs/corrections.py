"""Merge late-arriving corrections into the stored answer keys and recompute the affected standings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leaguetally.form import KEY_QUESTION, LEAGUE_WEEK, RULING_COLUMNS, TEAM, TEAM_WEEK
from leaguetally.operators.grading import BUCKETED_JOIN_SETTINGS
from leaguetally.operators.joins import (
    broadcast_if_small,
    filter_leagues,
    capped_task_count,
)
from leaguetally.operators.keys import get_latest_edits
from leaguetally.operators.standings import STANDINGS_SCHEMA, rank_entries
from leaguetally.session import settings_unless_set
from leaguetally.sources.hosted import read_entries, read_keys
from leaguetally.sources.tables import SCHEMAS, read_table
from leaguetally.storage.scratch import materialise, new_scratch_path
from leaguetally.storage.slices import SliceTable


@dataclass(frozen=True)
class Corrections:
    """Maintains the answer keys and standings in a storage folder.

    Each key row records the edit that produced it, and deletes are kept as tombstones flagged ``removed``.
    This prevents an older, late-arriving edit from overwriting a newer one.
    """

    spark: SparkSession
    storage: str

    @property
    def keys(self) -> SliceTable:
        """The answer key table, overwritten by league, week and question."""
        return SliceTable(
            self.spark,
            f"{self.storage}/answer_keys",
            SCHEMAS["key_edits"],
            KEY_QUESTION,
        )

    @property
    def standings(self) -> SliceTable:
        """The standings table, overwritten by league and week."""
        return SliceTable(
            self.spark, f"{self.storage}/standings", STANDINGS_SCHEMA, LEAGUE_WEEK
        )

    def start_from(self, keys: DataFrame) -> None:
        """Initialise the table with the unedited answer keys, unless keys are already stored."""
        edit_defaults = {
            "edit_id": lit(None),
            "edited_at": lit(None),
            "removed": lit(False),
        }
        self.keys.replace(keys.withColumns(edit_defaults), version=0)

    def current_key(self) -> DataFrame:
        """Return the active answer key rows, with ``edit_id`` set on edited rows."""
        return (
            self.keys.read()
            .filter(~col("removed"))
            .select(*KEY_QUESTION, *RULING_COLUMNS, "edit_id")
        )

    def merge(self, edits: DataFrame) -> None:
        """Upsert edits, replacing all rows for each edited question with its latest incoming or stored edit."""
        stored_edits = filter_leagues(self.keys.read(), edits).filter(
            col("edit_id").isNotNull()
        )
        matched_edits = stored_edits.join(
            edits.select(*KEY_QUESTION).distinct(), KEY_QUESTION, "left_semi"
        )
        self.keys.replace(get_latest_edits(edits.unionByName(matched_edits)))

    def regrade(self, entries: DataFrame, weeks: DataFrame) -> None:
        """Recompute and overwrite standings for the given leagues and weeks, clearing weeks with no answer key rows."""
        answer_key = materialise(
            filter_leagues(self.current_key(), weeks).join(
                weeks, LEAGUE_WEEK, "left_semi"
            )
        )
        with settings_unless_set(self.spark, BUCKETED_JOIN_SETTINGS):
            self.standings.replace(
                rank_entries(entries, answer_key, by_league=True), clear=weeks
            )


def diff_standings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return teams whose score or rank differs between two standings, or that appear in only one.

    Both inputs are repartitioned by team rather than team and week, so a team's adjacent weekly rows stay
    together and its repeated name compresses well in the shuffle.
    """
    old, new = (
        df.select(
            *TEAM_WEEK,
            col("score").alias(f"{prefix}_score"),
            col("rank").alias(f"{prefix}_rank"),
        )
        for prefix, df in (("old", old), ("new", new))
    )
    is_unchanged = col("old_score").eqNullSafe(col("new_score")) & col(
        "old_rank"
    ).eqNullSafe(col("new_rank"))
    combined = old.unionByName(new, allowMissingColumns=True)
    repartitioned = combined.repartition(capped_task_count(combined), *TEAM)
    metric_columns = ("old_score", "new_score", "old_rank", "new_rank")
    comparison = repartitioned.groupBy(*TEAM_WEEK).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )
    return comparison.filter(~is_unchanged).select(*TEAM_WEEK, *metric_columns)


def merge_key_edits(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Merge the edit log into the stored answer keys and return all active rows."""
    corrections = Corrections(spark, storage or new_scratch_path(spark))
    corrections.start_from(read_keys(spark, data_dir))
    corrections.merge(read_table(spark, data_dir, "key_edits"))
    return corrections.current_key()


def regrade_after_edits(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Regrade the edited weeks and return teams whose standings differ from those under the unedited keys."""
    entries = read_entries(spark, data_dir)
    keys = read_keys(spark, data_dir)
    edits = read_table(spark, data_dir, "key_edits")
    weeks = materialise(edits.select(*LEAGUE_WEEK).distinct())

    corrections = Corrections(spark, storage or new_scratch_path(spark))
    corrections.start_from(keys)
    with settings_unless_set(spark, BUCKETED_JOIN_SETTINGS):
        corrections.standings.replace(
            rank_entries(entries, keys, by_league=True), version=0
        )
    corrections.merge(edits)
    corrections.regrade(filter_leagues(entries, weeks), weeks)
    snapshots = (corrections.standings.read(as_of=0), corrections.standings.read())
    edited_weeks = broadcast_if_small(weeks)
    return diff_standings(
        *(
            snapshot.join(edited_weeks, LEAGUE_WEEK, "left_semi")
            for snapshot in snapshots
        )
    )
